"""Test text extraction, archive handling and directory crawls against sequential file reads."""

import hashlib
import zipfile
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from ledgerloom.operators.archives import describe_members
from ledgerloom.operators.extraction import crawl, extract_office_texts
from ledgerloom.plans.crawl import crawl_folder, read_documents
from ledgerloom.plans.document_search import crawl_load_and_search
from ledgerloom.queries import documents, inputs
from ledgerloom.sources import folders, listing
from ledgerloom.sources.folders import FolderTree
from ledgerloom.sources.tables import read_file_bodies
from tests.builders import (
    read_bodies_by_path,
    make_docx,
    make_paragraph_xml,
    make_pdf,
    make_sheet_xml,
    draw_text_at,
    write_tree,
    make_xlsx,
    make_zip,
)
from tests.compare import assert_rows
from tests.odd_tables import SHARE_FILES


@pytest.fixture
def tree(data_dir) -> dict[str, bytes]:
    return read_bodies_by_path(data_dir, "share_files")


def test_multi_pass_listing_finds_every_file_once(spark, tmp_path):
    tree = {**SHARE_FILES, **{f"{a}/{b}/x/{a}{b}": b"12" for a in "abc" for b in "def"}}
    root = write_tree(tmp_path, tree)
    (tmp_path / "a" / "loop").symlink_to(tmp_path)
    (tmp_path / "knot").symlink_to(tmp_path / "knot")
    (tmp_path / "hollow").mkdir()
    listing_df = FolderTree(spark, f"file://{root}/", folders_per_task=3).listing
    assert_rows(listing_df, [(path, len(body)) for path, body in tree.items()])


def test_listing_permission_error_preserves_previous_crawl(
    store, tmp_path, monkeypatch
):
    root = write_tree(tmp_path / "share", {"a.txt": b"", "hr/b.txt": b""})
    original_lister = listing._entry_by_entry

    def list_or_deny(prefix: bytes, folder: bytes):
        if folder == b"hr/":
            raise PermissionError(folder)
        return original_lister(prefix, folder)

    with store.change() as txn:
        crawl_folder(txn, root)
    monkeypatch.setattr(listing, "_entry_by_entry", list_or_deny)
    with pytest.raises(PermissionError, match="'hr'"), store.change() as txn:
        crawl_folder(txn, root)
    assert read_documents(store.snapshot()).count() == 2


def test_flat_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_BATCH_ROWS", 10)
    root = write_tree(tmp_path, {f"{n}.txt": b"" for n in range(25)})
    open_root = partial(listing.lister, f"file://{root}", {})
    batches = folders._walk_folders(open_root, 5, [pa.record_batch({"exact": [b""]})])
    assert [len(batch) for batch in batches] == [10, 10, 5]


def test_reports_size_and_checksum_for_member_over_one_gib(spark, tmp_path):
    checksum, zeros = hashlib.sha256(), bytes(2**20)
    with zipfile.ZipFile(
        tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        with archive.open("disk.img", "w") as member:
            for _ in range(1025):
                member.write(zeros)
                checksum.update(zeros)
    metadata_df = describe_members(FolderTree(spark, str(tmp_path)).files())
    assert metadata_df.first()[3:] == (1025 * 2**20, checksum.hexdigest(), "ok")


def test_crawls_and_searches_file_share_end_to_end(spark, odd_dir, store, tmp_path):
    encoders = {
        "txt": str.encode,
        "csv": str.encode,
        "docx": lambda text: make_docx(make_paragraph_xml(text)),
        "xlsx": lambda text: make_xlsx(make_sheet_xml([text])),
        "pdf": lambda text: make_pdf(draw_text_at(100, 750, text)),
    }
    rows = [
        (f"file{n}.{ext}", ext, f"{ext} file number {n}")
        for n, ext in enumerate(encoders, 1)
    ]
    rows.append(("data2/file2.txt", "txt", "txt file number 2"))
    tree = {path: encoders[ext](text) for path, ext, text in rows}
    for archive_ext, *member_exts in [
        ("zip", "txt", "pdf"),
        ("rar", "csv", "docx"),
        ("7z", "csv", "xlsx"),
    ]:
        members = [
            (
                f"{archive_ext}_{ext}.{ext}",
                ext,
                f"{ext} file 1 inside {archive_ext} archive",
            )
            for ext in member_exts
        ]
        tree[f"archive.{archive_ext}"] = make_zip(
            *((name, encoders[ext](text)) for name, ext, text in members)
        )
        rows += [
            (f"archive.{archive_ext}/{name}", ext, text) for name, ext, text in members
        ]

    searches = spark.sql("SELECT 1 AS query_id, 'txt file' AS query_text")
    root = write_tree(tmp_path / "share", tree)
    analyzer = inputs.build_analyzer(spark, odd_dir)
    hits = crawl_load_and_search(store, root, searches, analyzer).select("path")
    assert len(rows) == 12
    assert_rows(store.read("files").select("path", "file_type", "content"), rows)
    assert_rows(
        hits, [("archive.zip/zip_txt.txt",), ("data2/file2.txt",), ("file1.txt",)]
    )


def test_reading_order_extraction_preserves_all_characters(spark, sample_dir):
    draw_order_df = extract_office_texts(
        read_file_bodies(spark, sample_dir, "report_files"), "pdf"
    )
    expected, actual = (
        {row.path: sorted("".join((row.text or "").split())) for row in texts.collect()}
        for texts in (draw_order_df, documents.extract_report_texts(spark, sample_dir))
    )
    assert actual == expected and any("я" in chars for chars in actual.values())


@pytest.mark.parametrize("name", ["missing", "file.txt"])
def test_root_must_be_a_directory(spark, tmp_path, name):
    write_tree(tmp_path, {"file.txt": b"x"})
    with pytest.raises(NotADirectoryError):
        FolderTree(spark, str(tmp_path / name))
