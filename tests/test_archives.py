"""Test range reads of ZIP members against the standard library. Archive corruption is deliberate."""

import io
import random
import struct
import zipfile
import zlib

import pytest
from pyspark.sql.functions import col, size, spark_partition_id

from ledgerloom.formats import zip_entries
from ledgerloom.operators import archives
from ledgerloom.operators.extraction import ERROR_CONTENT, extract_texts
from ledgerloom.sources.folders import FolderTree
from ledgerloom.sources.tables import FILES_SCHEMA
from tests.builders import write_tree, make_zip
from tests.compare import assert_rows, collect_sorted_rows
from tests.odd_tables import SHARE_FILES

COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]
MEMBERS = {
    "empty": b"",
    "папка/a.txt": b"abc" * 300_000,
    "bits": random.Random(0).randbytes(2**19),
}


def _extract_zip_members(body: bytes) -> dict[str, bytes]:
    file = io.BytesIO(body)
    entries = zip_entries.read_central_directory(file)
    return {
        name: zip_entries.open_member(file, entry).read() for name, entry in entries
    }


@pytest.fixture
def small_shares(monkeypatch) -> None:
    """Lower the split size so that archives with more than two members count as large."""
    monkeypatch.setattr(archives, "SHARE_BYTES", 2 * archives.OPEN_COST_BYTES)


@pytest.mark.parametrize("method", COMPRESSION_METHODS)
def test_decompresses_in_bounded_chunks(method):
    body = make_zip(*MEMBERS.items(), method=method)
    assert _extract_zip_members(body) == MEMBERS
    for _, entry in zip_entries.read_central_directory(file := io.BytesIO(body)):
        assert (
            max(map(len, zip_entries.iter_member_chunks(file, entry)), default=0)
            <= 2**18
        )


def test_reads_zip64_with_executable_prefix_and_trailing_comment(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    buffer = io.BytesIO(make_zip(*MEMBERS.items()))
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.comment = b"c" * 0xFFFF
    assert b"PK\6\6" in buffer.getvalue()
    assert (
        _extract_zip_members(buffer.getvalue())
        == _extract_zip_members(b"MZ stub" + buffer.getvalue())
        == MEMBERS
    )


def test_reads_name_from_unicode_path_extra_field():
    entry = zipfile.ZipInfo("_____.txt")
    unicode_path_field = (
        struct.pack("<BI", 1, zlib.crc32(b"_____.txt")) + "отчёт.txt".encode()
    )
    entry.extra = (
        struct.pack("<2H", 0x7075, len(unicode_path_field)) + unicode_path_field
    )
    assert _extract_zip_members(make_zip((entry, b"x"))) == {"отчёт.txt": b"x"}


@pytest.mark.parametrize("method", COMPRESSION_METHODS)
def test_corrupt_archive_never_returns_incorrect_bytes(method):
    body = make_zip(("a", b"intact " * 50), method=method)
    rng = random.Random(method)
    for offset in range(len(body)):
        for corrupted in (
            body[:offset],
            body[:offset] + rng.randbytes(1) + body[offset + 1 :],
        ):
            try:
                extracted = _extract_zip_members(corrupted)
            except Exception:
                continue
            assert list(extracted.values()) in ([], [b"intact " * 50])


def test_large_member_supports_random_access(monkeypatch):
    monkeypatch.setattr(zip_entries, "HELD_BYTES", 2**19)
    rng = random.Random(1)
    data = rng.randbytes(3 * 2**20)
    ((_, entry),) = zip_entries.read_central_directory(
        file := io.BytesIO(make_zip(("a", data)))
    )
    member = zip_entries.open_member(file, entry)
    assert member.seek(0, io.SEEK_END) == len(data)
    for _ in range(40):
        start = member.seek(rng.randrange(len(data)))
        length = rng.randrange(2**20)
        assert member.read(length) == data[start : start + length]


@pytest.mark.usefixtures("small_shares")
def test_single_archive_is_split_across_partitions_by_offset(spark, tmp_path):
    contents = {f"{i}.txt": b"text %d" % i for i in range(400)}
    tree = FolderTree(
        spark, write_tree(tmp_path, {"a.zip": make_zip(*contents.items())})
    )
    members = archives.unpack_archives(tree.files())
    assert members.filter("body IS NOT NULL").isEmpty()
    actual = extract_texts(members.withColumn("task", spark_partition_id())).collect()
    assert {row.path: row.content.encode() for row in actual} == {
        f"a.zip/{name}": text for name, text in contents.items()
    }
    assert len({row.task for row in actual}) >= min(
        spark.sparkContext.defaultParallelism, 8
    )


def _make_random_texts(count: int) -> dict[str, str]:
    rng = random.Random(2)
    return {f"{i}.txt": rng.randbytes(400).hex() for i in range(count)}


def test_large_inline_archive_is_split_across_partitions(spark):
    contents = _make_random_texts(4000)
    rows = [
        ("a.zip", make_zip(*contents.items()), "kept"),
        ("b.zip", make_zip(("b.txt", "b")), "too"),
    ]
    members = archives.unpack_archives(
        spark.createDataFrame(rows, f"{FILES_SCHEMA}, note string").coalesce(1)
    )
    assert_rows(
        members.filter("body IS NOT NULL").select("path", "note"),
        [("b.zip/b.txt", "too")],
    )
    texts = extract_texts(members.withColumn("task", spark_partition_id())).collect()
    actual = [row for row in texts if row.note == "kept"]
    assert {row.path.removeprefix("a.zip/"): row.content for row in actual} == contents
    assert len(actual) == len(contents) and len({row.task for row in actual}) > 1


def test_large_nested_archive_uses_its_own_byte_ranges(spark):
    contents = _make_random_texts(4000)
    inner_zip = make_zip(*contents.items())
    small_zip = make_zip(("s.txt", "s"))
    outer_zip = make_zip(
        ("in.zip", inner_zip), ("cut.zip", inner_zip[:-30]), ("small.zip", small_zip)
    )
    members = archives.unpack_nested(
        spark.createDataFrame([("out.zip", outer_zip)], FILES_SCHEMA)
    )
    inner_members = members.filter(col("path").startswith("out.zip/in.zip/"))
    assert_rows(
        inner_members.select("body", size("zip_entries")).distinct(), [(None, 1)]
    )
    expected = [
        (f"out.zip/in.zip/{name}", 2, "ok", text) for name, text in contents.items()
    ]
    expected += [("out.zip/cut.zip", 1, "error", ERROR_CONTENT)]
    expected += [("out.zip/small.zip/s.txt", 2, "ok", "s")]
    assert_rows(
        extract_texts(members).select("path", "depth", "status", "content"), expected
    )


@pytest.mark.usefixtures("small_shares")
def test_nested_archives_yield_same_texts_when_materialized(
    spark, tmp_path, monkeypatch
):
    def collect_texts(files_df) -> list[tuple]:
        return collect_sorted_rows(
            extract_texts(archives.unpack_nested(files_df)).drop("detail")
        )

    tree = {
        "outer.zip": make_zip(
            ("inner.zip", make_zip(*SHARE_FILES.items())), ("a.txt", "beside")
        )
    }
    expected = collect_texts(spark.createDataFrame(list(tree.items()), FILES_SCHEMA))
    assert (
        "outer.zip/inner.zip/UP.ZIP/in.docx",
        3,
        "docx",
        "ok",
        "packed loans",
    ) in expected
    monkeypatch.setattr(archives, "ENCLOSED_BYTES", 100)
    monkeypatch.setattr(zip_entries, "HELD_BYTES", 100)
    assert (
        collect_texts(FolderTree(spark, write_tree(tmp_path, tree)).files()) == expected
    )
