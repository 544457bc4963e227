"""Tests for non-UTF-8 file names and paginated directory listings."""

import os
import sys
from itertools import islice
from types import SimpleNamespace

from pyarrow import fs

from ledgerloom.operators.inventory import describe_files
from ledgerloom.plans.crawl import crawl_folder, read_documents
from ledgerloom.sources import listing
from ledgerloom.sources.client_json import read_client_files
from ledgerloom.sources.folders import FolderTree, read_data_files
from tests.builders import write_tree, make_zip
from tests.compare import assert_rows


def _make_cp1251_name(name: str) -> str:
    return os.fsdecode(name.encode("cp1251"))


def test_lists_and_reads_files_with_non_utf8_names(spark, store, tmp_path):
    files = {
        _make_cp1251_name("Акт.txt"): b"legacy",
        _make_cp1251_name("a/Я/b/Я.zip"): make_zip(("in.txt", "packed")),
        "Акт.txt": b"modern",
        "%C0%EA%F2.txt": b"spelled alike",
    }
    root = write_tree(tmp_path / "share", files)
    inventory_df = describe_files(FolderTree(spark, root, folders_per_task=1).listing)
    archives_df = inventory_df.filter("route = 'archive'")
    assert_rows(archives_df.select("folder", "file_name"), [("a/%DF/b", "%DF.zip")])
    with store.change() as txn:
        crawl_folder(txn, root)
    expected = [
        ("%C0%EA%F2.txt", "legacy"),
        ("%C0%EA%F2.txt", "spelled alike"),
        ("a/%DF/b/%DF.zip/in.txt", "packed"),
        ("Акт.txt", "modern"),
    ]
    assert_rows(read_documents(txn, "path", "content"), expected)


def test_reads_client_files_with_non_utf8_names(spark, tmp_path):
    root = write_tree(tmp_path, {_make_cp1251_name("Я.json"): b'[{"age": 30}]'})
    records_df = read_client_files(read_data_files(spark, root)).records
    assert_rows(records_df.select("source_path", "age"), [("%DF.json", "30")])


def test_s3_listing_paginates_lazily(monkeypatch):
    requests, client_configs = [], []

    def paginate(**request):
        prefix = request["Prefix"]
        folder_marker = {"Key": prefix, "Size": 0}
        subfolder = {"Prefix": prefix + "d/"}
        yield {"Contents": [folder_marker], "CommonPrefixes": [subfolder]}
        for page in range(10**9):
            requests.append(request)
            keys = [f"{prefix}{page}-{n}" for n in range(2)]
            yield {
                "Contents": [
                    {"Key": key, "Size": n, "ETag": "e"} for n, key in enumerate(keys)
                ]
            }

    def make_fake_client(service: str, **client_config):
        client_configs.append(client_config)
        return SimpleNamespace(
            get_paginator=lambda name: SimpleNamespace(paginate=paginate)
        )

    # Stub out boto3. The credentials and endpoint are dummy test values.
    monkeypatch.setitem(sys.modules, "boto3", SimpleNamespace(client=make_fake_client))
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    s3a_options = {
        "access.key": "reader",
        "secret.key": "made-up",
        "endpoint": "storage.example",
    }
    list_children = listing.lister(
        "s3a://files/share", {f"fs.s3a.{k}": v for k, v in s3a_options.items()}
    )

    expected_files = [
        (b"0-0", "file", 0, "e"),
        (b"0-1", "file", 1, "e"),
        (b"1-0", "file", 0, "e"),
    ]
    assert list(islice(list_children(b"2025/"), 4)) == [
        (b"d", "folder", None, None),
        *expected_files,
    ]
    assert (
        requests == [{"Bucket": "files", "Prefix": "share/2025/", "Delimiter": "/"}] * 2
    )
    assert client_configs[0]["endpoint_url"] == "https://storage.example"
    assert client_configs[0]["aws_access_key_id"] == "reader"


def test_pyarrow_and_local_filesystems_list_same_entries(tmp_path, monkeypatch):
    root = f"file://{write_tree(tmp_path, {'d/я.txt': b'12', 'd/e/f': b''})}"
    local_entries = sorted(listing.lister(root, {})(b"d/"))
    arrow_storage = (
        fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem()),
        f"{tmp_path.name}/",
    )
    monkeypatch.setattr(listing, "storage_of", lambda *_: arrow_storage)
    file_stat = (tmp_path / "d/я.txt").stat()
    folder = (b"e", "folder", None, None)
    file = ("я.txt".encode(), "file", 2)
    assert sorted(listing.lister(root, {})(b"d/")) == [
        folder,
        (*file, f"{file_stat.st_mtime_ns}"),
    ]
    assert local_entries == [
        folder,
        (*file, f"{file_stat.st_mtime_ns} {file_stat.st_ctime_ns}"),
    ]
