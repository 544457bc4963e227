"""Test the guarantees of stores, scratch tables and the database sink under failure."""

from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from ledgerloom.sources.scratch import create_scratch_folder, scratch_scope
from ledgerloom.sources.shared_path import SharedPath
from ledgerloom.sources.store import Store
from ledgerloom.sources.stored_files import storage_of, get_storage_settings
from tests.compare import assert_rows

RECORDS_SCHEMA = "file_id bigint, path string, file_type string, content string"


def _make_key_value_df(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def test_change_layers_are_merged_on_read(spark, store):
    with store.change() as txn:
        txn.upsert(
            "t", _make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)), ["key"]
        )
    first_snapshot = store.snapshot()
    with store.change() as txn:
        txn.upsert("t", _make_key_value_df(spark, (None, 2), ("c", 2)), ["key"])
        txn.remove("t", _make_key_value_df(spark, ("a", 0), ("b", 0)).select("key"))
    with store.change() as txn:
        txn.append("t", _make_key_value_df(spark, ("b", 3)))

    expected = [(None, 2), ("c", 2), ("b", 3)]
    assert_rows(store.read("t"), expected)
    assert_rows(first_snapshot.read("t"), [("a", 1), ("b", 1), (None, 1)])
    with store.change() as txn:
        txn.compact("t")
    assert_rows(store.read("t"), expected)
    assert len(store.snapshot().tables["t"].layers) == 1


def test_auto_compaction_limits_layer_count(spark, store, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.store.LAYERS_PER_MERGE", 3)
    expected, layer_counts = {}, []
    for step in range(13):
        upsert_key = f"k{step % 7}"
        delete_key = f"k{step * 3 % 10}"
        with store.change() as txn:
            txn.remove("t", _make_key_value_df(spark, (delete_key, 0)).select("key"))
            txn.upsert("t", _make_key_value_df(spark, (upsert_key, step)), ["key"])
        expected.pop(delete_key, None)
        expected[upsert_key] = step
        layer_counts.append(len(store.snapshot().tables["t"].all_layers()))
    assert layer_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert_rows(store.read("t"), expected.items())


def test_finds_latest_manifest_across_directories(store):
    with store.change() as txn:
        txn.version = 999
    Path(store.root, "_manifests/v000/001").mkdir()
    for expected in (1000, 1001):
        with store.change():
            pass
        assert store.snapshot().version == expected


def test_export_does_not_overwrite_unrelated_files(spark, store, tmp_path):
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError), store.change() as txn:
        _make_key_value_df(spark, ("a", 1)).write.json(
            txn.new_export_folder("t", str(tmp_path / "home"))
        )
    assert [path.name for path in (tmp_path / "home").iterdir()] == ["notes.txt"]


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    with store.change() as txn:
        txn.replace_all(
            {
                "a": _make_key_value_df(spark, ("old", 1)),
                "b": _make_key_value_df(spark, ("old", 1)),
            }
        )
    with pytest.raises(PySparkException), store.change() as txn:
        failing_df = _make_key_value_df(spark, ("new", 0)).selectExpr(
            "key", "1 / value AS value"
        )
        txn.replace_all({"a": _make_key_value_df(spark, ("new", 2)), "b": failing_df})
    assert_rows(store.read("a").union(store.read("b")), [("old", 1)] * 2)


def test_store_root_allows_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "[2025] {a,b} 50%"))
    for version in range(11):
        with store.change() as txn:
            txn.properties["number"] = version
    with store.change() as txn:
        txn.replace("t", _make_key_value_df(spark, ("a", txn.properties["number"])))
    assert_rows(store.read("t"), [("a", 10)])


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.replace("t", _make_key_value_df(spark, ("slow", 1)))
        with store.change() as fast_txn:
            fast_txn.replace("t", _make_key_value_df(spark, ("quick", 1)))
    assert_rows(store.read("t"), [("quick", 1)])


def test_cleanup_removes_only_scratch_folders_in_scope(spark, tmp_path):
    outside = SharedPath(spark, create_scratch_folder(spark))
    with scratch_scope():
        inside = SharedPath(spark, create_scratch_folder(spark))
        assert inside.exists()
    SharedPath(spark, str(tmp_path)).release_temporary()
    assert outside.exists() and Path(tmp_path).exists() and not inside.exists()


def test_tasks_use_session_s3_settings(spark, monkeypatch, request):
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    # The credentials and endpoint are fictitious test data.
    s3a_options = {
        "access.key": "everyone",
        "secret.key": "made-up",
        "endpoint.region": "eu-west-1",
        "bucket.old.files.access.key": "archivist",
        "bucket.old.files.endpoint": "storage.example:9000",
        "bucket.old.files.connection.ssl.enabled": "false",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, value in s3a_options.items():
        hadoop_conf.set(f"fs.s3a.{name}", value)
        request.addfinalizer(lambda name=name: hadoop_conf.unset(f"fs.s3a.{name}"))
    settings = get_storage_settings(spark)
    common_options = {"secret_key": "made-up", "region": "eu-west-1"}

    default_fs = fs.S3FileSystem(access_key="everyone", **common_options)
    bucket_fs = fs.S3FileSystem(
        access_key="archivist",
        endpoint_override="storage.example:9000",
        scheme="http",
        **common_options,
    )
    assert default_fs != bucket_fs
    assert storage_of("s3a://reports/a%20b", settings) == (default_fs, "reports/a b/")
    assert storage_of("s3a://old.files/", settings) == (bucket_fs, "old.files/")
