"""Test that any failure leaves one complete export that is consistent with the tables."""

import json
import os
import subprocess
import sys
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerloom.sources import exports, task_files
from ledgerloom.sources.folders import move_files
from ledgerloom.sources.json_records import write_json_records
from ledgerloom.sources.shared_path import SharedPath
from ledgerloom.sources.store import StoreTransaction, Store
from tests.builders import write_tree

# A job in which each task's first attempt fails partway through writing its second file.
RETRIED_JOB_SCRIPT = """
import sys
from pyspark import TaskContext
from ledgerloom.session import build_session
from ledgerloom.sources.task_files import write_files

def spell(batches):
    def chunks(number):
        yield b"%d" % number
        if number % 2 and not TaskContext.get().attemptNumber():
            raise OSError("made up for the test")
        yield b" is complete"
    return (chunks(number) for batch in batches for number in batch["id"].to_pylist())

spark = build_session({"spark.master": "local[2, 2]", "spark.checkpoint.dir": sys.argv[1]})
write_files(spark.range(6, numPartitions=3), sys.argv[2], "txt", spell)
"""


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the writer process."""


def _write_exports(txn: StoreTransaction, n_rows: int) -> None:
    df = txn.replace("t", txn.spark.range(n_rows, numPartitions=2))
    for name in ("one", "two"):
        write_json_records(df, txn.new_export_folder(name))


def _get_row_counts(store: Store) -> set[int]:
    """Return the distinct row counts of the table and of its exports as external readers see them."""
    row_counts = {store.read("t").count()}
    for name in ("one", "two"):
        lines = "".join(
            part.read_text() for part in Path(store.root, name).rglob("*.json")
        )
        ids = sorted(json.loads(line)["id"] for line in lines.splitlines())
        assert ids == list(range(len(ids)))
        row_counts.add(len(ids))
    return row_counts


@pytest.fixture(params=["renaming", "copying"])
def storage_kind(request, monkeypatch) -> None:
    if request.param == "copying":
        monkeypatch.setattr(exports, "COPYING_SCHEMES", ("file:",))


def test_conflicting_commit_does_not_modify_exports(store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        _write_exports(slow_txn, 5)
        with store.change() as fast_txn:
            _write_exports(fast_txn, 1)
    assert _get_row_counts(store) == {1}


@pytest.mark.usefixtures("storage_kind")
def test_exports_are_consistent_after_crash_at_any_publish_step(store, monkeypatch):
    with store.change() as txn:
        _write_exports(txn, 1)
    original_move_to = SharedPath.move_to
    for crash_step in range(5):
        step_counter = count()

        def move_or_crash(source: SharedPath, target: SharedPath) -> None:
            if next(step_counter) == crash_step:
                raise SimulatedCrash
            original_move_to(source, target)

        with monkeypatch.context() as patch, pytest.raises(
            SimulatedCrash
        ), store.change() as txn:
            _write_exports(txn, 10 + crash_step)
            patch.setattr(SharedPath, "move_to", move_or_crash)
        assert _get_row_counts(Store(store.spark, store.root)) == {
            10 + crash_step if crash_step else 1
        }


@pytest.mark.usefixtures("storage_kind")
def test_stale_writer_does_not_overwrite_newer_export(store, monkeypatch):
    with monkeypatch.context() as patch, store.change() as stale_txn:
        _write_exports(stale_txn, 2)
        patch.setattr(StoreTransaction, "finish_exports", lambda txn: None)
    with store.change() as txn:
        _write_exports(txn, 3)
    stale_txn.finish_exports()
    assert _get_row_counts(store) == {3}


def test_rejected_export_path_rolls_back_table_changes(spark, store, tmp_path):
    existing_dir = write_tree(tmp_path / "home", {"notes.txt": b"mine"})
    with pytest.raises(FileExistsError), store.change() as txn:
        write_json_records(
            txn.replace("t", spark.range(1)), txn.new_export_folder("t", existing_dir)
        )
    assert not store.snapshot().tables


def test_move_files_is_idempotent_and_fails_on_missing_file(spark, tmp_path):
    write_tree(tmp_path, {"old/a": b"1", "new/d/b": b"2"})
    folders = str(tmp_path / "old"), str(tmp_path / "new")
    assert (
        move_files(spark.createDataFrame([("a",), ("d/b",)], ["path"]), *folders) == 2
    )
    assert (tmp_path / "new/a").read_bytes() == b"1"
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        move_files(spark.createDataFrame([("lost",)], ["path"]), *folders)


def test_task_attempts_write_to_distinct_files(spark, tmp_path, monkeypatch):
    original_attempt = task_files._attempt

    def run_with_duplicate_attempt(storage, prefix, extension, serialize, batches):
        first_results = list(
            original_attempt(storage, prefix, extension, serialize, batches)
        )
        list(
            original_attempt(
                storage, prefix, extension, lambda _: [[b"from the rival"]], None
            )
        )
        yield from first_results

    monkeypatch.setattr(task_files, "_attempt", run_with_duplicate_attempt)
    df = spark.range(3, numPartitions=3)
    output_dir = tmp_path / "out" / "files"
    assert (
        task_files.write_files(
            df, str(output_dir), "txt", lambda b: ([b"kept"] for _ in b)
        )
        == 3
    )
    assert [file.read_bytes() for file in output_dir.iterdir()] == [b"kept"] * 3
    assert os.listdir(output_dir.parent) == ["files"]


def test_failed_attempts_leave_no_output_files(tmp_path):
    command = [
        sys.executable,
        "-c",
        RETRIED_JOB_SCRIPT,
        tmp_path / "steps",
        tmp_path / "out",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=200)
    actual = sorted(file.read_bytes() for file in (tmp_path / "out").iterdir())
    assert actual == [b"%d is complete" % i for i in range(6)]
