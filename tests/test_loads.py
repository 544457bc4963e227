"""Tests that loads and incremental updates are idempotent and match a full rebuild."""

import pytest
from ledgerloom.plans import deliveries
from ledgerloom.plans.index import extend_index, open_index
from ledgerloom.queries import inputs
from ledgerloom.sources.tables import SCHEMAS, read_table
from tests.brute_force.texts import load_corpus
from tests.builders import make_uuid
from tests.compare import assert_rows


def test_bucket_count_increases_as_index_grows(spark, odd_dir, store, monkeypatch):
    monkeypatch.setattr("ledgerloom.plans.index.FEWEST_BUCKETS", 1)
    monkeypatch.setattr("ledgerloom.plans.index.TASK_BYTES", 100)
    analyzer = inputs.build_analyzer(spark, odd_dir)
    texts_df = read_table(spark, odd_dir, "file_texts")
    for batch_filter in ("file_id = 7", "file_id IN (12, 13)"):
        with store.change() as txn:
            extend_index(txn, analyzer.postings(texts_df.filter(batch_filter)))
    assert store.snapshot().properties["index_buckets"] >= 4
    index = open_index(store.snapshot(), spark.sql("SELECT 'loan' AS lexeme"))
    assert_rows(index.postings.select("file_id"), [(7,), (12,), (13,)])


def test_late_arriving_row_with_lower_row_no_can_empty_a_month(spark, store):
    def load_delivery(*transactions: tuple):
        rows = [
            (row_no, make_uuid(key), None, f"{month}-01 00:00:00", amount, *[None] * 5)
            for row_no, key, month, amount in transactions
        ]
        with store.change() as txn:
            raw_df = spark.createDataFrame(rows, SCHEMAS["raw_transactions"])
            return deliveries.restate_months(txn, raw_df)

    load_delivery(
        (10, 1, "2025-01", "5"), (11, 2, "2025-02", "7"), (12, 3, "2025-03", "9")
    )
    late_rows = (1, 1, "2025-04", "6"), (2, 2, "2025-02", "7"), (20, 3, "2025-05", "1")
    assert_rows(
        load_delivery(*late_rows),
        [
            ("2025-01", 1, 5.0, 0, 0.0, "restated"),
            ("2025-02", 1, 7.0, 1, 7.0, "restated"),
            ("2025-03", 1, 9.0, 1, 9.0, "unchanged"),
            ("2025-04", None, None, 1, 6.0, "new"),
        ],
    )
    assert_rows(load_delivery(*late_rows).select("outcome"), [("unchanged",)] * 3)


def test_small_delivery_avoids_full_scan_of_stored_ids(
    spark, sample_dir, store, configure
):
    def count_matched_and_scanned_rows(ids: list[str]) -> tuple[int, int]:
        incoming_df = spark.createDataFrame(
            [(transaction_id,) for transaction_id in ids], "transaction_id string"
        )
        existing_df = deliveries.lookup_existing_rows(txn, incoming_df)
        n_matched = len(existing_df.collect())
        scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    with store.change() as txn:
        deliveries.merge_delivery(
            txn, read_table(spark, sample_dir, "raw_transactions")
        )
    configure("spark.sql.adaptive.enabled", False)
    stored_ids = [row.transaction_id for row in txn.read("first_rows").collect()]
    new_ids = [stored_id[:-6] + "abcdef" for stored_id in stored_ids[::20]]
    assert count_matched_and_scanned_rows(new_ids) == (0, 0)
    n_matched, n_scanned = count_matched_and_scanned_rows([*new_ids, stored_ids[0]])
    assert n_matched == 1 and n_scanned < len(stored_ids) / 10
