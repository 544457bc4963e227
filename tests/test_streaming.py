"""Test that streams match batch results across micro-batch boundaries, restarts and failures."""

import os
from collections.abc import Callable
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.operators.transactions import TRANSACTION_COLUMNS
from ledgerloom.plans.crawl import read_documents
from ledgerloom.queries import inputs
from ledgerloom.queries.search import write_search_index
from ledgerloom.queries.sql import load_sql
from ledgerloom.sources.store import StoreTransaction
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import documents, transactions
from ledgerloom.streaming.runner import read_parquet_stream, run_available_now
from tests.brute_force.texts import load_corpus
from tests.builders import write_rows
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.odd_tables import TABLES

SORTED_RAW_TRANSACTIONS = sorted(TABLES["raw_transactions"])


@pytest.fixture
def run_stream(spark, tmp_path, monkeypatch, configure):
    """Stream rows from three files, failing the second batch once before and once after commit."""
    configure("spark.sql.shuffle.partitions", 2)
    original_publish = StoreTransaction.publish
    failures = ["before", "after"]

    def publish_with_failures(txn: StoreTransaction) -> None:
        failure_point = (
            failures.pop(0)
            if failures and txn.properties.get("last_batch") == 1
            else None
        )
        if failure_point != "before":
            original_publish(txn)
        if failure_point:
            raise ConnectionError("The job is stopped for the test")

    def run(table: str, rows: list[tuple], build_stream: Callable) -> None:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for part, (start, end) in enumerate(
            pairwise(len(rows) * n // 3 for n in range(4))
        ):
            write_rows(input_dir / f"{part}.parquet", table, rows[start:end])
            os.utime(input_dir / f"{part}.parquet", (part + 1, part + 1))
        monkeypatch.setattr(StoreTransaction, "publish", publish_with_failures)
        for _ in list(failures):
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_available_now(
                    build_stream(
                        read_parquet_stream(
                            spark, str(input_dir), table, files_per_batch=1
                        )
                    )
                )
        run_available_now(
            build_stream(
                read_parquet_stream(spark, str(input_dir), table, files_per_batch=1)
            )
        )

    return run


@pytest.mark.usefixtures("as_if_huge")
def test_clean_stream(run_stream, store, odd_dir):
    run_stream(
        "raw_transactions",
        SORTED_RAW_TRANSACTIONS,
        lambda raw: transactions.clean_stream(raw, store),
    )
    clean_df = store.read("transactions").select(*TRANSACTION_COLUMNS)
    assert_matches_sql(clean_df, odd_dir, load_sql("clean_transactions"))
    quarantined_df = store.read("quarantine").select(
        "row_no", "reason", "repeat_of", "transaction_id", "transaction_date"
    )
    assert_rows(
        quarantined_df, run_sql(odd_dir, load_sql("quarantine_transactions")).fetchall()
    )


def test_deduplicates_out_of_order_rows_by_id(run_stream, store):
    rows = SORTED_RAW_TRANSACTIONS[::-1]
    run_stream(
        "raw_transactions", rows, lambda raw: transactions.clean_stream(raw, store)
    )
    ids = [row.transaction_id for row in store.read("transactions").collect()]
    assert len(set(ids)) == len(ids) == len(rows) - store.read("quarantine").count()


def test_tier_revenue_stream(spark, run_stream, store, odd_dir):
    clients = inputs.clients(spark, odd_dir)
    run_stream(
        "raw_transactions",
        SORTED_RAW_TRANSACTIONS,
        lambda raw: transactions.build_tier_revenue_stream(raw, clients, store),
    )
    assert_matches_sql(store.read("monthly_tiers"), odd_dir, load_sql("monthly_tiers"))


def test_forecast_stream_with_compaction(run_stream, store, odd_dir, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.store.LAYERS_PER_MERGE", 3)
    run_stream(
        "raw_transactions",
        SORTED_RAW_TRANSACTIONS,
        lambda raw: transactions.forecast_stream(raw, store),
    )
    series = store.read("forecast_series")
    series = series.select("month", "kind", "transactions_count", "total_revenue")
    assert_matches_sql(series, odd_dir, load_sql("months_with_forecast"))
    assert len(store.snapshot().tables["months"].layers) == 1


def test_quality_stream(run_stream, store, odd_dir):
    rows = TABLES["raw_transactions"]
    run_stream(
        "raw_transactions", rows, lambda raw: transactions.quality_stream(raw, store)
    )
    assert_matches_sql(
        store.read("delivery_quality"), odd_dir, load_sql("delivery_quality")
    )


def test_alert_stream(spark, run_stream, store, odd_dir):
    searches = read_table(spark, odd_dir, "saved_searches")
    analyzer = inputs.build_analyzer(spark, odd_dir)
    run_stream(
        "file_texts",
        TABLES["file_texts"],
        lambda texts: documents.build_alert_stream(texts, searches, analyzer, store),
    )
    corpus = load_corpus(odd_dir)
    assert_rows(store.read("alerts"), corpus.alerts())
    assert store.read("postings").count() == sum(map(len, corpus.vectors.values()))


def test_traffic_stream(spark, run_stream, store, odd_dir):
    index_store = write_search_index(spark, odd_dir)
    analyzer = inputs.build_analyzer(spark, odd_dir)
    run_stream(
        "search_log",
        TABLES["search_log"],
        lambda requests: documents.build_traffic_stream(
            requests, index_store, analyzer, store
        ),
    )
    assert_rows(store.read("search_traffic"), load_corpus(odd_dir).traffic())
