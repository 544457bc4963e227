"""Streaming jobs for file change events, new documents and search requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.operators.joins import semi_join_stored
from ledgerloom.operators.ordering import keep_first_per_key
from ledgerloom.operators.search import find_matching_files
from ledgerloom.operators.search_log import (
    RequestBatch,
    deduplicate_requests,
    hourly_traffic,
)
from ledgerloom.operators.text_analysis import Analyzer
from ledgerloom.plans.crawl import apply_notices
from ledgerloom.plans.index import extend_index, open_index
from ledgerloom.sources.store import StoreTransaction, Store
from ledgerloom.streaming.runner import increment_totals, build_store_writer

_ALERT_KEY = ["query_id", "path"]


def crawl_stream(changes_df: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that applies possibly out-of-order change events to the `documents` table."""
    return build_store_writer(changes_df, store, apply_notices)


def build_alert_stream(
    texts_df: DataFrame, searches_df: DataFrame, analyzer: Analyzer, store: Store
) -> DataStreamWriter:
    """Build a writer that indexes incoming documents and generates saved-search alerts.

    A row is appended to `alerts` the first time a path matches a saved search.
    """
    terms_df = analyzer.terms(searches_df)

    def apply_batch(txn: StoreTransaction, files_df: DataFrame) -> None:
        batch_index = extend_index(txn, analyzer.tuned_to(files_df).postings(files_df))
        matches_df = find_matching_files(
            terms_df, batch_index.narrowed_to(terms_df), files_df
        )
        alerts_df = keep_first_per_key(matches_df, _ALERT_KEY, ["file_id"])
        paths_df = files_df.select("path").distinct()
        existing_df = semi_join_stored(
            txn.read("alerts", or_empty_like=alerts_df), paths_df, ["path"]
        )
        txn.append("alerts", alerts_df.join(existing_df, _ALERT_KEY, "left_anti"))
        txn.append("files", files_df)

    return build_store_writer(texts_df, store, apply_batch)


def build_traffic_stream(
    requests_df: DataFrame, index_store: Store, analyzer: Analyzer, store: Store
) -> DataStreamWriter:
    """Build a writer that maintains hourly totals in `search_traffic`.

    Requests are deduplicated and evaluated against the index in `index_store`.
    """

    def apply_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        batch = RequestBatch(batch_df, analyzer)
        hit_counts_df = batch.hit_counts(
            open_index(index_store.snapshot(), batch.terms)
        )
        increment_totals(
            txn, "search_traffic", hourly_traffic(hit_counts_df), ["hour_start"]
        )

    return build_store_writer(deduplicate_requests(requests_df), store, apply_batch)
