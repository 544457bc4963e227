"""Streaming jobs for raw transactions: cleaning, running totals and data quality metrics.

Rows are expected in ascending `row_no` order. These jobs do not use watermarks: duplicates are
detected however late they arrive, and late rows update the totals for their transaction month.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.dates import in_date_range, parse_timestamp
from ledgerloom.functions.identifiers import is_uuid
from ledgerloom.functions.numbers import parse_amount
from ledgerloom.operators.client_reports import TIER_COLUMN, monthly_tier_totals
from ledgerloom.operators.forecast import MEASURES, Forecast, index_months
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.reports import totals_by, with_month
from ledgerloom.operators.transactions import (
    PARSED_COLUMNS,
    MarkedTransactions,
    parse_transaction_id,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import StoreTransaction, Store
from ledgerloom.streaming.runner import increment_totals, build_store_writer

# A row is late if it is received more than this many hours after its transaction time.
LATE_AFTER_HOURS = 168


def _build_dedup_writer(
    raw: DataFrame,
    store: Store,
    write_batch: Callable[[StoreTransaction, MarkedTransactions], None],
) -> DataStreamWriter:
    """Build a writer that flags duplicates in each micro-batch and passes it to `write_batch`.

    Streaming `dropDuplicates` would keep an arbitrary row per ID and discard the rest. Instead,
    the state holds a few aggregates per ID. Aggregates for duplicate IDs are unioned with the
    batch's rows, so the cost of a batch does not grow with the history. Once a batch has selected
    the first row for an ID, that choice is final even if later rows arrive out of order.
    """
    keyed_df = raw.withColumn("_id", parse_transaction_id(col("transaction_id")))
    history = struct(
        F.min("row_no").alias("first_row_no"),
        (F.min("batch_time") != F.max("batch_time")).alias("came_earlier"),
        count("_id").alias("count"),
    )
    duplicate_ids_df = (
        keyed_df.withColumn("batch_time", current_timestamp())
        .groupBy("_id")
        .agg(when(count("_id") > 1, history).alias("_history"))
        .filter(col("_history").isNotNull())
    )

    def apply_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        # Parquet predicate pushdown works on struct fields, but not on the struct itself.
        is_data_row = col("_history.count").isNull()
        first_row_no = col("_history.first_row_no")
        history_df = materialize(
            batch_df.filter(~is_data_row).select("_id", "_history")
        )
        records_df = batch_df.filter(is_data_row).drop("_history")
        is_duplicate = col("_history.came_earlier") | (col("row_no") != first_row_no)
        # Only duplicate IDs can skew the join, and the state already has their counts.
        key_counts_df = history_df.select("_id", "_history.count")
        marked_df = lookup_join(
            records_df,
            history_df,
            "_id",
            salt_by="row_no",
            how="left",
            key_counts=key_counts_df,
        ).select(*raw.columns, when(is_duplicate, first_row_no).alias("repeat_of"))
        write_batch(txn, MarkedTransactions(marked_df))

    return build_store_writer(
        keyed_df.unionByName(duplicate_ids_df, allowMissingColumns=True),
        store,
        apply_batch,
    )


def clean_stream(raw: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that appends clean rows to `transactions` and rejected rows to `quarantine`."""

    def write_batch(txn: StoreTransaction, batch: MarkedTransactions) -> None:
        with batch.judged_once():
            run_concurrently(
                store.spark,
                lambda: txn.append("transactions", batch.rows),
                lambda: txn.append("quarantine", batch.rejected),
            )

    return _build_dedup_writer(raw, store, write_batch)


def build_tier_revenue_stream(
    raw: DataFrame, clients_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Build a writer that incrementally updates `monthly_tiers`.

    `clients_df` must be a cleaned client table read from storage.
    """

    def write_batch(txn: StoreTransaction, batch: MarkedTransactions) -> None:
        increments_df = monthly_tier_totals(batch.rows, clients_df)
        increment_totals(txn, "monthly_tiers", increments_df, ["month", TIER_COLUMN])

    return _build_dedup_writer(
        raw.select("row_no", *PARSED_COLUMNS), store, write_batch
    )


def forecast_stream(raw: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that updates `months` and recomputes `forecast_series` for each batch."""

    def write_batch(txn: StoreTransaction, batch: MarkedTransactions) -> None:
        increments_df = totals_by(with_month(batch.rows), "month").select(
            "month", *MEASURES
        )
        increment_totals(txn, "months", increments_df, ["month"])
        txn.replace(
            "forecast_series", Forecast(index_months(txn.read("months"))).series
        )

    return _build_dedup_writer(
        raw.select("row_no", *PARSED_COLUMNS), store, write_batch
    )


def delivery_quality(raw: DataFrame) -> DataFrame:
    """Count quality check failures in 7-day sliding windows that start at each midnight.

    Each row is validated independently.
    """
    event_time = col("moment")
    deadline = event_time + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    failure_flags = {
        "invalid_id": ~is_uuid(col("transaction_id")),
        "invalid_client": ~is_uuid(col("client_id")),
        "bad_date": ~in_date_range(event_time),
        "bad_amount": parse_amount(col("amount")).isNull(),
        "late_rows": in_date_range(event_time) & (col("received_at") > deadline),
    }
    return (
        raw.withColumn("moment", parse_timestamp(col("transaction_date")))
        .withColumns(failure_flags)
        .groupBy(window("received_at", "7 days", "1 day"))
        .agg(
            count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in failure_flags)
        )
        .select(
            col("window.start").cast("date").alias("window_start"),
            "n_rows",
            *failure_flags
        )
    )


def quality_stream(raw: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that upserts quality metrics for updated windows into `delivery_quality`."""

    def apply_batch(txn: StoreTransaction, windows_df: DataFrame) -> None:
        txn.upsert("delivery_quality", windows_df, ["window_start"])

    return build_store_writer(delivery_quality(raw), store, apply_batch)
