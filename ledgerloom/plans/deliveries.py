"""Incrementally merge new batches into stored transactions without reprocessing history.

The `first_rows` table holds the parsed first row for each id. Rows with invalid dates are kept
so that later duplicates are still rejected; `read_stored_transactions` filters them out. The
table is partitioned by month, and looking up a batch's ids reads only three columns. For small
batches, Bloom filters prune the scan to row groups that contain one of those ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, quote, when

from ledgerloom.functions.dates import in_date_range, to_year_month
from ledgerloom.operators.forecast import MEASURES
from ledgerloom.operators.joins import semi_join_stored
from ledgerloom.operators.reports import totals_by, with_month
from ledgerloom.operators.transactions import CleanTransactions, filter_valid_dates
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import StoreTransaction, Snapshot

# Maximum number of ids to push down to the scan as an IN filter.
MAX_FILTER_IDS = 20_000

_ID_COLUMN = "transaction_id"
# About 7 bytes per id keeps false positives rare, even when probing for thousands of new ids.
_BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{_ID_COLUMN}": "true",
    f"parquet.bloom.filter.fpp#{_ID_COLUMN}": "1e-7",
    f"parquet.bloom.filter.candidates.number#{_ID_COLUMN}": "10",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(16 * 2**20),
}


def read_stored_transactions(snapshot: Snapshot) -> DataFrame:
    """Read the clean transactions from all batches merged so far."""
    return filter_valid_dates(snapshot.read("first_rows"))


def merge_delivery(change: StoreTransaction, raw: DataFrame) -> DataFrame:
    """Merge a batch of raw rows, keeping the lowest `row_no` per id regardless of arrival order.

    Only the batch is cleaned and written, and the merge is idempotent. Returns the
    `transaction_date` of every inserted or removed row.
    """
    incoming = CleanTransactions(raw).first_rows
    if "first_rows" not in change.tables:
        return _append_first_rows(change, incoming)

    incoming = materialize(incoming)
    existing = lookup_existing_rows(change, incoming).select(
        _ID_COLUMN, col("row_no").alias("stored_row_no"), "transaction_date"
    )
    conflicts = materialize(
        existing.join(incoming.select(_ID_COLUMN, "row_no"), _ID_COLUMN)
    )
    incoming_wins = col("row_no") < col("stored_row_no")
    superseded = conflicts.filter(incoming_wins)
    inserted = _append_first_rows(
        change, incoming.join(conflicts.filter(~incoming_wins), _ID_COLUMN, "left_anti")
    )
    change.remove("first_rows", superseded.select(_ID_COLUMN))
    return inserted.unionByName(superseded.select("transaction_date"))


def lookup_existing_rows(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Return the stored `first_rows` whose ids appear in the cleaned `incoming` rows."""
    history = snapshot.read("first_rows")
    ids = incoming.select(quote(_ID_COLUMN)).take(MAX_FILTER_IDS + 1)
    if len(ids) > MAX_FILTER_IDS:
        return semi_join_stored(history, incoming, [_ID_COLUMN])
    # Sending Spark one SQL string is much faster than building thousands of literal columns.
    return history.filter(
        f"{_ID_COLUMN} IN ({', '.join(quoted for (quoted,) in ids) or 'NULL'})"
    )


def _append_first_rows(change: StoreTransaction, first_rows: DataFrame) -> DataFrame:
    timestamp = col("transaction_date")
    df = first_rows.withColumn(
        "month", when(in_date_range(timestamp), to_year_month(timestamp))
    )
    by_month = df.hint("rebalance", "month")
    change.append(
        "first_rows",
        by_month,
        partition_by="month",
        parquet_options=_BLOOM_FILTER_OPTIONS,
    )
    return change.added("first_rows").select("transaction_date")


def restate_months(change: StoreTransaction, raw: DataFrame) -> DataFrame:
    """Merge raw rows and rewrite only the affected rows of the `months` table.

    Returns every month's old and new totals with an `outcome`: 'new', 'restated' or
    'unchanged'. Affected months are fully recomputed, because subtracting a very large
    superseded amount would leave floating-point error in the total.
    """
    changed_dates = with_month(filter_valid_dates(merge_delivery(change, raw)))
    # Safe to collect: the accepted date range spans at most 432 months.
    affected_months = [
        row.month for row in changed_dates.select("month").distinct().collect()
    ]
    is_affected = col("month").isin(affected_months)
    transactions = read_stored_transactions(change).filter(is_affected)
    totals = totals_by(transactions, "month").select("month", *MEASURES)
    published = change.read("months", or_empty_like=totals)
    change.remove("months", published.filter(is_affected).select("month"))
    change.append("months", totals)

    old = published.toDF("month", "old_count", "old_revenue")
    new = change.read("months").toDF("month", "new_count", "new_revenue")
    outcome = (
        when(col("old_count").isNull(), "new")
        .when(is_affected, "restated")
        .otherwise("unchanged")
    )
    joined = old.join(new, "month", "full").fillna(0, ["new_count", "new_revenue"])
    return joined.withColumn("outcome", outcome)
