"""Read and write the persisted inverted index.

`postings` is partitioned by a hash bucket of the lexeme and sorted by lexeme within each file,
so a lookup scans one partition and skips most of its data. `lexemes` stores document frequency
deltas, so updates can append to it without reading it. `file_lengths` lets a ranked search
avoid reading the postings of other lexemes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from ledgerloom.operators.joins import semi_join_stored
from ledgerloom.operators.search import Index, count_files_per_lexeme, file_lengths
from ledgerloom.operators.sizing import TASK_BYTES, estimate_table_bytes
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import StoreTransaction, Snapshot

FEWEST_BUCKETS = 8
MAX_BUCKETS = 4096
# Searches with up to this many distinct lexemes push them down to the scan as filters.
MOST_FILTERED_LEXEMES = 1000


def write_index(
    change: StoreTransaction, postings: DataFrame, sized_for: DataFrame
) -> None:
    """Overwrite the index, deriving the bucket count from the estimated size of `sized_for`."""
    change.properties.update(
        index_buckets=_compute_bucket_count(estimate_table_bytes(sized_for)),
        index_bytes=0,
    )
    for table_name in ("postings", "lexemes", "file_lengths"):
        change.drop(table_name)
    extend_index(change, postings)


def extend_index(change: StoreTransaction, postings: DataFrame) -> Index:
    """Append the postings of new files and return an index covering only those files."""
    _rebucket_if_needed(change)
    new_postings = _append_postings(change, postings)
    run_concurrently(
        change.spark,
        lambda: change.append(
            "lexemes", count_files_per_lexeme(new_postings), sort_by=["lexeme"]
        ),
        lambda: change.append("file_lengths", file_lengths(new_postings)),
    )
    return Index(new_postings, change.added("lexemes"))


def reindex_files(
    change: StoreTransaction, files: DataFrame, postings: DataFrame
) -> DataFrame:
    """Replace all postings of the given files with `postings`.

    Returns the changed `(lexeme, file_id)` pairs, with a `change` column of 'added' or 'removed'.
    """
    _rebucket_if_needed(change)
    key_columns = ["lexeme", "file_id"]
    old_postings = semi_join_stored(change.read("postings"), files, ["file_id"]).select(
        *key_columns
    )
    new_postings = _append_postings(change, postings)
    posting_deltas = materialize(
        new_postings.select(*key_columns)
        .withColumn("step", lit(1))
        .unionByName(old_postings.withColumn("step", lit(-1)))
        .groupBy(*key_columns)
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    file_count_deltas = posting_deltas.groupBy("lexeme").agg(
        F.sum("step").alias("n_files")
    )
    run_concurrently(
        change.spark,
        lambda: change.remove("postings", files.select("file_id")),
        lambda: change.append("lexemes", file_count_deltas),
        lambda: change.remove("file_lengths", files.select("file_id")),
        lambda: change.append("file_lengths", file_lengths(new_postings)),
    )
    change_type = when(col("step") > 0, "added").otherwise("removed")
    return posting_deltas.select(*key_columns, change_type.alias("change"))


def open_index(snapshot: Snapshot, terms: DataFrame | None = None) -> Index:
    """Load the stored index, optionally filtered to the lexemes in `terms`."""
    postings = snapshot.read("postings")
    file_counts = (
        snapshot.read("lexemes")
        .groupBy("lexeme")
        .agg(F.sum("n_files").alias("n_files"))
    )
    full_index = Index(postings.drop("bucket"), file_counts.filter(col("n_files") > 0))
    if terms is None:
        return full_index
    term_rows = (
        terms.select("lexeme", _lexeme_bucket(snapshot))
        .distinct()
        .take(MOST_FILTERED_LEXEMES + 1)
    )
    if len(term_rows) > MOST_FILTERED_LEXEMES:
        return full_index.narrowed_to(terms)
    lexeme_filter = col("lexeme").isin([row.lexeme for row in term_rows])
    bucket_filter = col("bucket").isin({row.bucket for row in term_rows})
    return Index(
        postings.filter(bucket_filter & lexeme_filter).drop("bucket"),
        full_index.lexemes.filter(lexeme_filter),
    )


def _lexeme_bucket(snapshot: Snapshot) -> Column:
    return pmod(F.hash("lexeme"), lit(snapshot.properties["index_buckets"])).alias(
        "bucket"
    )


def _compute_bucket_count(size_bytes: int) -> int:
    return min(max(size_bytes // TASK_BYTES, FEWEST_BUCKETS), MAX_BUCKETS)


def _rebucket_if_needed(change: StoreTransaction) -> None:
    """Repartition the postings once they need at least four times the current bucket count."""
    target_buckets = _compute_bucket_count(
        change.properties.setdefault("index_bytes", 0)
    )
    if target_buckets >= 4 * change.properties.setdefault(
        "index_buckets", FEWEST_BUCKETS
    ):
        postings = change.read("postings").drop("bucket")
        change.drop("postings")
        change.properties.update(index_buckets=target_buckets, index_bytes=0)
        _append_postings(change, postings)
        change.start_layer()


def _append_postings(change: StoreTransaction, postings: DataFrame) -> DataFrame:
    num_buckets = change.properties["index_buckets"]
    # Shuffle on the bucketing hash so each task writes one partition; large partitions are split.
    bucketed = postings.hint("rebalance", num_buckets, "lexeme").select(
        "*", _lexeme_bucket(change)
    )
    change.append(
        "postings", bucketed, partition_by="bucket", sort_by=["lexeme", "file_id"]
    )
    new_postings = change.added("postings")
    change.properties["index_bytes"] += estimate_table_bytes(new_postings)
    return new_postings.drop("bucket")
