"""Join helpers for skewed keys and very large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.operators.sizing import fits_broadcast

# Only this many keys are salted, which bounds their broadcast. Any other key has under 0.1% of
# the rows, and is joined unsalted or split by Spark's adaptive skew handling.
MAX_HOT_KEYS = 1000
# Use several salt buckets per shuffle partition so that hashing distributes hot keys evenly.
SALT_BUCKETS_PER_PARTITION = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    salt_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    row_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key; `how` is 'inner' or any left join.

    The lookup is broadcast if it is within the broadcast threshold. Otherwise, hot keys that would
    dominate a shuffle partition are salted with a hash of the `salt_by` column, and only their
    lookup rows are replicated. Pass `key_counts` (key, count) to skip the scan for hot keys. The
    counts may be approximate but must be deterministic. For a null-safe join, wrap the key in a
    struct. See `fits_broadcast` for `row_bytes`.
    """
    if fits_broadcast(lookup, row_bytes):
        return rows.join(broadcast(lookup), key, how)
    if key_counts is None:
        key_counts = rows.groupBy(key).count()
    hot_keys = broadcast(_find_hot_keys(key_counts, key))
    n_salts = coalesce("_salts", lit(1))
    # Null keys never match, so their rows can be spread across all partitions.
    salt_hash = xxhash64(salt_by)
    salt = when(col(key).isNull(), salt_hash).otherwise(pmod(salt_hash, n_salts))
    salted_rows = rows.join(hot_keys, key, "left").withColumn("_salt", salt)
    replicated_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    if row_bytes:
        # Force a sort-merge join, or Spark might still broadcast based on the on-disk size.
        replicated_lookup = replicated_lookup.hint("merge")
    joined = salted_rows.drop("_salts").join(
        replicated_lookup.drop("_salts"), [key, "_salt"], how
    )
    return joined.drop("_salt")


def semi_join_stored(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large stored table whose keys appear in the incoming batch.

    Prefiltering this way before an outer or anti join lets Spark broadcast a small batch's keys,
    so the stored table is scanned but not shuffled.
    """
    return stored.join(incoming.select(*keys), list(keys), "left_semi")


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Find the most frequent keys and allocate salt buckets in proportion to their row counts."""
    n_partitions = int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = key_counts.orderBy(desc("count"), key).limit(MAX_HOT_KEYS)
    row_fraction = try_divide(col("count"), F.sum("count").over(Window.partitionBy()))
    n_salts = ceil(row_fraction * n_partitions * SALT_BUCKETS_PER_PARTITION)
    return top_keys.select(key, n_salts.alias("_salts")).filter(col("_salts") > 1)
