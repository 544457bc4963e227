"""Flag rows with duplicate keys without dropping them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize


def row_sort_key(order_by: Sequence[str]) -> Column:
    """Return a single sort key: the ordering column itself, or a struct if there are several."""
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def mark_repeats(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add `repeat_of`: null on each key's first row, and that row's sort key on its duplicates.

    A window would send all rows of a key to one task. Instead, an aggregation finds the duplicate
    keys, and a join that salts hot keys attaches their first sort key. Null keys are never flagged.
    """
    with_sort_key = df.withColumn("_place", row_sort_key(order_by))
    duplicate_keys = materialize(
        with_sort_key.groupBy(key)
        .agg(F.min("_place").alias("_first"), count(key).alias("count"))
        .filter(col("count") > 1)
    )
    joined = lookup_join(
        with_sort_key,
        duplicate_keys.drop("count"),
        key,
        salt_by="_place",
        how="left",
        key_counts=duplicate_keys,
    )
    repeat_of = when(col("_first") != col("_place"), col("_first"))
    return joined.withColumn("repeat_of", repeat_of).drop("_first", "_place")
