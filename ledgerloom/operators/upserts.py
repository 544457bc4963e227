"""Change detection for upserts into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def classify_changes(
    incoming: DataFrame, stored: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add the matching stored row as `old`, and an `outcome`: 'inserted', 'updated' or 'unchanged'.

    Both tables must be unique on `key`. The comparison of `value_cols` is null-safe.
    """
    previous = stored.select(key, struct("*").alias("old"))
    old_values = struct(*(col("old")[name].alias(name) for name in value_cols))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(old_values == struct(*value_cols), "unchanged")
        .otherwise("updated")
    )
    return incoming.join(previous, key, "left").withColumn("outcome", outcome)


def with_outcomes(df: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """Left join the last upsert's outcomes, marking rows absent from that upsert as 'untouched'."""
    return df.join(outcomes, key, "left").fillna("untouched", ["outcome"])
