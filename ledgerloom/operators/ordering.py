"""Operators that depend on row order: deduplication, top-k, ranking and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
)

from ledgerloom.operators.sizing import estimate_table_bytes
from ledgerloom.sources.scratch import materialize

Columns = Sequence[Column | str]

# Materialized tables up to this size use a plain window instead of range partitioning.
SINGLE_TASK_BYTES = 2**19


def ranking_order(measure: str, key: str) -> list[Column]:
    """Return the report sort order: measure descending, then key ascending, nulls last in both."""
    return [desc_nulls_last(measure), asc_nulls_last(key)]


def top_k_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a huge group shuffles `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def keep_first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the first row in order (`dropDuplicates` picks arbitrarily)."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top(df: DataFrame, order_by: Columns, k: int, rank_column: str) -> DataFrame:
    """Return the top `k` rows overall, numbered from 1 in `rank_column`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )


def number_rows(
    df: DataFrame,
    order_by: Columns,
    output_column: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each `partition_by` group from 1. Scales to groups of any size."""
    return running_total(df, lit(1), order_by, output_column, partition_by)


def running_total(
    df: DataFrame,
    value: Column,
    order_by: Columns,
    output_column: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `value` per `partition_by` group, including the current row.

    The ordering must have no ties. Large tables are range-partitioned and summed in parallel, and
    each range is then offset by the total of the preceding ranges.
    """
    materialized = materialize(df)
    cumulative_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    if estimate_table_bytes(materialized) <= SINGLE_TASK_BYTES:
        return materialized.withColumn(
            output_column,
            F.sum(value).over(cumulative_window.partitionBy(*partition_by)),
        )

    # Range boundaries are sampled, so materialize the ranges to keep them stable across both reads.
    group_key = struct(lit(0).alias("_all"), *partition_by)
    ranges = materialize(
        materialized.repartitionByRange(*partition_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_group", group_key)
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy("_group", "_range")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_group", "_range", F.sum("_sum").over(preceding_window).alias("_offset")
        )
        .filter(col("_offset").isNotNull())
    )
    # Only a range's first group can span an earlier range, so each range has at most one offset.
    local_total = F.sum(value).over(cumulative_window.partitionBy("_group", "_range"))
    return ranges.join(broadcast(offsets), ["_group", "_range"], "left").select(
        *df.columns, (coalesce("_offset", lit(0)) + local_total).alias(output_column)
    )
