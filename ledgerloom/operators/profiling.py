"""Exact data profiling: value frequencies, null counts, histograms and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ledgerloom.functions.text import EMPTY_LABEL, fill_null_label, normalize_spelling
from ledgerloom.operators.columns import quoted
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import ranking_order, number_rows, running_total
from ledgerloom.sources.scratch import materialize


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `(column_name, value, n)` for several columns in one pass, with nulls labelled."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    labelled = unpivoted.withColumn("value", fill_null_label(col("value"), EMPTY_LABEL))
    return labelled.groupBy("column_name", "value").agg(count("*").alias("n"))


def rank_values(counts: DataFrame) -> DataFrame:
    """Add `value_rank` to the output of `value_counts`, by descending frequency per column."""
    ranked = number_rows(
        counts, ranking_order("n", "value"), "value_rank", ["column_name"]
    )
    return ranked.withColumn("value_rank", col("value_rank").cast("int"))


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return values that share a normalized spelling, each with the most frequent variant."""
    values = materialize(
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("value").alias("n"))
        .filter(col("n") > 0)
        .withColumn(
            "family",
            struct("column_name", normalize_spelling(col("value")).alias("form")),
        )
    )
    variant_groups = (
        values.groupBy("family")
        .agg(
            count("*").alias("count"),
            min_by("value", struct(-col("n"), "value")).alias("usual_value"),
        )
        .filter(col("count") > 1)
    )
    variants = lookup_join(
        values, variant_groups, "family", salt_by="value", key_counts=variant_groups
    )
    return variants.select("column_name", "value", "n", "usual_value")


def profile_columns(
    df: DataFrame, weight_col: str | None = None, first_column_no: int = 1
) -> DataFrame:
    """Return the data type and the non-null and null counts of every column, in one pass.

    If `weight_col` is given, each row contributes its weight to the counts instead of 1.
    """

    def count_if(condition: Column) -> Column:
        return coalesce(
            F.sum(when(condition, col(weight_col) if weight_col else 1)), lit(0)
        )

    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(column_no).alias("column_no"),
            lit(data_type).alias("data_type"),
            count_if(isnotnull(quoted(name))).alias("non_null"),
            count_if(isnull(quoted(name))).alias("n_null"),
            count_if(lit(True)).alias("n_rows"),
        )
        for column_no, (name, data_type) in enumerate(
            df.drop(weight_col or "").dtypes, first_column_no
        )
    ]
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Return `(bin, lower, upper, n)` for equal-width bins between the minimum and the maximum.

    Empty bins are kept, the last bin includes its upper edge, and the range of a constant column
    is extended by 0.5 on each side. Scans the input twice.
    """
    spark = df.sparkSession
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return spark.createDataFrame(
            [], "bin int, lower double, upper double, n bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = [low + i * width for i in range(bins)] + [float(high)]

    bin_no = _bin_index(col(column), edges, 1, bins).alias("bin")
    all_bins = spark.range(1, bins + 1, numPartitions=1).select(
        col("id").cast("int").alias("bin"), lit(None).alias("value")
    )
    values = df.select(bin_no, col(column).alias("value")).unionByName(all_bins)
    edge_array = lit(edges)
    return (
        values.groupBy("bin")
        .agg(count("value").alias("n"))
        .select(
            "bin",
            edge_array[col("bin") - 1].alias("lower"),
            edge_array[col("bin")].alias("upper"),
            "n",
        )
    )


def _bin_index(value: Column, edges: Sequence[float], first: int, last: int) -> Column:
    """Find a value's bin by binary search; dividing by the width misassigns values on an edge."""
    if first == last:
        return lit(first)
    middle = (first + last) // 2
    lower_half = _bin_index(value, edges, first, middle)
    return when(value < edges[middle], lower_half).otherwise(
        _bin_index(value, edges, middle + 1, last)
    )


def quartiles(df: DataFrame, column: str, by: str) -> DataFrame:
    """Return each group's exact `q1` and `q3`: the values at ranks ceil(n/4) and ceil(3n/4).

    Values are pre-aggregated into counts, and their running total is range-partitioned, so no
    task holds a whole group. `count` is n, the number of non-null values in the group.
    """
    values = df.filter(col(column).isNotNull())
    group_key = struct(by).alias("group")
    group_sizes = materialize(values.groupBy(by).count().select(group_key, "count"))
    counts = values.groupBy(by, column).agg(count("*").alias("n"))
    cumulative_counts = running_total(
        counts, col("n"), [column], "last_place", [by]
    ).select("*", group_key)

    def get_quartile(quartile: int) -> Column:
        return F.min(
            when(col("last_place") * 4 >= col("count") * quartile, col(column))
        )

    return (
        lookup_join(
            cumulative_counts,
            group_sizes,
            "group",
            salt_by=column,
            key_counts=group_sizes,
        )
        .groupBy(by, "count")
        .agg(get_quartile(1).alias("q1"), get_quartile(3).alias("q3"))
    )


def find_outliers(
    df: DataFrame, column: str, by: str, key: str, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return rows more than `iqr_multiplier` interquartile ranges outside their group's quartiles.

    Adds `q1`, `q3` and `side`. `key` must be a unique column. Rows with a null `by` form their own
    group. Scans the input twice.
    """
    group_key = struct(by)
    group_quartiles = materialize(
        quartiles(df, column, by).withColumn("group", group_key).drop(by)
    )
    non_null_df = df.filter(col(column).isNotNull()).withColumn("group", group_key)
    margin = iqr_multiplier * (col("q3") - col("q1"))
    too_high = col(column) > col("q3") + margin
    too_low = col(column) < col("q1") - margin
    return (
        lookup_join(
            non_null_df,
            group_quartiles.drop("count"),
            "group",
            salt_by=key,
            key_counts=group_quartiles,
        )
        .filter(too_high | too_low)
        .select(
            *df.columns,
            "q1",
            "q3",
            when(too_high, "high").otherwise("low").alias("side")
        )
    )
