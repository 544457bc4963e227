"""Approximate aggregates from fixed-size, mergeable sketches, for when exact ones cost too much."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import to_year_month
from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.functions.text import EMPTY_LABEL, fill_null_label
from ledgerloom.operators.columns import quoted, text_columns, union_all

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, a frequent value's count is off by at most 0.03% of the rows.
MAX_TRACKED_VALUES = 10_000


def estimate_active_clients(transactions: DataFrame) -> DataFrame:
    """Estimate distinct clients per city for each month, each year and all time ('all').

    Sketches are built once per month and then merged for the longer periods.
    """
    monthly = (
        transactions.filter(col("client_id") != PLACEHOLDER_ID)
        .groupBy("city", to_year_month(col("transaction_date")).alias("month"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("client_id", HLL_PRECISION).alias("sketch"),
        )
    )
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("city", "period")
        .agg(
            F.sum("n").alias("transactions_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_clients"),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per service; results are observed values, not interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = transactions.groupBy("service").agg(
        count("amount").alias("n_amounts"),
        percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amounts"),
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return quantiles.select(
        "service",
        "n_amounts",
        explode(by_percentile).alias("percentile", "approx_amount"),
    ).select("service", "percentile", "n_amounts", "approx_amount")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Estimate counts of each column's values whose relative frequency exceeds `min_support`.

    The threshold is set 10% below `min_support`, so sketch error causes no false negatives.
    """
    threshold = 0.9 * min_support
    max_frequent = math.ceil(1 / threshold) + 1
    max_tracked = max(MAX_TRACKED_VALUES, 50 * max_frequent)

    def estimate_top_values(column: str) -> Column:
        value = fill_null_label(col(column), EMPTY_LABEL)
        top = call_function("approx_top_k", value, lit(max_frequent), lit(max_tracked))
        return struct(lit(column).alias("column_name"), top.alias("top"))

    return (
        df.agg(
            count("*").alias("n_rows"),
            array(*map(estimate_top_values, columns)).alias("columns"),
        )
        .select("n_rows", inline("columns"))
        .select("n_rows", "column_name", inline("top").alias("value", "approx_count"))
        .filter(col("approx_count") >= col("n_rows") * threshold)
        .select("column_name", "value", "approx_count", "n_rows")
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count, maximum length and approximate distinct count per string column."""

    def profile_column(table_name: str, column: str) -> Column:
        value = col(quoted(column))
        # Hash the values first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)
        return struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            F.max(length(value)).cast("bigint").alias("max_chars"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = array(
            *(profile_column(table_name, column) for column in text_columns(df))
        )
        return df.agg(column_stats.alias("entries")).select(inline("entries"))

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())
