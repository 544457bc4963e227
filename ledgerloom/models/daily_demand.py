"""Forecast daily transaction counts per city, four weeks ahead.

A prediction is the product of the recent overall level, growth, seasonality and the city's share
for that weekday. Small cities have too few rows to model individually, so growth and seasonality
are pooled across cities, and each city's weekday profile is shrunk towards the overall profile.
The full history is used, with weights that decay exponentially with age.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    greatest,
    lit,
    log,
    month,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
)

from ledgerloom.operators.columns import union_all
from ledgerloom.sources.scratch import materialize

HORIZON_DAYS = 28
# Decay half-lives in days for the level, the weekday shares, and growth and seasonality.
LEVEL_HALF_LIFE = 28
SHARE_HALF_LIFE = 182
TREND_HALF_LIFE = 730
# Complete months needed for a shrinkage weight of 0.5. Seasonality excludes the first 12 months.
GROWTH_MONTHS = 9
SEASON_MONTHS = 8
# Prior weight of the overall weekday profile, as a pseudo-count of a city's own transactions.
WEEKDAY_PRIOR_WEIGHT = 500


def forecast_daily_demand(transactions: DataFrame) -> DataFrame:
    """Return each city's `predicted_count` for the last 28 days ('test') and next 28 ('future').

    Test days are predicted from earlier days only and include their `actual_count`.
    """
    day = col("transaction_date").cast("date").alias("day")
    daily_counts = materialize(
        transactions.groupBy("city", day).agg(count("*").alias("n"))
    )
    last_day = daily_counts.agg(F.max("day")).first()[0] or date(2000, 1, 1)
    next_day = last_day + timedelta(days=1)
    split_starts = {"test": next_day - timedelta(days=HORIZON_DAYS), "future": next_day}
    predictions = union_all(
        _predict(daily_counts, start).withColumn("split", lit(split))
        for split, start in split_starts.items()
    )
    actuals = daily_counts.filter(col("day") >= split_starts["test"]).toDF(
        "actual_city", "actual_day", "n"
    )
    join_condition = [
        col("city").eqNullSafe(col("actual_city")),
        col("day") == col("actual_day"),
    ]
    actual_count = when(col("split") == "test", coalesce("n", lit(0)))
    return predictions.join(actuals, join_condition, "left").select(
        "city", "day", "split", actual_count.alias("actual_count"), "predicted_count"
    )


def _decay_weight(start: date, half_life: int) -> Column:
    """Return a day's exponential decay weight by its age at `start`, or 0 from `start` onwards."""
    age = datediff(lit(start), "day")
    return when(age > 0, F.pow(0.5, age / half_life)).otherwise(0.0)


def _shrinkage_weight(sample_size: Column, midpoint: int) -> Column:
    """Return a weight that rises smoothly from 0 towards 1 with sample size (0.5 at `midpoint`)."""
    squared = greatest(sample_size, lit(0)) ** 2
    return squared / (squared + midpoint**2)


def _predict(daily_counts: DataFrame, start: date) -> DataFrame:
    """Return `(city, day, predicted_count)` for the horizon from `start`, using only earlier days."""
    overall_rates = _forecast_overall_rates(
        daily_counts.filter(col("day") < start), start
    )
    horizon = overall_rates.withColumn("weekday", F.weekday("day"))
    return (
        _estimate_weekday_shares(daily_counts, start)
        .join(broadcast(horizon), "weekday")
        .select(
            "city", "day", (7 * col("rate") * col("share")).alias("predicted_count")
        )
    )


def _forecast_overall_rates(history: DataFrame, start: date) -> DataFrame:
    """Forecast the daily `rate` across all cities over the horizon, ignoring weekday effects."""
    n, offset, log_rate, n_months = map(col, ("n", "offset", "log_rate", "n_months"))
    first_day = history.agg(F.min("day")).first()[0] or start
    calendar = history.sparkSession.range(
        (first_day - start).days, HORIZON_DAYS, 1, 1
    ).select(
        date_add(lit(start), col("id").cast("int")).alias("day"), lit(0).alias("n")
    )
    # From here on there is one row per calendar day: about 13,000 for the valid date range.
    daily_totals = (
        history.select("day", "n")
        .unionByName(calendar)
        .groupBy("day")
        .agg(F.sum(n).alias("n"))
    )
    global_window = Window.partitionBy()
    month_window = Window.partitionBy(trunc("day", "month"))
    is_complete_month = (trunc("day", "month") >= first_day) & (
        F.last_day("day") < start
    )
    # An empty month is a gap in the data, and its log rate is null. A month with only a few rows
    # is unreliable, so months are weighted by their rate.
    weight = exp(log_rate) * _decay_weight(start, TREND_HALF_LIFE)

    def weighted_mean(value: Column, window: WindowSpec = global_window) -> Column:
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    centered_offset = col("apart")
    centered_log_rate = col("excess")
    growth = _shrinkage_weight(n_months, GROWTH_MONTHS) * try_divide(
        weighted_mean(centered_offset * centered_log_rate),
        weighted_mean(centered_offset**2),
    )
    raw_seasonality = weighted_mean(
        centered_log_rate - col("growth") * centered_offset,
        Window.partitionBy(month("day")),
    )
    seasonality = coalesce(
        _shrinkage_weight(n_months - 12, SEASON_MONTHS) * raw_seasonality, lit(0.0)
    )
    level_weight = _decay_weight(start, LEVEL_HALF_LIFE)
    level = try_divide(
        *(
            F.sum(level_weight * column).over(global_window)
            for column in (n, col("shape"))
        )
    )
    return (
        daily_totals.withColumn("offset", datediff("day", lit(start)))
        .withColumn("log_rate", when(is_complete_month, log(avg(n).over(month_window))))
        .withColumn(
            "n_months", count(when(F.day("day") == 1, log_rate)).over(global_window)
        )
        .withColumns(
            {
                "apart": offset - weighted_mean(offset),
                "excess": log_rate - weighted_mean(log_rate),
            }
        )
        .withColumn("growth", coalesce(growth, lit(0.0)))
        .withColumn("shape", exp(col("growth") * offset + seasonality))
        .select("day", coalesce(level * col("shape"), lit(0.0)).alias("rate"))
        .filter(col("day") >= start)
    )


def _estimate_weekday_shares(daily_counts: DataFrame, start: date) -> DataFrame:
    """Estimate the `share` of weekly transactions per city and `weekday`. All shares sum to 1."""
    weighted_count = col("n") * _decay_weight(start, SHARE_HALF_LIFE)
    weekday_counts = array(
        *(
            F.sum(when(F.weekday("day") == weekday, weighted_count).otherwise(0))
            for weekday in range(7)
        )
    )
    weighted_total = F.sum(weighted_count)
    overall = daily_counts.agg(
        struct(weekday_counts.alias("week"), weighted_total.alias("n"))
    ).scalar()
    n_city = col("n_city")
    n_overall = col("overall.n")
    prior_share = try_divide(col("overall.week")[col("weekday")], n_overall)
    smoothed_share = (col("n") + WEEKDAY_PRIOR_WEIGHT * prior_share) / (
        n_city + WEEKDAY_PRIOR_WEIGHT
    )
    share = coalesce(smoothed_share * try_divide(n_city, n_overall), lit(0.0))
    return (
        daily_counts.groupBy("city")
        .agg(weekday_counts.alias("week"), weighted_total.alias("n_city"))
        .withColumn("overall", overall)
        .select("*", posexplode("week").alias("weekday", "n"))
        .select("city", "weekday", share.alias("share"))
    )
