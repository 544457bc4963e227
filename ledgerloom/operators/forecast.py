"""Monthly time series, linear trends and next-month forecasts.

A series contains only months with transactions, indexed consecutively from 0 across calendar gaps.
The accepted date range limits it to 432 rows, so a window over one series is always small.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lit,
    rint,
    row_number,
    struct,
    when,
    year,
)

from ledgerloom.functions import money
from ledgerloom.functions.dates import next_month
from ledgerloom.functions.numbers import clamp_to_zero, round_half_even
from ledgerloom.operators.reports import totals_by, with_month

MEASURES = ("transactions_count", "total_revenue")

# Unrounded predictions below this are floating-point noise or negative, and are clamped to 0.
MIN_PREDICTION = 1e-6


@dataclass(frozen=True)
class TrendLine:
    """A least-squares linear fit of `n` values at x = 0 to n - 1. Results are null if n < 2.

    Because x is evenly spaced, each result needs only two sums and a single division. Integer
    counts therefore give exact results, and a prediction ending in .5 rounds deterministically.
    """

    n: Column
    sum_y: Column
    sum_xy: Column

    @classmethod
    def through(cls, measure: str) -> "TrendLine":
        """Fit a line to a column of a monthly series using aggregate expressions."""
        y = col(measure).cast("double")
        return cls(F.count("*"), money.total(y), money.total(y * col("month_index")))

    def _ratio(self, numerator: Column, denominator: Column) -> Column:
        return when(self.n > 1, numerator / denominator)

    @property
    def slope(self) -> Column:
        """The change in y per unit of x."""
        n = self.n
        return self._ratio(12 * self.sum_xy - 6 * (n - 1) * self.sum_y, n * (n * n - 1))

    @property
    def intercept(self) -> Column:
        """The fitted value at x = 0."""
        n = self.n
        return self._ratio((4 * n - 2) * self.sum_y - 6 * self.sum_xy, n * (n + 1))

    @property
    def next_value(self) -> Column:
        """The predicted value at x = n."""
        n = self.n
        return self._ratio(6 * self.sum_xy - 2 * (n - 1) * self.sum_y, n * (n - 1))


def drop_undated(transactions: DataFrame) -> DataFrame:
    """Parse dates in any ISO format and drop rows with no valid date. Clean rows are unchanged."""
    transaction_date = col("transaction_date")
    return transactions.withColumn(
        "transaction_date", transaction_date.try_cast("timestamp_ntz")
    ).filter(year(transaction_date).between(1, 9999))


def index_months(month_totals: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based `month_index` within each series."""
    index = row_number().over(Window.partitionBy(*group_by).orderBy("month")) - 1
    return month_totals.select(
        *group_by, "month", index.cast("bigint").alias("month_index"), *MEASURES
    )


def monthly_stats(transactions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate transaction count and revenue by month, overall or per `group_by` group."""
    return index_months(
        totals_by(with_month(drop_undated(transactions)), *group_by, "month"), group_by
    )


def _predict(
    monthly: DataFrame, group_by: Sequence[str], min_prediction: float
) -> DataFrame:
    n_months = F.count("*")
    count, revenue = (TrendLine.through(measure).next_value for measure in MEASURES)
    return monthly.groupBy(*group_by).agg(
        n_months.alias("n_months"),
        when(n_months > 1, "ok").otherwise("insufficient_data").alias("status"),
        when(n_months > 1, next_month(F.max("month"))).alias("next_month"),
        clamp_to_zero(count, min_prediction).alias("predicted_count"),
        clamp_to_zero(revenue, min_prediction).alias("predicted_revenue"),
    )


class Forecast:
    """A linear-trend forecast of next month's count and revenue for a single monthly series."""

    def __init__(self, monthly: DataFrame):
        self.monthly = monthly

    @classmethod
    def of(cls, transactions: DataFrame) -> "Forecast":
        """Build a single forecast from all the given transactions."""
        return cls(monthly_stats(transactions))

    @cached_property
    def trend(self) -> DataFrame:
        """The slope and intercept of each measure; always two rows."""
        trend_lines = {measure: TrendLine.through(measure) for measure in MEASURES}
        entries = [
            struct(
                lit(measure).alias("measure"),
                trend_line.n.alias("n_months"),
                trend_line.slope.alias("slope"),
                trend_line.intercept.alias("intercept"),
            )
            for measure, trend_line in trend_lines.items()
        ]
        return self.monthly.agg(array(*entries).alias("lines")).select(inline("lines"))

    @cached_property
    def next_month(self) -> DataFrame:
        """One row with the rounded predictions, or with the status 'insufficient_data'."""
        return _predict(self.monthly, (), 0.0).select(
            "status",
            "n_months",
            "next_month",
            rint("predicted_count")
            .cast("bigint")
            .alias("predicted_transactions_count"),
            round_half_even(col("predicted_revenue"), 2).alias("predicted_revenue"),
        )

    @cached_property
    def series(self) -> DataFrame:
        """Monthly rows of `kind` 'actual', plus a 'forecast' row if there are at least two."""
        predicted = self.next_month.filter(col("status") == "ok").select(
            col("next_month").alias("month"),
            col("n_months").alias("month_index"),
            col("predicted_transactions_count").alias("transactions_count"),
            col("predicted_revenue").alias("total_revenue"),
            lit("forecast").alias("kind"),
        )
        return self.monthly.withColumn("kind", lit("actual")).unionByName(predicted)

    @cached_property
    def chart(self) -> DataFrame:
        """The transaction counts from `series`; empty if there is no forecast."""
        has_forecast = F.max(col("kind") == "forecast").over(Window.partitionBy())
        return (
            self.series.withColumn("has_forecast", has_forecast)
            .filter("has_forecast")
            .select("month", "month_index", "transactions_count", "kind")
        )


def forecast_by(transactions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return an unrounded forecast for each `group_by` group, fitted to that group's series."""
    return _predict(monthly_stats(transactions, group_by), group_by, MIN_PREDICTION)


def backtest(transactions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compare each month's actual with the forecast from prior months and the previous actual.

    Running sums fit all the trend lines in a single pass over each series.
    """
    keys = [*group_by, "month", "month_index"]
    actuals = monthly_stats(transactions, group_by).unpivot(
        keys, list(MEASURES), "measure", "actual"
    )
    series_window = Window.partitionBy(*group_by, "measure").orderBy("month_index")
    training_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    x, y = col("month_index"), col("actual")
    trend_line = TrendLine(
        x, F.sum(y).over(training_window), F.sum(x * y).over(training_window)
    )
    return actuals.select(
        *group_by,
        "month",
        "measure",
        x.alias("n_train"),
        "actual",
        clamp_to_zero(trend_line.next_value, MIN_PREDICTION).alias("predicted"),
        lag(y).over(series_window).alias("previous"),
    ).filter(col("n_train") > 1)
