"""Standard KPIs, computed in a single pass over the transactions."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, when

from ledgerloom.operators import reports
from ledgerloom.operators.columns import union_all
from ledgerloom.sources.scratch import materialize

_DIMENSIONS = ("service", "city", "payment_method", "month")


def as_metric(
    df: DataFrame, metric: str, item_column: str | None, value_column: str
) -> DataFrame:
    """Convert a report to long format `(metric, item, value)` so that reports can be unioned."""
    label = col(item_column) if item_column else lit(None)
    return df.select(
        lit(metric).alias("metric"),
        label.cast("string").alias("item"),
        col(value_column).cast("double").alias("value"),
    )


class Kpis:
    """Row counts, top services, city averages, payment method shares and latest-month revenue."""

    def __init__(self, transactions: DataFrame, clients: DataFrame):
        self._transactions = transactions
        self._clients = clients
        dimension = coalesce(*(when(grouping(name) == 0, name) for name in _DIMENSIONS))
        self._totals = materialize(
            reports.with_month(transactions)
            .groupingSets([[name] for name in _DIMENSIONS], *_DIMENSIONS)
            .agg(dimension.alias("dimension"), *reports.standard_measures())
        )

    def _by(self, dimension: str) -> DataFrame:
        return self._totals.filter(col("dimension") == dimension)

    @cached_property
    def latest_month_rows(self) -> DataFrame:
        """The transactions of the latest month in the data."""
        return reports.latest_month_rows(self._transactions, self._by("month"))

    @cached_property
    def summary(self) -> DataFrame:
        """All KPIs as `(metric, item, value)` rows."""
        services = self._by("service")
        months = self._by("month")
        top_service = reports.top_earner(services)
        latest_revenue = reports.latest_month_revenue(months)
        payments = reports.payment_percentages(self._by("payment_method"))
        n_transactions = coalesce(F.sum("transactions_count"), lit(0))
        return union_all(
            [
                _scalar_metric(months, "transactions_count", n_transactions),
                _scalar_metric(self._clients, "clients_count", count("*")),
                as_metric(
                    reports.most_ordered(services),
                    "top_services",
                    "service",
                    "orders_count",
                ),
                as_metric(self._by("city"), "avg_amount_by_city", "city", "avg_amount"),
                as_metric(services, "revenue_by_service", "service", "total_revenue"),
                as_metric(
                    top_service, "top_service_by_revenue", "service", "total_revenue"
                ),
                as_metric(payments, "payment_percent", "payment_method", "percent"),
                as_metric(
                    latest_revenue, "last_month_revenue", None, "last_month_revenue"
                ),
            ]
        )


def _scalar_metric(df: DataFrame, metric: str, aggregate: Column) -> DataFrame:
    return as_metric(df.agg(aggregate.alias("figure")), metric, None, "figure")
