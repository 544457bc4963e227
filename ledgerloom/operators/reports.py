"""Reports that need only the cleaned transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    substring,
    try_divide,
    when,
)

from ledgerloom.functions import money
from ledgerloom.functions.dates import to_month_index, to_year_month, timestamp_literal
from ledgerloom.functions.numbers import round_half_even
from ledgerloom.functions.text import NOT_SPECIFIED_LABEL, fill_null_label
from ledgerloom.operators.counters import combine_counts
from ledgerloom.operators.ordering import (
    ranking_order,
    number_rows,
    top,
    top_k_per_group,
)
from ledgerloom.sources.scratch import materialize


def with_month(transactions: DataFrame) -> DataFrame:
    """Add `month`, the transaction date formatted as 'yyyy-MM'."""
    return transactions.withColumn("month", to_year_month(col("transaction_date")))


def standard_measures() -> list[Column]:
    """Return the aggregates shared by the reports; Spark prunes any that go unused."""
    amount = col("amount")
    return [
        count("*").alias("transactions_count"),
        count(amount).alias("n_amounts"),
        money.total(amount).alias("total_revenue"),
        money.mean(amount).alias("avg_amount"),
    ]


def totals_by(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the `standard_measures` per key; null keys form their own group."""
    return transactions.groupBy(*keys).agg(*standard_measures())


def rollup_measures() -> list[Column]:
    """Return aggregates that recompute the `standard_measures` from pre-aggregated rows."""
    revenue = col("total_revenue")
    n_amounts = F.sum("n_amounts")
    return [
        coalesce(F.sum("transactions_count"), lit(0)).alias("transactions_count"),
        coalesce(n_amounts, lit(0)).alias("n_amounts"),
        money.total(revenue).alias("total_revenue"),
        money.mean(revenue, n_amounts).alias("avg_amount"),
    ]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate the output of `totals_by` to a coarser grain."""
    return totals.groupBy(*keys).agg(*rollup_measures())


def _label_missing(column: str) -> Column:
    return fill_null_label(col(column), NOT_SPECIFIED_LABEL).alias(column)


def _count_by_label(totals: DataFrame, key: str, count_col: str) -> DataFrame:
    return totals.groupBy(_label_missing(key)).agg(
        F.sum("transactions_count").alias(count_col)
    )


def _with_rank(df: DataFrame, measure: str, key: str, rank_col: str) -> DataFrame:
    ranked = number_rows(df, ranking_order(measure, key), rank_col)
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))


def most_ordered(service_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` services by order count. The null service is labelled and ranked too."""
    orders = _count_by_label(service_totals, "service", "orders_count")
    return top(orders, ranking_order("orders_count", "service"), k, "orders_rank")


def payment_percentages(method_totals: DataFrame) -> DataFrame:
    """Return each payment method's count `n` and `percent` of the total. Scans the input twice."""
    total_count = method_totals.agg(F.sum("transactions_count")).scalar()
    percent = round_half_even(col("n") / total_count * 100, 2)
    return _count_by_label(method_totals, "payment_method", "n").withColumn(
        "percent", percent
    )


def payment_method_share(transactions: DataFrame) -> DataFrame:
    """Rank payment methods by their percentage of all transactions."""
    counts = transactions.groupBy("payment_method").agg(
        count("*").alias("transactions_count")
    )
    return _with_rank(
        payment_percentages(materialize(counts)), "n", "payment_method", "share_rank"
    )


def avg_amount_by_city(transactions: DataFrame) -> DataFrame:
    """Rank cities by mean amount; a city without amounts is kept with a null mean."""
    means = totals_by(transactions, "city").select("city", "avg_amount")
    return _with_rank(means, "avg_amount", "city", "amount_rank")


def revenue_by_service(transactions: DataFrame) -> DataFrame:
    """Rank services by revenue, both with the null service and, for the bar chart, without it."""
    revenue = totals_by(transactions, "service").select("service", "total_revenue")
    ranked = _with_rank(revenue, "total_revenue", "service", "revenue_rank")
    rank = col("revenue_rank")
    has_service = col("service").isNotNull()
    null_service_rank = ranked.agg(F.max(when(~has_service, rank))).scalar()
    named_rank = when(rank > null_service_rank, rank - 1).when(has_service, rank)
    return ranked.withColumn("named_rank", named_rank)


def revenue_by_named_service(transactions: DataFrame) -> DataFrame:
    """Rank services by revenue, excluding transactions with a null service."""
    service_totals = totals_by(
        transactions.filter(col("service").isNotNull()), "service"
    )
    revenue = service_totals.select("service", "total_revenue")
    return _with_rank(revenue, "total_revenue", "service", "revenue_rank")


def top_earner(service_totals: DataFrame) -> DataFrame:
    """Return the single service with the highest revenue."""
    top_service = service_totals.orderBy(
        *ranking_order("total_revenue", "service")
    ).limit(1)
    return top_service.select("service", "total_revenue")


def row_counts(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row with the row count of each table."""
    all_rows = lit(True)
    return combine_counts(
        [
            (transactions, {"transactions_count": all_rows}),
            (clients, {"clients_count": all_rows}),
        ]
    )


def latest_month_revenue(month_totals: DataFrame) -> DataFrame:
    """Return one row with the latest month's revenue, which is null if there are no months."""
    return month_totals.agg(
        max_by("total_revenue", "month").alias("last_month_revenue")
    )


def stage_sorted_by_date(transactions: DataFrame) -> DataFrame:
    """Materialize a copy with each file sorted by date, so month filters can use data skipping."""
    return materialize(transactions.sortWithinPartitions("transaction_date"))


def latest_month_rows(
    transactions: DataFrame, month_totals: DataFrame | None = None
) -> DataFrame:
    """Return the transactions of the latest month in the data, each with that month's revenue.

    The month is collected first, from `month_totals` if given, and then pushed down to the
    transactions scan as a filter.
    """
    if month_totals is None:
        month_totals = totals_by(with_month(transactions), "month")
    month, revenue = month_totals.agg(
        F.max("month"), max_by("total_revenue", "month")
    ).first()
    latest = transactions.filter(col("transaction_date") >= timestamp_literal(month))
    return latest.withColumn("last_month_revenue", lit(revenue).cast("double"))


def top_services_per_city_month(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` services by order count for each city and month."""
    orders = totals_by(
        with_month(transactions), "month", "city", _label_missing("service")
    ).select(
        "month",
        "city",
        "service",
        col("transactions_count").alias("orders_count"),
        "total_revenue",
    )
    sort_order = ranking_order("orders_count", "service")
    return top_k_per_group(orders, ["month", "city"], sort_order, k, "orders_rank")


def service_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Return monthly revenue per service with month-over-month, year-over-year and YTD figures.

    The windows use range frames over calendar months, so a missing month yields a null ratio
    instead of a comparison with an earlier month.
    """
    revenue = col("total_revenue")
    month_index = to_month_index(col("month"))
    service_window = Window.partitionBy("service").orderBy(month_index)
    ytd_window = Window.partitionBy("service", substring("month", 1, 4)).orderBy(
        month_index
    )

    def compute_growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.max(revenue).over(
            service_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide(revenue, prior_revenue)

    return totals_by(with_month(transactions), "service", "month").select(
        "service",
        "month",
        "total_revenue",
        compute_growth_ratio(1).alias("month_ratio"),
        compute_growth_ratio(12).alias("year_ratio"),
        F.sum(revenue).over(ytd_window).alias("year_to_date_revenue"),
    )
