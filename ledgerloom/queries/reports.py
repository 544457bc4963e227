"""Business reports and chart data over the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import client_reports, cohorts, profiling, reports
from ledgerloom.plans.analytics_report import store_kpis
from ledgerloom.queries import inputs
from ledgerloom.sources.scratch import materialize


def kpi_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the standard KPIs as (metric, item, value). Also stores the latest month's rows."""
    transactions, clients = inputs.load_clean_tables(spark, data_dir)
    with inputs.open_output_store(spark, output).change() as change:
        return store_kpis(change, reports.stage_sorted_by_date(transactions), clients)


def top_services_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five services by order count."""
    return reports.most_ordered(
        reports.totals_by(inputs.load_clean_transactions(spark, data_dir), "service")
    )


def avg_amount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean transaction amount."""
    return reports.avg_amount_by_city(inputs.load_clean_transactions(spark, data_dir))


def revenue_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by revenue, both including and excluding the unknown service."""
    return reports.revenue_by_service(inputs.load_clean_transactions(spark, data_dir))


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's percentage of all transactions."""
    return reports.payment_method_share(inputs.load_clean_transactions(spark, data_dir))


def latest_month_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions and revenue for the latest month in the data."""
    return reports.latest_month_rows(
        reports.stage_sorted_by_date(inputs.load_clean_transactions(spark, data_dir))
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction amounts with 50 equal-width bins."""
    amounts = materialize(
        inputs.load_clean_transactions(spark, data_dir).select("amount")
    )
    return profiling.histogram(amounts, "amount")


def top_services_per_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five services by order count for each city and month."""
    return reports.top_services_per_city_month(
        inputs.load_clean_transactions(spark, data_dir)
    )


def service_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue per service."""
    return reports.service_monthly_growth(
        inputs.load_clean_transactions(spark, data_dir)
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned transactions with client age, gender, net worth and wealth tier."""
    transactions, clients = inputs.load_clean_tables(spark, data_dir)
    client_counts = inputs.build_transaction_cleaning(spark, data_dir).client_counts
    return client_reports.enrich(transactions, clients, client_counts=client_counts)


def revenue_by_wealth_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank client wealth tiers by revenue."""
    return client_reports.revenue_by_wealth_tier(
        *inputs.load_clean_tables(spark, data_dir)
    )


def tier_revenue_without_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per tier, treating transactions without a valid client ID as unmatched."""
    transactions, clients = inputs.load_clean_tables(spark, data_dir)
    return client_reports.tier_revenue_without_placeholder(transactions, clients)


def avg_amount_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean transaction amount by client age."""
    return client_reports.avg_amount_by_age(*inputs.load_clean_tables(spark, data_dir))


def client_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage on client ID between the cleaned transactions and clients."""
    return client_reports.match_coverage(*inputs.load_clean_tables(spark, data_dir))


def client_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client's tier, spend, first and last purchase and favourite service."""
    return client_reports.spend_summary(*inputs.load_clean_tables(spark, data_dir))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts by first purchase month and wealth tier."""
    return cohorts.cohort_retention(*inputs.load_clean_tables(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals by month, city, service and tier, including all subtotals."""
    return client_reports.revenue_cube(enrich_transactions(spark, data_dir))


def consultant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consultants by transactions, clients and revenue."""
    return client_reports.consultant_scorecard(enrich_transactions(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both cleaned tables."""
    return reports.row_counts(*inputs.load_clean_tables(spark, data_dir))


def top_service_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service with the highest revenue, which may be the unknown service."""
    return reports.top_earner(
        reports.totals_by(inputs.load_clean_transactions(spark, data_dir), "service")
    )


def revenue_by_named_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data ranking services by revenue, excluding the unknown service."""
    return reports.revenue_by_named_service(
        inputs.load_clean_transactions(spark, data_dir)
    )


def latest_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue for the latest month in the data."""
    transactions_with_month = reports.with_month(
        inputs.load_clean_transactions(spark, data_dir)
    )
    return reports.latest_month_revenue(
        reports.totals_by(transactions_with_month, "month")
    )
