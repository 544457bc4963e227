"""End-to-end analytics job: ingest clients and transactions, then build all reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from ledgerloom.functions.tiers import wealth_tier
from ledgerloom.operators import client_reports, profiling, reports
from ledgerloom.operators.clients import CLIENT_COLUMNS
from ledgerloom.operators.columns import union_all
from ledgerloom.operators.forecast import Forecast, monthly_stats
from ledgerloom.operators.kpis import Kpis, as_metric
from ledgerloom.operators.transactions import TRANSACTION_COLUMNS
from ledgerloom.plans.ingest import ingest_clients_and_transactions
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import StoreTransaction, Snapshot, Store


def run_analytics(
    store: Store, clients_folder: str, workbooks_folder: str
) -> DataFrame:
    """Clean the input files and atomically replace all stored reports.

    Returns the result of `read_headline_metrics`. The input files are not modified.
    """
    with scratch_scope(), store.change() as change:
        ingest_clients_and_transactions(change, clients_folder, workbooks_folder)
        write_reports(change)
    return read_headline_metrics(change)


def write_reports(change: StoreTransaction) -> None:
    """Rebuild all reports and chart data from the stored `clients` and `transactions`."""
    clients = change.read("clients").select(*CLIENT_COLUMNS)
    transactions = change.read("transactions").select(*TRANSACTION_COLUMNS)
    builders = {
        "table_profile": lambda: profile_clean_tables(transactions, clients),
        "amount_histogram": lambda: profiling.histogram(transactions, "amount"),
        "revenue_by_named_service": lambda: reports.revenue_by_named_service(
            transactions
        ),
    }

    def write_report(name: str) -> None:
        change.replace(name, builders[name]())

    def write_client_reports() -> None:
        per_client = materialize(client_reports.client_totals(transactions, clients))
        by_tier = client_reports.rank_tiers(per_client)
        by_age = client_reports.mean_by_age(per_client)
        change.replace_all({"tier_revenue": by_tier, "avg_amount_by_age": by_age})

    run_concurrently(
        change.spark,
        write_client_reports,
        partial(store_kpis, change, transactions, clients),
        partial(store_forecast, change, transactions),
        *(partial(write_report, name) for name in builders),
    )


def store_kpis(
    change: StoreTransaction, transactions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Replace `kpi_summary` and `latest_month_transactions`, and return `kpi_summary`."""
    kpis = Kpis(transactions, clients)
    change.replace_all(
        {
            "kpi_summary": kpis.summary,
            "latest_month_transactions": kpis.latest_month_rows,
        }
    )
    return change.read("kpi_summary")


def store_forecast(change: StoreTransaction, transactions: DataFrame) -> DataFrame:
    """Replace `forecast`, `monthly_stats` and `forecast_series`, and return `forecast`."""
    forecast = Forecast(change.replace("monthly_stats", monthly_stats(transactions)))
    change.replace_all(
        {"forecast": forecast.next_month, "forecast_series": forecast.chart}
    )
    return change.read("forecast")


def profile_clean_tables(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Profile the columns of both clean tables and of their join, without computing that join.

    For the joined profile, client columns are weighted by each client's transaction count.
    """
    client_counts = transactions.groupBy("client_id").agg(count("*").alias("uses"))
    weighted = client_counts.join(clients, "client_id", "left").drop("client_id")
    weighted = weighted.withColumn(
        client_reports.TIER_COLUMN, wealth_tier(col("net_worth"))
    )
    profiles = [
        (["clean_clients"], profiling.profile_columns(clients)),
        (
            ["clean_transactions", "enrich_transactions"],
            profiling.profile_columns(transactions),
        ),
        (
            ["enrich_transactions"],
            profiling.profile_columns(weighted, "uses", len(transactions.columns) + 1),
        ),
    ]
    return union_all(
        df.select(explode(lit(names)).alias("table_name"), "*")
        for names, df in profiles
    )


def read_headline_metrics(snapshot: Snapshot) -> DataFrame:
    """Read the KPIs, audits, tiers, monthly series and forecast as `(metric, item, value)` rows."""
    monthly = snapshot.read("monthly_stats")
    forecast = snapshot.read("forecast").filter(col("status") == "ok")
    audits = [
        as_metric(
            snapshot.read(name).unpivot([], None, "counter", "n"), name, "counter", "n"
        )
        for name in ("client_audit", "transaction_audit")
    ]
    tiers = snapshot.read("tier_revenue")
    return union_all(
        [
            snapshot.read("kpi_summary"),
            *audits,
            as_metric(
                tiers, "tier_revenue", client_reports.TIER_COLUMN, "total_revenue"
            ),
            as_metric(monthly, "monthly_count", "month", "transactions_count"),
            as_metric(monthly, "monthly_revenue", "month", "total_revenue"),
            as_metric(
                forecast, "forecast_count", "next_month", "predicted_transactions_count"
            ),
            as_metric(forecast, "forecast_revenue", "next_month", "predicted_revenue"),
        ]
    )
