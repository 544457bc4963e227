"""Retention and revenue by monthly client cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from ledgerloom.functions import money
from ledgerloom.functions.dates import to_month_index
from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.functions.tiers import wealth_tier
from ledgerloom.operators.client_reports import TIER_COLUMN
from ledgerloom.operators.reports import totals_by, with_month
from ledgerloom.sources.scratch import materialize

_COHORT_KEYS = ["cohort_month", TIER_COLUMN]


def cohort_retention(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row per cohort for every month from its first to the latest in the data.

    Cohorts group clients by wealth tier and first purchase month, excluding the placeholder id.
    Transactions are pre-aggregated per client and month, so even a hot client contributes at most
    432 rows.
    """
    revenue = money.total(col("total_revenue")).alias("total_revenue")
    start_month = to_month_index(col("cohort_month"))
    activity = materialize(
        totals_by(with_month(transactions), "client_id", "month")
        .filter(col("client_id") != PLACEHOLDER_ID)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
        .join(clients, "client_id", "left")
        .withColumn(TIER_COLUMN, wealth_tier(col("net_worth")))
        .groupBy(
            *_COHORT_KEYS,
            (to_month_index(col("month")) - start_month).alias("months_since"),
        )
        .agg(count("*").alias("active_clients"), revenue)
    )
    latest_month = (
        activity.agg(F.max(start_month + col("months_since"))).first()[0] or 0
    )
    month_spine = activity.filter(col("months_since") == 0).select(
        *_COHORT_KEYS,
        explode(sequence(lit(0), latest_month - start_month)).alias("months_since"),
        col("active_clients").alias("cohort_clients"),
    )
    cumulative_revenue = F.sum("total_revenue").over(
        Window.partitionBy(_COHORT_KEYS).orderBy("months_since")
    )
    return (
        month_spine.join(activity, [*_COHORT_KEYS, "months_since"], "left")
        .fillna(0, ["active_clients", "total_revenue"])
        .select(
            *month_spine.columns,
            "active_clients",
            (col("active_clients") / col("cohort_clients")).alias("retention"),
            "total_revenue",
            (cumulative_revenue / col("cohort_clients")).alias(
                "cumulative_revenue_per_client"
            ),
        )
    )
