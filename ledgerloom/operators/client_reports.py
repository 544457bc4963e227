"""Reports that join clean transactions to clean clients.

Transactions can be heavily skewed towards one client. Where possible, they are pre-aggregated per
client before the join; otherwise the join salts the hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    grouping_id,
    inline,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions import money
from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.functions.tiers import HIGH_TIER, TIERS, UNKNOWN_TIER, wealth_tier
from ledgerloom.operators.columns import quoted
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import ranking_order, top
from ledgerloom.operators.reports import (
    rollup_measures,
    standard_measures,
    roll_up,
    totals_by,
    with_month,
)
from ledgerloom.sources.scratch import materialize

TIER_COLUMN = "net_worth_category"


def _tier() -> Column:
    return wealth_tier(col("net_worth")).alias(TIER_COLUMN)


def _is_placeholder() -> Column:
    return col("client_id") == PLACEHOLDER_ID


def enrich(
    transactions: DataFrame,
    clients: DataFrame,
    match_placeholder: bool = True,
    client_counts: DataFrame | None = None,
) -> DataFrame:
    """Add the client's columns and wealth tier to every transaction.

    The placeholder id joins like any other key, so transactions without a valid client get the
    values of the first client record with an invalid id, unless `match_placeholder` is False.
    Conflicting client column names are prefixed with 'client_'. Passing approximate
    `client_counts` lets a large join skip the extra scan of transactions that detects hot keys.
    """
    if not match_placeholder:
        clients = clients.filter(~_is_placeholder())
    reserved_names = set(transactions.columns) - {"client_id"}
    clients = clients.withColumnsRenamed(
        {name: f"client_{name}" for name in reserved_names}
    )
    joined = lookup_join(
        transactions,
        clients,
        "client_id",
        salt_by="transaction_id",
        how="left",
        key_counts=client_counts,
    )
    client_cols = [name for name in clients.columns if name != "client_id"]
    return joined.select(*map(quoted, transactions.columns + client_cols), _tier())


def client_totals(
    transactions: DataFrame, clients: DataFrame, how: str = "left"
) -> DataFrame:
    """Aggregate the standard measures per client id and join the client's columns."""
    return totals_by(transactions, "client_id").join(clients, "client_id", how)


def revenue_by_wealth_tier(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Rank wealth tiers by revenue, omitting tiers with no transactions."""
    return rank_tiers(client_totals(transactions, clients))


def rank_tiers(per_client: DataFrame) -> DataFrame:
    """Compute `revenue_by_wealth_tier` from the output of `client_totals`."""
    tiers = roll_up(per_client, _tier()).select(TIER_COLUMN, "total_revenue")
    return top(
        tiers, ranking_order("total_revenue", TIER_COLUMN), len(TIERS), "revenue_rank"
    )


def monthly_tier_totals(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the transaction count and revenue per month and wealth tier."""
    per_client = totals_by(with_month(transactions), "client_id", "month")
    tiers = roll_up(per_client.join(clients, "client_id", "left"), "month", _tier())
    return tiers.select("month", TIER_COLUMN, "transactions_count", "total_revenue")


def tier_revenue_without_placeholder(
    transactions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return totals for all four tiers, reassigning placeholder transactions to the unknown tier.

    `revenue_with_placeholder` is the tier's revenue before reassignment.
    """
    tier_totals = roll_up(
        client_totals(transactions, clients),
        _tier(),
        _is_placeholder().alias("is_placeholder"),
    )
    adjusted_tier = when(col("is_placeholder"), UNKNOWN_TIER).otherwise(
        col(TIER_COLUMN)
    )
    count = col("transactions_count")
    revenue = col("total_revenue")

    def aggregate_tier(tier: str) -> Column:
        in_adjusted_tier = adjusted_tier == tier
        in_original_tier = col(TIER_COLUMN) == tier
        return struct(
            lit(tier).alias(TIER_COLUMN),
            coalesce(F.sum(when(in_adjusted_tier, count)), lit(0)).alias(
                "transactions_count"
            ),
            money.total(when(in_adjusted_tier, revenue)).alias("total_revenue"),
            money.total(when(in_original_tier, revenue)).alias(
                "revenue_with_placeholder"
            ),
        )

    return tier_totals.agg(array(*map(aggregate_tier, TIERS)).alias("tiers")).select(
        inline("tiers")
    )


def avg_amount_by_age(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the mean amount per exact client age, weighting all transactions equally."""
    return mean_by_age(client_totals(transactions, clients, "inner"))


def mean_by_age(per_client: DataFrame) -> DataFrame:
    """Compute `avg_amount_by_age` from the output of `client_totals`."""
    # Drop null ages via an aggregate: a direct filter would be pushed down and parse the age twice.
    return (
        per_client.groupBy("age")
        .agg(*rollup_measures(), F.count("age").alias("n_aged"))
        .filter(col("n_aged") > 0)
        .select("age", "n_amounts", "avg_amount")
    )


def match_coverage(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Summarize clients, transactions and revenue by whether the id is in one table or both."""
    known_clients = clients.select("client_id", lit(True).alias("is_known"))
    match_kind = (
        when(_is_placeholder(), "placeholder")
        .when(col("is_known").isNull(), "unknown_client")
        .when(col("transactions_count").isNull(), "no_transactions")
        .otherwise("matched")
    )
    return (
        client_totals(transactions, known_clients, "full")
        .groupBy(match_kind.alias("match_kind"))
        .agg(F.count("*").alias("n_clients"), *rollup_measures())
        .select("match_kind", "n_clients", "transactions_count", "total_revenue")
    )


def spend_summary(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return spend, date range and top service per client, including those with no transactions."""
    per_service = transactions.groupBy("client_id", "service").agg(
        *standard_measures(),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )
    service_sort_key = when(
        col("service").isNotNull(), struct(-col("transactions_count"), "service")
    )
    per_client = per_service.groupBy("client_id").agg(
        *rollup_measures(),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min(service_sort_key)["service"].alias("top_service"),
    )
    return clients.join(per_client, "client_id", "left").select(
        "client_id",
        _tier(),
        coalesce("transactions_count", lit(0)).alias("transactions_count"),
        coalesce("total_revenue", lit(0.0)).alias("total_revenue"),
        "avg_amount",
        "first_at",
        "last_at",
        "top_service",
    )


def revenue_cube(enriched: DataFrame) -> DataFrame:
    """Cube totals and exact distinct client counts over month, city, service and tier.

    `level` identifies each of the 16 grouping sets, with one bit per rolled-up dimension: 8 month,
    4 city, 2 service, 1 tier. A client is counted in only one cell per subtotal, which makes client
    counts additive like the other measures. Only cell aggregates are expanded into subtotals,
    never per-client rows.
    """
    dimensions = ("month", "city", "service", TIER_COLUMN)
    # A client belongs to one tier, so grouping sets with and without the tier share a flag.
    flag_cols = [f"first_in_{level}" for level in range(0, 16, 2)]
    # The per-client cell aggregation and the first window reuse one shuffle, which spreads a hot
    # client by month and service. Each task both aggregates and sorts, so double the partitions.
    n_partitions = 2 * _get_shuffle_partitions(enriched)
    partitioned = with_month(enriched).repartition(
        n_partitions, "client_id", TIER_COLUMN, "month", "service"
    )
    cells = (
        _mark_first_cells(totals_by(partitioned, "client_id", *dimensions))
        .groupBy(*dimensions)
        .agg(*rollup_measures(), *(count_if(flag).alias(flag) for flag in flag_cols))
    )
    return (
        cells.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            array(*map(F.sum, flag_cols)).alias("client_counts"),
            *rollup_measures(),
        )
        .withColumn("n_clients", get("client_counts", shiftright("level", 1)))
        .select(
            "level",
            *dimensions,
            "transactions_count",
            "n_clients",
            "total_revenue",
            "avg_amount",
        )
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _mark_first_cells(client_cells: DataFrame) -> DataFrame:
    """Add a `first_in_<level>` flag for each even level, true for one cell per client and subtotal.

    To limit skew, no window partition holds all cells of a hot client: it contains either the
    cities of one month and service, or at most one row per month and service.
    """

    def is_first_per(*keys: str) -> Column:
        order_cols = [name for name in ("month", "service", "city") if name not in keys]
        window = Window.partitionBy("client_id", TIER_COLUMN, *keys).orderBy(
            *order_cols
        )
        return row_number().over(window) == 1

    # When city is rolled up, only the first city per month and service can be counted. Those cells
    # share one window partition, and the rest are partitioned by city. This shuffle compresses so
    # well that size-based partition coalescing (AQE) would leave a task with too many rows to sort.
    is_first_city = col("first_in_4")
    return (
        client_cells.withColumn("first_in_0", lit(True))
        .withColumn("first_in_4", is_first_per("month", "service"))
        .withColumn("first_in_10", is_first_per("city"))
        .withColumn("first_in_2", is_first_per("city", "month"))
        .withColumn("first_in_8", is_first_per("city", "service"))
        .withColumn("later_city", when(~is_first_city, xxhash64("city")))
        .repartition(
            _get_shuffle_partitions(client_cells),
            "client_id",
            TIER_COLUMN,
            "later_city",
        )
        .withColumn("first_in_14", is_first_city & is_first_per("later_city"))
        .withColumn("first_in_6", is_first_city & is_first_per("later_city", "month"))
        .withColumn(
            "first_in_12", is_first_city & is_first_per("later_city", "service")
        )
        .drop("later_city")
    )


def consultant_scorecard(enriched: DataFrame) -> DataFrame:
    """Return each consultant's transactions, clients and total, high-tier and latest-month revenue.

    Grouping sets aggregate each consultant's transactions by client and by month in one pass. The
    per-client aggregates are then rolled up into one overall row with a null month.
    """
    high_tier_amount = when(col(TIER_COLUMN) == HIGH_TIER, col("amount"))
    keys = ["consultant", "client_id", "month"]
    metrics = materialize(
        with_month(enriched)
        .groupingSets([["consultant", "client_id"], ["consultant", "month"]], *keys)
        .agg(
            *standard_measures(),
            money.total(high_tier_amount).alias("high_tier_revenue"),
        )
        .groupBy("consultant", "month")
        .agg(
            *rollup_measures(),
            count_if(~_is_placeholder()).alias("n_clients"),
            money.total(col("high_tier_revenue")).alias("high_tier_revenue"),
        )
    )
    overall_cols = "transactions_count n_clients total_revenue avg_amount high_tier_revenue".split()
    is_latest_month = col("month") == metrics.agg(F.max("month")).scalar()
    return (
        metrics.withColumn(
            "latest_revenue", when(is_latest_month, col("total_revenue"))
        )
        .groupBy("consultant")
        .agg(
            *(
                F.max(when(isnull("month"), col(name))).alias(name)
                for name in overall_cols
            ),
            money.total(col("latest_revenue")).alias("last_month_revenue"),
        )
    )
