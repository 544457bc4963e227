"""Test that the revenue cube counts distinct clients per subtotal without row explosion."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.operators.client_reports import (
    TIER_COLUMN,
    _mark_first_cells,
    revenue_cube,
)
from tests.compare import assert_rows

ENRICHED_SCHEMA = (
    "client_id string, transaction_date timestamp_ntz, city string, service string, "
    f"{TIER_COLUMN} string, amount double"
)


def _max_output_rows(node) -> int:
    """Return the maximum numOutputRows across an executed plan node and its descendants."""
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    output_rows = metric.get().value() if metric.isDefined() else 0
    return max(
        [
            output_rows,
            *(_max_output_rows(children.apply(n)) for n in range(children.size())),
        ]
    )


def test_subtotals_avoid_row_explosion(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    enriched = spark.range(6000).selectExpr(
        "string(id DIV 3) AS client_id",
        "make_timestamp_ntz(2024, int(1 + id % 3), 1, 0, 0, 0) AS transaction_date",
        "string(id % 4) AS city",
        "string(id % 5) AS service",
        "1.5D AS amount",
        f"'low' AS {TIER_COLUMN}",
    )
    cube = revenue_cube(enriched)
    grand_total = [tuple(row) for row in cube.collect() if row.level == 15]
    assert grand_total == [(15, None, None, None, None, 6000, 2000, 9000.0, 1.5)]
    assert _max_output_rows(cube._jdf.queryExecution().executedPlan()) == 6000


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_client_key_is_split_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    cells = spark.range(3000).selectExpr(
        "'busy' AS client_id",
        "string(id % 3) AS month",
        "string(id DIV 15) AS city",
        "string(id % 5) AS service",
        f"'low' AS {TIER_COLUMN}",
    )
    marked_rows = (
        _mark_first_cells(cells).withColumn("task", spark_partition_id()).collect()
    )
    assert sum(row.first_in_14 for row in marked_rows) == 1
    assert max(Counter(row.task for row in marked_rows).values()) < 0.15 * len(
        marked_rows
    )


def test_counts_distinct_clients_per_subtotal(spark):
    choice = random.Random(7).choice
    tiers = {
        PLACEHOLDER_ID: "low",
        **{f"c{n}": choice(["low", "high"]) for n in range(60)},
    }
    rows = [
        (
            client,
            datetime(2024, choice([1, 2, 3]), 15),
            choice([None, "", "Omsk", "omsk"]),
            choice([None, "loan", "tax"]),
            tiers[client],
            choice([None, 0.1, 25.0, -3.75]),
        )
        for client in [PLACEHOLDER_ID] * 100 + [choice(list(tiers)) for _ in range(200)]
    ]
    subtotals = defaultdict(list)
    for client, timestamp, *dimensions, amount in rows:
        cell = (f"{timestamp:%Y-%m}", *dimensions)
        for level in range(16):
            group_key = (
                None if level & bit else value for bit, value in zip((8, 4, 2, 1), cell)
            )
            subtotals[level, *group_key].append((client, amount))
    expected = []
    for key, group_rows in subtotals.items():
        clients = {client for client, _ in group_rows}
        amounts = [amount for _, amount in group_rows if amount is not None]
        mean = sum(amounts) / len(amounts) if amounts else None
        expected.append((*key, len(group_rows), len(clients), sum(amounts, 0.0), mean))

    assert_rows(revenue_cube(spark.createDataFrame(rows, ENRICHED_SCHEMA)), expected)


def test_per_client_aggregation_adds_no_shuffle(spark):
    cube = revenue_cube(spark.createDataFrame([], ENRICHED_SCHEMA))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(client_id") == 3
    assert cube.collect() == []


def test_final_window_partitions_are_not_coalesced(spark, configure):
    configure("spark.sql.shuffle.partitions", 5)
    columns = ("client_id", "month", "city", "service", TIER_COLUMN)
    cells = spark.range(100).selectExpr(*(f"string(id) AS {name}" for name in columns))
    assert _mark_first_cells(cells).rdd.getNumPartitions() == 5


def test_duplicate_null_rows_count_as_one_client_at_every_level(spark):
    cube = revenue_cube(spark.createDataFrame([(None,) * 6] * 2, ENRICHED_SCHEMA))
    assert_rows(
        cube, [(level, None, None, None, None, 2, 1, 0.0, None) for level in range(16)]
    )
