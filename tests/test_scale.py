"""Tests that query plans stay suitable for large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows, running_total
from ledgerloom.plans.document_search import search_store_ranked
from ledgerloom.queries import cleaning, documents, inputs, reports, search
from ledgerloom.sources.folders import FolderTree
from ledgerloom.sources.store import StoreTransaction
from tests.builders import write_tree
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each stored table."""
    plans = {}
    original_append = StoreTransaction.append

    def capture_plan_and_append(
        txn: StoreTransaction, name: str, df: DataFrame, **layout
    ) -> None:
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        original_append(txn, name, df, **layout)

    monkeypatch.setattr(StoreTransaction, "append", capture_plan_and_append)
    return plans


def _largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_salted_across_partitions(spark, configure, hot_key):
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(20_000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", salt_by="id", how="left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert _largest_partition_share(joined_df) < 0.15


@pytest.mark.usefixtures("as_if_huge")
def test_row_numbering_distributes_large_group_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, NULL, id DIV 500) AS part"
    )
    numbered_df = number_rows(skewed_df, [desc("id")], "place", ["part"])
    expected = [
        (n, None, 2000 - n) if n < 2000 else (n, n // 500, 500 - n % 500)
        for n in range(3000)
    ]
    assert_rows(numbered_df, expected)
    assert _largest_partition_share(numbered_df.filter("place > 0")) < 0.2
    running_total_df = running_total(
        skewed_df.select("id"), col("id"), ["id"], "so_far"
    )
    assert_rows(running_total_df, [(n, n * (n + 1) // 2) for n in range(3000)])


@pytest.mark.usefixtures("as_if_huge")
def test_partial_deduplication_runs_before_single_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(inputs.load_clean_transactions(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "row_number(), 1, Partial" in plan


@pytest.mark.usefixtures("as_if_huge")
def test_transactions_are_cleaned_once(spark, odd_dir, plan_of, written_plans):
    shuffle_by_id = "hashpartitioning(transaction_id"
    assert (
        plan_of(reports.enrich_transactions(spark, odd_dir)).count(shuffle_by_id) == 1
    )
    cleaning.clean_transactions(spark, odd_dir)
    assert "transaction_audit" in written_plans
    assert "".join(written_plans.values()).count(shuffle_by_id) == 1


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(reports.top_services_by_orders(spark, sample_dir))
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["row_no", "transaction_id", "transaction_date", "service"]


def test_text_vectors_do_not_shuffle_by_lexeme(spark, sample_dir, plan_of):
    plan = plan_of(search.text_vectors(spark, sample_dir))
    assert not re.search(r"hashpartitioning\([^)]*lexeme", plan)


def test_path_filter_is_pushed_down_to_file_listing(spark, tmp_path, plan_of):
    tree = FolderTree(spark, write_tree(tmp_path, {"a.txt": b"a"}))
    assert "StringEndsWith(path,.txt)" in plan_of(
        tree.files().filter("path LIKE '%.txt'")
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.audit_transactions,
        cleaning.transaction_id_conflicts,
        documents.extract_text_plain,
        reports.revenue_by_wealth_tier,
        reports.revenue_cube,
        search.search_ranked,
        search.text_vectors,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_dir, plan_of, query):
    assert not re.search(
        "Python|InArrow|NestedLoop|Cartesian", plan_of(query(spark, odd_dir))
    )
