"""Tests for consistent-hash sharding: load balance, contiguous slots and limited row movement."""

import re
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from ledgerloom.llm import queries
from ledgerloom.llm.sharding import assign_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    make_documents_df,
    spark_hash,
)


def count_rows_per_shard(rows: list, n_shards: int) -> list[int]:
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return [counts[shard] for shard in range(n_shards)]


def reference_ring_assignment(
    keys: list[int], n_shards: int = 8
) -> dict[int, tuple[int, int]]:
    """Assign each key a `(shard, slot)` sequentially, retrying in the next round if its shard is full."""
    seed, ring_size = np.int32(0), n_shards * 256
    nodes = sorted(
        (spark_hash(seed, "node", np.int64(shard), np.int64(replica)), shard, replica)
        for shard in range(n_shards)
        for replica in range(256)
    )
    pending = []
    for key in keys:
        node_index = bisect_left(nodes, (key_hash := spark_hash(seed, np.int64(key)),))
        pending.append(
            (
                nodes[node_index][2] if node_index < ring_size else -1,
                node_index,
                key_hash,
                key,
            )
        )
    keys_by_shard = [[] for _ in range(n_shards)]
    assignments = {}

    def has_capacity(shard: int) -> bool:
        return len(keys_by_shard[shard]) < len(keys[shard::n_shards])

    while len(assignments) < len(keys):
        available_shards = set(filter(has_capacity, range(n_shards)))
        for _, node_index, _, key in sorted(
            entry for entry in pending if entry[-1] not in assignments
        ):
            shard = next(
                s
                for _, s, _ in nodes[node_index:] + nodes[:node_index]
                if s in available_shards
            )
            if has_capacity(shard):
                assignments[key] = shard, len(keys_by_shard[shard])
                keys_by_shard[shard].append(key)
    return assignments


def test_sharding_matches_reference_without_python_udfs(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    rows = sharded_df.collect()
    texts = read_column_by_id(sample_dir, "documents", "text")
    assert count_rows_per_shard(rows, 8) == [len(texts) // 8] * 8
    assert {row[:4] for row in rows} == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.shard, row.slot) for row in rows
    } == reference_ring_assignment(list(texts))
    assert not re.search(
        "Python|Arrow|Pandas|RDD", sharded_df._jdf.queryExecution().toString()
    )


def test_null_text_has_same_size_as_empty_text(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_ROWS[:2]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.document_shards(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == [(1, 1, 0), (2, 1, 0)]


def test_clockwise_assignment_skips_only_full_shards(spark):
    node_hash = xxhash64(lit(0), lit("node"), col("id") % 5, floor(col("id") / 5))
    ring = sorted(spark.range(5 * 4).select(node_hash, col("id") % 5).collect())
    keys_df = spark.range(1000).withColumn("place", xxhash64(lit(0), "id"))
    rows = assign_shards(keys_df, "id", 5, virtual_nodes=4, slack=0.125).collect()
    counts = count_rows_per_shard(rows, 5)
    overflow_count = 0
    for row in rows:
        clockwise_shards = [
            shard
            for position, shard in sorted(ring, key=lambda node: node[0] < row.place)
        ]
        skipped_shards = clockwise_shards[: clockwise_shards.index(row.shard)]
        assert all(counts[shard] == 225 for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert max(counts) == 225 and overflow_count


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.2), (0.25, 0.13)])
def test_adding_a_shard_reassigns_few_rows(spark, as_if_huge, slack, most_moved):
    before_df, after_df = (
        assign_shards(spark.range(20_000), "id", n_shards, slack=slack).drop("slot")
        for n_shards in (8, 9)
    )
    assert 0.09 < before_df.exceptAll(after_df).count() / 20_000 < most_moved


def test_hot_key_assignment_is_balanced_and_independent_of_partitioning(
    spark, as_if_huge
):
    keys_df = spark.range(3001).withColumn("key", when(col("id") % 3 > 0, col("id")))
    single_partition_rows, multi_partition_rows = (
        sorted(
            assign_shards(keys_df.repartition(n), "key", 8, tie_break=["id"]).collect()
        )
        for n in (1, 7)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and count_rows_per_shard(single_partition_rows, 8) == [376] + [375] * 7
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs_df, "doc_id", 20)
    assert set(count_rows_per_shard(sharded_df.collect(), 20)) == {0, 1}
    actual, expected = (
        Counter(df.drop("shard", "slot").collect()) for df in (sharded_df, docs_df)
    )
    assert actual == expected
    assert assign_shards(make_documents_df(spark, []), "doc_id", 3).collect() == []
