"""Similarity join within regions, recursively splitting oversized regions around pivots."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerloom.llm.jaccard import metric
from ledgerloom.llm.support.arrays import flatten_list_array
from ledgerloom.llm.support.components import connected_components
from ledgerloom.llm.support.links import (
    LINK_STATS_SCHEMA,
    NO_CORE,
    compute_core_link_stats,
    filter_non_core_pairs,
    compute_region_loads,
    compute_pair_link_stats,
    tiles,
)
from ledgerloom.llm.support.tables import prefilter_for_join, stage_table
from ledgerloom.operators.columns import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import top_k_per_group

# Fixed load added to each set's shingle count, which also bounds the number of pairs per task.
PER_SET_LOAD = 2048

# Mask bits 0 and 1 mark the tile side. The next bits track Spark-level splits, then in-task splits.
_SPLIT_BITS = range(2, 32)
# A region spanning at most this many tasks has too few tiles to justify an extra pruning pass.
_TASK_COUNT_THRESHOLD = 4
_MEMBER_COLUMNS = ("region", "id", "copies", "load", "mask", "core")


def join_regions(
    regions: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    task_load: int,
    count_links: bool,
) -> DataFrame:
    """Return link statistics for all similar pairs of sets that share a region.

    `regions` has columns `(id, region)` and `sets` has `(id, copies, size, shingles)`.

    A region is split repeatedly while it is oversized and splitting reduces the comparison cost.
    The remainder, such as mutually equidistant texts, is compared tile by tile. If `count_links`
    is false, the result only preserves the connected components, so most of those tiles can
    often be skipped.
    """
    members = stage_table(
        regions.join(sets, "id")
        .withColumns(
            {"mask": lit(0).cast("bigint"), "core": lit(NO_CORE).cast("bigint")}
        )
        .withColumn("load", col("size") + PER_SET_LOAD)
        .select(*_MEMBER_COLUMNS)
    )
    shingles = sets.select("id", "shingles")
    finalized = []
    unsplittable = []
    link_stats = []
    for bit in _SPLIT_BITS:
        large_regions = stage_table(
            compute_region_loads(members).filter(col("loose_load") > task_load)
        )
        if large_regions.isEmpty():
            break
        chunks = _chunk_large_regions(
            members, large_regions, shingles, task_load, col("core") == NO_CORE
        )
        children = stage_table(_split_regions(chunks, threshold, bit))
        effective_splits = stage_table(
            _filter_effective_splits(large_regions, children)
        )
        unsplittable.append(large_regions.join(effective_splits, "region", "left_anti"))
        finalized.append(
            lookup_join(
                members, effective_splits, "region", salt_by="id", how="left_anti"
            )
        )
        members = stage_table(
            lookup_join(
                children, effective_splits.toDF("parent"), "parent", salt_by="id"
            ).select(*_MEMBER_COLUMNS)
        )
        link_stats.append(
            compute_core_link_stats(members.filter(col("core") == col("region")))
        )

    members = union_all([*finalized, members])
    if unsplittable and not count_links:
        skewed_regions = union_all(unsplittable).filter(
            col("loose_load") > _TASK_COUNT_THRESHOLD * task_load
        )
        if not skewed_regions.isEmpty():
            # One pass over chunks that share a few central members connects most of a cluster,
            # which can then be treated as a core.
            chunks = _chunk_large_regions(
                members, skewed_regions, shingles, task_load, col("core") != NO_CORE
            )
            chunk_stats = _join_within_partitions(
                chunks.withColumn("side", lit(0)), "chunk", threshold
            )
            link_stats = [stage_table(union_all([chunk_stats, *link_stats]))]
            with_roots = members.join(connected_components(link_stats[0]), "id", "left")
            members = with_roots.withColumn(
                "core", xxhash64(coalesce("root", "id"))
            ).drop("root")

    loads = compute_region_loads(members)
    with_loads = lookup_join(members, loads, "region", salt_by="id", key_counts=loads)
    tiled = tiles(
        with_loads.join(prefilter_for_join(shingles, members, "id"), "id"), task_load
    )
    return union_all([_join_within_partitions(tiled, "tile", threshold), *link_stats])


def _join_within_partitions(
    members: DataFrame, part: str, threshold: Fraction
) -> DataFrame:
    """Compute link statistics per region and `part`; one task splits and joins each group."""

    def join_partition(rows: pa.Table) -> pa.Table:
        masks = rows["mask"].to_numpy() | rows["side"].to_numpy()
        pair_batches = metric.find_similar_pairs(
            _extract_shingle_sets(rows), masks, threshold, _SPLIT_BITS.stop
        )
        pairs = filter_non_core_pairs(np.vstack(list(pair_batches)), rows)
        return compute_pair_link_stats(
            rows["id"].to_numpy(), rows["copies"].to_numpy(), *pairs
        )

    return members.groupBy("region", part).applyInArrow(
        join_partition, LINK_STATS_SCHEMA
    )


def _chunk_large_regions(
    members: DataFrame,
    large_regions: DataFrame,
    shingles: DataFrame,
    task_load: int,
    is_preferred: Column,
) -> DataFrame:
    """Assign each member of a large region to a task-sized `chunk` and attach its shingles.

    The same pivot candidates, numbered in `candidate`, are replicated to every chunk of a region.
    Members matching `is_preferred` are chosen first.
    """
    n_chunks = ceil((col("loose_load") + col("core_load")) / task_load)
    region_sizes = large_regions.select("region", "count", n_chunks.alias("chunks"))
    region_members = lookup_join(
        members, region_sizes, "region", salt_by="id", key_counts=region_sizes
    )
    member_hash = xxhash64("region", "id")
    chunk_ids = sequence(lit(0), col("chunks") - 1)
    return (
        top_k_per_group(
            region_members,
            ["region"],
            [~is_preferred, member_hash, "id"],
            metric.NUM_PIVOTS,
            "candidate",
        )
        .withColumn("chunk", explode(chunk_ids))
        .unionByName(
            region_members.withColumn("chunk", pmod(member_hash, "chunks")),
            allowMissingColumns=True,
        )
        .join(prefilter_for_join(shingles, region_members, "id"), "id")
    )


def _split_regions(chunks: DataFrame, threshold: Fraction, bit: int) -> DataFrame:
    """Assign members to child Voronoi regions and windows, keeping the old region as `parent`.

    All chunks of a region derive the same pivots from their candidates.
    """
    max_distance = float(1 - threshold)

    def assign_to_pivots(chunk: pa.Table) -> pa.Table:
        rows = chunk.filter(pc.is_null(chunk["candidate"]))
        candidates = chunk.filter(pc.is_valid(chunk["candidate"])).sort_by("candidate")
        if not len(rows):
            return rows.select(_MEMBER_COLUMNS).append_column(
                "pivot", pa.array([], pa.int64())
            )
        pivots = metric.choose_pivots(_extract_shingle_sets(candidates), max_distance)
        row_indices, pivot_ids, is_replica, is_core = metric.assign(
            _extract_shingle_sets(rows), pivots, max_distance
        )
        assignments = {
            name: rows[name].to_numpy()[row_indices] for name in _MEMBER_COLUMNS
        }
        # Only members that were never replicas and have no core yet are paired exclusively here.
        is_core &= (assignments["mask"] == 0) & (assignments["core"] == NO_CORE)
        assignments["mask"] |= is_replica * (1 << bit)
        return pa.table(
            {
                **assignments,
                "core": pa.array(assignments["core"], mask=is_core),
                "pivot": pivot_ids,
            }
        )

    schema = ", ".join(f"{name} bigint" for name in (*_MEMBER_COLUMNS, "pivot"))
    assigned = chunks.groupBy("region", "chunk").applyInArrow(assign_to_pivots, schema)
    child_region = xxhash64("region", "pivot", lit(bit))
    return assigned.withColumns(
        {
            "parent": col("region"),
            "region": child_region,
            "core": coalesce("core", child_region),
        }
    )


def _filter_effective_splits(
    large_regions: DataFrame, children: DataFrame
) -> DataFrame:
    """Return the large regions whose split substantially reduces the pairs to compare."""
    keyed_children = children.withColumn("region", struct("parent", "region"))
    loads_by_parent = compute_region_loads(keyed_children).groupBy(
        col("region.parent").alias("region")
    )
    return (
        large_regions.join(
            loads_by_parent.agg(F.sum(_estimate_comparison_cost()).alias("work")),
            "region",
        )
        .filter(
            col("work") <= metric.MAX_SPLIT_COST_RATIO * _estimate_comparison_cost()
        )
        .select("region")
    )


def _estimate_comparison_cost() -> Column:
    non_core_load = col("loose_load").cast("double")
    return non_core_load * (non_core_load + 2 * col("core_load"))


def _extract_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    shingles, sizes = flatten_list_array(rows["shingles"])
    return np.split(shingles, np.cumsum(sizes)[:-1])
