"""Helpers for similarity self-joins that count links without materializing the pairs.

Exact duplicates are compared once, through a representative with a `copies` count. Each task
emits **link stats** `(id, other, links)`: `id` is connected to `other` and has `links` additional
matches. A **core** is a set of rows close enough to one centre that the triangle inequality
guarantees they are all linked, so its pairs are counted without being compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from ledgerloom.llm.support.components import connected_components, find_local_roots
from ledgerloom.llm.support.tables import stage_table
from ledgerloom.operators.joins import lookup_join

LINK_STATS_SCHEMA = "id bigint, other bigint, links bigint"
NO_CORE = 0


def with_representatives(df: DataFrame) -> DataFrame:
    """Replace `digest` with its group's minimum id (`representative`) and row count (`copies`).

    A row with a null digest is its own representative.
    """
    df = stage_table(df)
    duplicates_df = stage_table(
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("least"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    joined_df = lookup_join(
        df, duplicates_df, "digest", salt_by="id", how="left", key_counts=duplicates_df
    )
    return stage_table(
        joined_df.select(
            *df.drop("digest").columns,
            coalesce("least", "id").alias("representative"),
            coalesce("count", lit(1)).alias("copies"),
        )
    )


def filter_non_core_pairs(pairs: np.ndarray, table: pa.Table) -> np.ndarray:
    """Return the left and right row indices of pairs not counted by `compute_core_link_stats`."""
    left_core, right_core = table["core"].to_numpy()[pairs.T]
    return pairs[(left_core == NO_CORE) | (left_core != right_core)].T


def compute_pair_link_stats(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate the linked pairs `left`-`right` into one link stats record per linked row."""
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    root_ids = ids[find_local_roots(len(ids), left, right)]
    return pa.table(
        {"id": ids, "other": root_ids, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def compute_core_link_stats(members_df: DataFrame) -> DataFrame:
    """Compute link stats for all pairs within each `core`, given `(id, copies, core)` rows."""
    core_members_df = members_df.filter(col("core") != NO_CORE).select(
        "id", "copies", "core"
    )
    cores_df = core_members_df.groupBy("core").agg(
        F.min("id").alias("other"), F.sum("copies").alias("count")
    )
    return lookup_join(
        core_members_df, cores_df, "core", salt_by="id", key_counts=cores_df
    ).select("id", "other", (col("count") - col("copies")).alias("links"))


def compute_region_loads(members_df: DataFrame) -> DataFrame:
    """Compute each region's row `count`, `main_core`, and `load` inside and outside that core."""
    load_if_core = when(col("core") != NO_CORE, col("load"))
    core_load = coalesce(F.max(load_if_core), lit(0))
    return (
        members_df.groupBy("region", "core")
        .agg(F.sum("load").alias("load"), count("*").alias("count"))
        .groupBy("region")
        .agg(
            F.sum("count").alias("count"),
            max_by("core", load_if_core).alias("main_core"),
            core_load.alias("core_load"),
            (F.sum("load") - core_load).alias("loose_load"),
        )
    )


def tiles(members_df: DataFrame, task_load: int) -> DataFrame:
    """Partition regions into tiles of up to roughly `task_load`, covering each pair once.

    `members_df` must include the columns from `compute_region_loads`. A region within the limit is
    a single tile. Larger regions are split into blocks, and each pair of blocks forms a `tile`
    unless both are in the main core. `side` is 1 or 2 for tiles that compare only cross-block
    pairs, and 0 otherwise.
    """
    fits_task = col("loose_load") + col("core_load") <= task_load
    n_loose_blocks = when(fits_task, 1).otherwise(
        ceil(2 * col("loose_load") / task_load)
    )
    n_core_blocks = when(fits_task, 0).otherwise(ceil(2 * col("core_load") / task_load))
    in_core = ~fits_task & (col("core") == col("main_core"))
    row_hash = xxhash64("id", "region")
    block_id = when(in_core, n_loose_blocks + pmod(row_hash, n_core_blocks)).otherwise(
        pmod(row_hash, n_loose_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(in_core, n_loose_blocks).otherwise(n_loose_blocks + n_core_blocks) - 1,
    )
    block, partner = col("block"), col("partner")
    return (
        members_df.filter(col("loose_load") > 0)
        .select("*", block_id.alias("block"), explode(partner_blocks).alias("partner"))
        .select(
            *members_df.drop("count", "main_core", "core_load", "loose_load").columns,
            (shiftleft(least(block, partner), 32) + greatest(block, partner)).alias(
                "tile"
            ),
            when(block < partner, 1)
            .when(block > partner, 2)
            .otherwise(0)
            .alias("side"),
        )
    )


def summarize_links(df: DataFrame, link_stats_df: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to the result of `with_representatives`."""
    totals_df = link_stats_df.groupBy("id").agg(F.sum("links").alias("links"))
    linked_df = totals_df.join(connected_components(link_stats_df), "id", "left")
    joined_df = lookup_join(
        df,
        linked_df.withColumnRenamed("id", "representative"),
        "representative",
        salt_by="id",
        how="left",
        key_counts=df.filter(col("id") == col("representative")).select(
            "representative", col("copies").alias("count")
        ),
    )
    return joined_df.select(
        *df.drop("representative", "copies").columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("root", "representative").alias("component_id"),
    )
