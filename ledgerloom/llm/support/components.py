"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
)

from ledgerloom.llm.support.tables import stage_table
from ledgerloom.operators.joins import lookup_join

# Approximate number of edges that a task contracts at a time.
CHUNK_EDGES = 1_000_000

_STAR_EDGE_SCHEMA = "id bigint, root bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(id, root)` for every non-root node in the edge list `(id, other)`.

    A component's root is its minimum id. Each iteration contracts the edges in every partition to
    stars, then applies pointer jumping (replacing each root with its own root) to halve every
    chain. Edges are contracted map-side first, so a high-degree node contributes only one edge
    per chunk to any shuffle.
    """
    renamed_df = edges_df.select("id", col("other").alias("root"))
    stars_df = _contract(
        renamed_df.mapInArrow(
            partial(_contract_to_stars, is_sorted=False), _STAR_EDGE_SCHEMA
        )
    )
    while not _are_stars_disjoint(stars_df):
        parents_df = stars_df.groupBy(col("id").alias("root")).agg(
            F.min("root").alias("above")
        )
        joined_df = lookup_join(stars_df, parents_df, "root", salt_by="id", how="left")
        stars_df = _contract(
            joined_df.select("id", coalesce("above", "root").alias("root"))
        )
    return stars_df


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to `n_nodes - 1` to the minimum node reachable via the edges `left`-`right`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _contract(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.filter(col("id") != col("root")).select(
        greatest("id", "root").alias("id"), least("id", "root").alias("root")
    )
    partitioned_df = oriented_df.repartition("id").sortWithinPartitions("id")
    return stage_table(
        partitioned_df.mapInArrow(
            partial(_contract_to_stars, is_sorted=True), _STAR_EDGE_SCHEMA
        )
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], is_sorted: bool
) -> Iterator[pa.RecordBatch]:
    for edges in _chunks(batches, is_sorted):
        nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), endpoints[0::2], endpoints[1::2])]
        yield pa.record_batch(
            {"id": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _chunks(batches: Iterator[pa.RecordBatch], is_sorted: bool) -> Iterator[np.ndarray]:
    """Yield chunks of edges. If sorted by `id`, edges with the same id stay in one chunk."""
    buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, np.column_stack([batch["id"], batch["root"]])])
        if len(buffer) >= CHUNK_EDGES:
            end = (
                np.searchsorted(buffer[:, 0], buffer[-1, 0])
                if is_sorted
                else len(buffer)
            )
            chunk, buffer = np.split(buffer, [end])
            yield chunk
    yield buffer


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints_df = stars_df.select(
        posexplode(array("id", "root")).alias("as_root", "node")
    )
    role_count = count_if(col("as_root") == 0) + F.max("as_root")
    return (
        endpoints_df.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )
