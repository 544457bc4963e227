"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Implements Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
Rows are processed using only built-in Spark functions.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.support.tables import join_rank_ranges
from ledgerloom.operators.ordering import running_total

# Cap the ring size: its nodes are collected to the driver, and about as many ranges are broadcast.
MAX_NODES = 2**18


def assign_shards(
    df: DataFrame,
    key_col: str,
    n_shards: int,
    *,
    virtual_nodes: int = 256,
    slack: float = 0.0,
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    A row maps to the first node clockwise from its key's hash, skipping nodes whose shard is
    full. With no `slack`, shard row counts differ by at most one. Otherwise a shard holds up to
    `1 + slack` times the mean, rounded up, and fewer rows are reassigned when rows or shards
    are added.

    Null is treated as a regular key. Rows with duplicate keys are assigned individually, in an
    order set by the `tie_break` columns, so a hot key overflows instead of skewing a shard. Other
    columns pass through, but existing `shard` and `slot` columns are replaced. Empty input returns
    no rows. The data is materialized twice, so join large columns afterwards.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"A ring needs 1 to {MAX_NODES} nodes and a slack of at least 0"
        )
    hashed_rows = df.drop("shard", "slot").select(
        xxhash64(lit(seed), key_col).alias("position"),
        xxhash64(lit(seed), *tie_break).alias("tie"),
        monotonically_increasing_id().alias("copy"),
        struct("*").alias("row"),
    )
    ring = hashed_rows.unionByName(
        _build_hash_ring(df, n_shards, virtual_nodes, seed), allowMissingColumns=True
    )
    is_key = col("row").isNotNull()
    ring_order = [
        asc_nulls_last(name) for name in ("position", "tie", "copy", "owner", "replica")
    ]
    ring_with_counts = running_total(
        ring, is_key.cast("bigint"), ring_order, "keys_so_far"
    )

    nodes = (
        ring_with_counts.filter(~is_key)
        .select("position", "owner", "replica", "keys_so_far")
        .collect()
    )
    *nodes, ring_end = sorted(nodes, key=lambda node: (node.owner is None, *node[:3]))
    capacities = _compute_shard_capacities(ring_end.keys_so_far, n_shards, slack)
    assigned = join_rank_ranges(
        ring_with_counts.filter(is_key).select(
            "row", (col("keys_so_far") - 1).alias("rank")
        ),
        list(_allocate_key_ranges(nodes, ring_end.keys_so_far, capacities)),
        "shard int, first_slot bigint",
    )
    return assigned.select(
        "row.*", "shard", expr("first_slot + rank - first").alias("slot")
    )


def _build_hash_ring(
    df: DataFrame, n_shards: int, virtual_nodes: int, seed: int
) -> DataFrame:
    """Build the virtual nodes and a null end sentinel. Positions do not depend on `n_shards`."""
    node_id = nullif(col("id"), lit(n_shards * virtual_nodes))
    owner = node_id % n_shards
    replica = floor(node_id / n_shards)
    position = when(
        node_id.isNotNull(), xxhash64(lit(seed), lit("node"), owner, replica)
    )
    return df.sparkSession.range(n_shards * virtual_nodes + 1, numPartitions=1).select(
        position.alias("position"), owner.alias("owner"), replica.alias("replica")
    )


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(n_rows * (1 + slack) / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _allocate_key_ranges(
    nodes: list[Row], n_rows: int, capacities: list[int]
) -> Iterator[tuple]:
    """Yield `(first, end, shard, first_slot)` for ranges of keys ranked in ring order.

    Keys between two adjacent nodes (an arc) are allocated together. Each shard first takes its own
    nodes' arcs in a fixed order, so the same few arcs always overflow.
    """
    boundaries = [0, *(node.keys_so_far for node in nodes), n_rows]
    arcs = [len(nodes), *sorted(range(len(nodes)), key=lambda arc: nodes[arc].replica)]
    pending = {
        arc: boundaries[arc] for arc in arcs if boundaries[arc] < boundaries[arc + 1]
    }
    owners = [node.owner for node in nodes]
    loads = [0] * len(capacities)
    while pending:
        available_nodes = [
            node
            for node, shard in enumerate(owners)
            if loads[shard] < capacities[shard]
        ]
        for arc, start in pending.items():
            shard = owners[
                available_nodes[
                    bisect_left(available_nodes, arc) % len(available_nodes)
                ]
            ]
            if n_assigned := min(
                boundaries[arc + 1] - start, capacities[shard] - loads[shard]
            ):
                yield start, start + n_assigned, shard, loads[shard]
                loads[shard] += n_assigned
                pending[arc] += n_assigned
        pending = {
            arc: start for arc, start in pending.items() if start < boundaries[arc + 1]
        }
