"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size
blocks. Slot n of the schedule maps to n times the golden ratio, modulo 1, and is assigned to the
source whose cumulative weight interval contains that point. A source's k-th slot gets its k-th
block. This keeps every contiguous range of the schedule close to the target proportions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.support.arrays import GOLDEN_RATIO_64
from ledgerloom.llm.support.tables import deduplicate_by_id, stage_table, text_hash
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows, running_total
from ledgerloom.operators.sizing import repartition_if_small


@dataclass(frozen=True)
class Mix:
    """The ordered document spans of a mix and its per-document usage.

    `spans` has columns `(slot, offset, source, doc_id, epoch, start, length)` and forms the
    training stream when sorted by slot and offset. `usage` has one row per document: `(doc_id,
    source, size, source_size, target, taken)`, where `taken` includes repeats.
    """

    spans: DataFrame
    usage: DataFrame


def compute_word_counts(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return `(doc_id, source, size)`, where `size` counts words split on ASCII whitespace.

    A null text has size 0. Rows with a null id are dropped, and duplicate ids keep the row with
    the smallest text hash. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(id_col, source_col, text_col).toDF("doc_id", "source", "text")
    word_count = regexp_count(col("text").cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    sizes = repartition_if_small(texts, "doc_id").select(
        "doc_id",
        col("source").cast("string"),
        coalesce(word_count, lit(0)).cast("bigint").alias("size"),
        text_hash("text").alias("text_hash"),
    )
    return stage_table(
        deduplicate_by_id(sizes, "doc_id", ["text_hash", "source"]).drop("text_hash")
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning weights round-robin in code point order, nulls last."""
    ranked = number_rows(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_size: int = 2048,
    seed: int = 0,
) -> Mix:
    """Mix documents `(doc_id, source, size)`, unique by id, according to `(source, weight)`.

    `budget` times the total size is allocated to sources by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed. Each source contributes
    exactly its target, rounded down, so its last block may be partial and its last document
    truncated. Slots have gaps where a source is exhausted. The result is deterministic for a
    given input and `seed`.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Empty documents are never selected. Other columns
    are ignored, and empty inputs return an empty mix.
    """
    if budget < 0 or max_epochs <= 0 or block_size < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_size must be positive"
        )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    docs = sizes.select(
        "doc_id", source_key, greatest("size", lit(0)).cast("bigint").alias("size")
    )
    sources = _compute_source_targets(
        docs, weights.select(source_key, "weight"), budget, max_epochs
    )
    docs = lookup_join(docs, sources, "origin", salt_by="doc_id", key_counts=sources)
    blocks = _blocks(docs, block_size, seed)
    schedule = _schedule_blocks(sources, block_size, seed)
    spans = blocks.join(schedule, ["origin", "block"]).select(
        "slot", "offset", "origin.source", "doc_id", "epoch", "start", "length"
    )
    used_sizes = spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    usage = docs.join(used_sizes, "doc_id", "left").select(
        "doc_id", "origin.source", "size", "source_size", "target", "taken"
    )
    return Mix(spans, usage.fillna(0, "taken"))


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's document `count`, `source_size`, `target` and integer `quota`."""
    weight = col("weight")
    size = col("source_size")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    sources = stage_table(
        docs.groupBy("origin")
        .agg(count("*").alias("count"), F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy("origin").agg(F.sum(weight).alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", coalesce(weight.cast("double"), lit(0.0)))
    )
    # Water-filling: raise the level (target per unit weight) until no more sources hit their cap.
    cap, level = size * float(max_epochs), 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = (
            F.sum(size) * float(budget)
            - F.sum(size * is_capped.cast("int")) * max_epochs
        )
        (next_level,) = sources.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(cap, weight * level)
    return sources.withColumns({"target": target, "quota": floor(F.round(target, 6))})


def _blocks(docs: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return the document spans that make up each source's numbered blocks, up to its quota."""
    epochs = sequence(lit(0), expr("(quota - 1) div source_size").cast("int"))
    doc_epochs = docs.filter((col("size") > 0) & (col("quota") > 0)).select(
        "doc_id", "origin", "size", "quota", explode(epochs).alias("epoch")
    )
    shuffle_order = ["epoch", xxhash64(lit(seed), "epoch", "doc_id"), "doc_id"]
    doc_ranges = (
        running_total(doc_epochs, col("size"), shuffle_order, "end", ["origin"])
        .withColumns({"first": col("end") - col("size"), "end": least("end", "quota")})
        .filter(col("first") < col("end"))
    )
    block_ids = sequence(
        expr(f"first div {block_size}"), expr(f"(end - 1) div {block_size}")
    )
    block_start = col("block") * block_size
    span_start = greatest("first", block_start)
    return doc_ranges.withColumn("block", explode(block_ids)).withColumns(
        {
            "offset": span_start - block_start,
            "start": span_start - col("first"),
            "length": least("end", block_start + block_size) - span_start,
        }
    )


def _schedule_blocks(sources: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return `(origin, block, slot)`, mapping each source's blocks to schedule slots."""
    n_blocks = expr(f"(quota + {block_size - 1}) div {block_size}")
    block_counts = sources.filter(col("quota") > 0).select(
        "origin", n_blocks.alias("n_blocks")
    )
    intervals = running_total(
        block_counts, col("n_blocks"), ["origin"], "end"
    ).withColumn("first", col("end") - col("n_blocks"))
    n_sources, total_blocks = block_counts.agg(
        count("*"), coalesce(F.sum("n_blocks"), lit(0))
    ).first()
    # Gaps between n golden-ratio points are below 2/n, so doubling the slots fills every quota.
    slots = sources.sparkSession.range(2 * total_blocks).toDF("slot")
    points = slots.withColumn(
        "point", _fibonacci_hash(col("slot") + seed, total_blocks)
    )
    # Binned range join: with a cell or more per source, a point checks two intervals on average.
    cell_width = total_blocks // max(n_sources, math.isqrt(total_blocks), 1) + 1
    cells = sequence(
        expr(f"first div {cell_width}"), expr(f"(end - 1) div {cell_width}")
    )
    assigned_slots = (
        points.withColumn("cell", expr(f"point div {cell_width}"))
        .join(intervals.withColumn("cell", explode(cells)), "cell")
        .filter((col("first") <= col("point")) & (col("point") < col("end")))
    )
    ranked = number_rows(
        assigned_slots.select("origin", "slot"), ["slot"], "block", ["origin"]
    )
    return ranked.withColumn("block", col("block") - 1)


def _fibonacci_hash(value: Column, scale: int) -> Column:
    """Map `value` times the golden ratio, modulo 1 in 64-bit fixed point, to `[0, scale)`."""
    fractional_part = pmod(
        value.cast("decimal(18,0)") * lit(Decimal(GOLDEN_RATIO_64)), lit(Decimal(2**64))
    )
    return least(
        floor(fractional_part.cast("double") / 2.0**64 * scale), lit(scale - 1)
    )
