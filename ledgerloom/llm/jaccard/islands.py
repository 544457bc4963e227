"""Partition documents into the join's top-level regions (islands), which no similar pair spans.

Unrelated texts are all at a distance of almost 1 from every pivot, so pivots alone cannot separate
them and each would be replicated into every window. Two overlap bounds (a count filter and a
prefix filter) separate them first, with no false negatives and no pairwise comparisons.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from ledgerloom.llm.support.components import connected_components
from ledgerloom.llm.support.tables import stage_table
from ledgerloom.operators.joins import lookup_join


def filter_candidate_sets(
    distinct_sets: DataFrame, samples: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop distinct sets `(mark, size)` with too many unshared shingles to meet `threshold`.

    `samples` holds each text's `shingles` within one fixed hash range, and `mark` is a short hash
    of the full set.
    """
    unshared_counts = (
        samples.select("mark", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("mark").alias("mark"), F.max("mark").alias("last"))
        .filter(col("mark") == col("last"))
        .groupBy("mark")
        .agg(count("*").alias("private"))
    )
    has_unique_hash = count("*").over(Window.partitionBy("mark")) == 1
    n_unshared = coalesce(when(has_unique_hash, col("private")), lit(0))
    return (
        distinct_sets.join(unshared_counts, "mark", "left")
        .withColumn("shared", col("size") - n_unshared)
        .filter(_meets_min_overlap(col("shared"), threshold))
    )


def _meets_min_overlap(overlap: Column, threshold: Fraction) -> Column:
    """Check whether sharing `overlap` of its `size` shingles could let a set meet `threshold`."""
    return overlap * threshold.denominator >= col("size") * threshold.numerator


def assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(id, region)` for the sets `(id, size, shingles)`, omitting singleton regions.

    Uses prefix filtering: with shingles ordered rarest first, the first one that two similar sets
    share must be followed by enough shingles in both to meet the threshold. Sets that share a
    prefix shingle are joined by an edge, and each connected component is a region. Boilerplate
    sorts last, so it only connects texts that contain little else.
    """
    postings = sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_counts = stage_table(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "shingle")
    prefixes = stage_table(
        lookup_join(
            postings, shared_counts, "shingle", salt_by="id", key_counts=shared_counts
        )
        .withColumn("behind", row_number().over(frequency_window).cast("bigint"))
        .filter(_meets_min_overlap(col("behind"), threshold))
        .select("id", "shingle")
    )
    min_ids = prefixes.groupBy("shingle").agg(
        F.min("id").alias("other"), count("*").alias("count")
    )
    edges = lookup_join(prefixes, min_ids, "shingle", salt_by="id", key_counts=min_ids)
    components = connected_components(edges.select("id", "other").distinct())
    return (
        components.select(explode(array("id", "root")), "root")
        .toDF("id", "region")
        .distinct()
    )
