"""Near-duplicate detection using an exact similarity join in the Jaccard metric space.

The method follows Jacox and Samet, "Metric Space Similarity Joins" (2008). Identical sets are
deduplicated before the join. The `islands` module assigns the top-level regions, then `regions`
and `metric` recursively partition them around pivots and compare the sets in each partition.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from ledgerloom.llm.jaccard.islands import assign_initial_regions, filter_candidate_sets
from ledgerloom.llm.jaccard.regions import join_regions
from ledgerloom.llm.jaccard.shingles import with_shingles
from ledgerloom.llm.support.links import summarize_links, with_representatives
from ledgerloom.llm.support.tables import (
    keeps_only_its_result,
    prefilter_for_join,
    deduplicate_by_id,
    stage_table,
    text_hash,
    select_texts,
)


@keeps_only_its_result
def jaccard_groups(
    docs: DataFrame,
    /,
    *,
    width: int = 5,
    threshold: float = 0.8,
    task_load: int = 2**21,
    count_links: bool = True,
    use_islands: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates and return `(doc_id, n_shingles, component_id, n_links)` per document.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of
    at least `threshold`, compared using integer arithmetic. `component_id` is the minimum id in
    the connected component. No link is missed; shingles are identified by 64-bit hashes. Each task
    holds about `task_load` shingles. If `use_islands` is false, the whole corpus starts as one
    region, which gives the same result but only suits corpora with a few clusters. If
    `count_links` is false, `n_links` is omitted and comparisons within a very large cluster are
    skipped once it is known to be connected.

    A text shorter than `width` words is a single shingle. Null or blank texts have no shingles or
    links. Rows with a null id are dropped, and duplicate ids keep the row with the smallest text
    hash. Other columns are ignored, and empty input gives empty output. Each text is loaded fully
    into a task's memory, regardless of length.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(docs, id_col, text_col).toDF("id", "text")
    texts = texts.withColumn("text_hash", text_hash("text"))

    # A text cannot match if the fraction of shingles unique to it exceeds 1 - threshold.
    # Sampling twice that fraction rules out most texts; the rest are shingled in full.
    sample_rate = 2 * (1 - threshold) if use_islands else 0
    samples = stage_table(
        with_shingles(texts, width, sample_rate).withColumn("mark", xxhash64("digest"))
    )
    documents = with_representatives(
        deduplicate_by_id(samples.drop("shingles"), "id", ["text_hash"])
    )
    representatives = documents.filter(
        (col("id") == col("representative")) & (col("size") > 0)
    )
    candidates = stage_table(
        filter_candidate_sets(representatives, samples, exact_threshold).select(
            "id", "copies"
        )
    )
    candidate_texts = deduplicate_by_id(
        prefilter_for_join(texts, candidates, "id"), "id", ["text_hash"]
    ).join(candidates, "id")
    sets = stage_table(
        with_shingles(candidate_texts.drop("text_hash"), width).drop("digest")
    )

    single_region = sets.select("id", lit(0).cast("bigint").alias("region"))
    regions = (
        assign_initial_regions(sets, exact_threshold) if use_islands else single_region
    )
    join_results = stage_table(
        join_regions(regions, sets, exact_threshold, task_load, count_links)
    )
    groups = summarize_links(documents, join_results).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return groups if count_links else groups.drop("n_links")
