"""Exact BM25 search over a corpus, for example to detect benchmark contamination.

The index has one row per block of documents and is built map-side. Each row holds the block's
vocabulary and its `impact_treap`. A search computes query term weights in one scan of the
vocabularies, then runs batches of queries against each block. Texts are never shuffled, and the
index is shuffled only if the queries are too large to broadcast.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ledgerloom.llm.impact_treap import BestFirstSearch, TopKResults, Treap
from ledgerloom.llm.support.arrays import invert_permutation, slice_text_batches
from ledgerloom.llm.support.tables import (
    keeps_only_its_result,
    stage_table,
    select_unique_texts,
)
from ledgerloom.llm.support.terms import (
    LETTERS_AND_DIGITS,
    TermCounts,
    count_terms,
    count_terms_by_slice,
    text_lengths,
)
from ledgerloom.operators.ordering import top_k_per_group

# Limits on the text size and document count of an index block.
BLOCK_BYTES = 8 * 2**20
BLOCK_DOCUMENTS = 4096
# Approximate number of query terms batched into one treap traversal.
BATCH_TERMS = 4096
# Broadcast the queries if they need no more memory than the one block each task already holds.
BROADCAST_BYTES = BLOCK_BYTES

# A task flushes its top-k results once it has buffered them for this many query batches.
_HELD_BATCHES = 64
_BLOCKS_PER_TASK = 8
_QUERY_TERM_BYTES = 48
# Each query's candidates from all tasks are first reduced to a partial top-k in this many groups.
_MERGE_GROUPS = 32
_BLOCK_SCHEMA = "n_docs int, terms array<binary>, frequencies array<int>, doc_ids binary, treap binary"


@dataclass(frozen=True)
class _BM25Impacts:
    """Computes the document-dependent factor of BM25, in millionths."""

    n_docs: int
    n_terms: int
    saturation: int
    length_weight: int

    def of(self, term_freqs: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        doc_lengths = np.bincount(doc_indices, term_freqs).astype(np.int64).tolist()
        relative_lengths = [
            self.length_weight * n * self.n_docs // self.n_terms for n in doc_lengths
        ]
        norms = 100 - self.length_weight + np.array(relative_lengths)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.saturation * norms[doc_indices])
        )


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    *,
    saturation: int = 20,
    length_weight: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an index of every term in every document, reusable across `search_index` calls.

    The index is written as the Parquet table `table` in a new `folder`, or else staged for this
    session. `saturation` is BM25's k1 in tenths, and `length_weight` is its b as a percentage.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Null texts, texts without terms and rows with a null id are neither indexed nor counted.
    Duplicate ids keep the text with the smallest hash. Other columns are not read, and empty input
    returns an empty index. Each text is loaded fully into task memory, regardless of length.
    """
    texts = select_unique_texts(docs, id_col, text_col)
    partial_stats = texts.select("text").mapInArrow(
        _compute_corpus_stats, "n_docs bigint, n_terms bigint"
    )
    impacts = _BM25Impacts(
        *partial_stats.groupBy().sum().first(), saturation, length_weight
    )
    blocks = texts.mapInArrow(partial(_build_index_blocks, impacts), _BLOCK_SCHEMA)
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    # Keep row groups small: Spark reads a whole row group at once, and each row takes megabytes.
    return stage_table(blocks_with_ids, folder, **{"parquet.block.row.count.limit": 2})


@keeps_only_its_result
def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `(item_id, rank, doc_id, score)` for the top `k` documents of each query.

    A score sums weight times impact over the query's distinct terms. Let N be the document count,
    L the total term count, df the document frequency, tf the term frequency and n the document
    length. The weight is `floor(1000 * ln((2N + 2) / (2df + 1)))`, and the impact is `10**9 * tf
    div (1000 * tf + saturation * (100 - length_weight + length_weight * n * N div L))`.

    Only positive scores are returned, so a query with null text or only unknown terms has no rows.
    Ties break by ascending id. Null and duplicate query ids are handled as in `build_index`.
    Other columns are not read, and empty inputs return no rows.
    """
    texts = select_unique_texts(queries, id_col, text_col)
    query_terms = stage_table(
        texts.mapInArrow(_extract_distinct_terms, "item_id bigint, term binary")
    )
    candidates = _pair_blocks_with_queries(
        index, stage_table(_weight_query_terms(query_terms, index))
    ).mapInArrow(
        partial(_search_blocks, k), "item_id bigint, doc_id bigint, score bigint"
    )
    sort_order = [desc("score"), "doc_id"]
    salted = candidates.withColumn(
        "group", pmod(xxhash64("doc_id"), lit(_MERGE_GROUPS))
    )
    partial_top_k = top_k_per_group(
        salted, ["item_id", "group"], sort_order, k, "place"
    )
    ranked = top_k_per_group(partial_top_k, ["item_id"], sort_order, k, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")


def _weight_query_terms(query_terms: DataFrame, index: DataFrame) -> DataFrame:
    """Return `(item_id, term, weight)` for indexed query terms with a positive IDF weight."""
    vocabularies = index.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "df"
    )
    n_docs = index.agg(F.sum("n_docs")).scalar()
    # A term has at most one row per block, so even the most frequent term is not a hot key.
    weights = (
        vocabularies.join(query_terms.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
        .withColumn("weight", floor(1000 * ln((2 * n_docs + 2) / (2 * col("df") + 1))))
        .filter(col("weight") > 0)
    )
    return query_terms.join(weights, "term").select(
        "item_id", "term", col("weight").cast("int")
    )


def _pair_blocks_with_queries(index: DataFrame, weighted_terms: DataFrame) -> DataFrame:
    """Cross join index blocks with query batches by replicating the batches to each index bucket."""
    total_bytes = F.sum(length("term") + _QUERY_TERM_BYTES)
    n_terms, n_bytes = weighted_terms.agg(
        count("*"), coalesce(total_bytes, lit(0))
    ).first()
    batch_id = pmod(xxhash64("item_id"), lit(n_terms // BATCH_TERMS + 1))
    batches = weighted_terms.groupBy(batch_id.alias("batch")).agg(
        sort_array(collect_list(struct("item_id", "term", "weight"))).alias("asked")
    )
    can_broadcast = n_bytes <= BROADCAST_BYTES
    n_buckets = 1 if can_broadcast else index.count() // _BLOCKS_PER_TASK + 1
    replicated = batches.withColumn(
        "share", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    bucketed_index = index.withColumn("share", pmod(F.hash("block"), lit(n_buckets)))
    pairs = replicated.hint("broadcast" if can_broadcast else "merge").join(
        bucketed_index, "share"
    )
    return pairs.select("batch", "asked", "terms", "doc_ids", "treap")


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        lengths = text_lengths(batch["text"], LETTERS_AND_DIGITS)
        yield pa.record_batch(
            {"n_docs": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}
        )


def _extract_distinct_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, counts in count_terms_by_slice(batches, LETTERS_AND_DIGITS):
        columns = batch["doc_id"].take(counts.text), counts.vocabulary.take(counts.term)
        yield pa.record_batch(list(columns), ["item_id", "term"])


def _build_index_blocks(
    impacts: _BM25Impacts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, BLOCK_BYTES):
        for offset in range(0, len(batch), BLOCK_DOCUMENTS):
            block = batch.slice(offset, BLOCK_DOCUMENTS)
            counts = count_terms(block["text"], LETTERS_AND_DIGITS)
            if len(counts.vocabulary):
                yield _build_index_block(block["doc_id"].to_numpy(), counts, impacts)


def _build_index_block(
    doc_ids: np.ndarray, counts: TermCounts, impacts: _BM25Impacts
) -> pa.RecordBatch:
    """Build one index row, reordering the term-document matrix to tighten the score bounds.

    Documents are sorted by dominant term, which clusters them by language. Terms are sorted by
    rarity and then by the mean position of their documents. The order does not affect results.
    """
    is_doc_start = np.diff(counts.text, prepend=-1) > 0
    doc_starts = np.flatnonzero(is_doc_start)
    doc_indices = np.cumsum(is_doc_start) - 1
    doc_freqs = counts.document_frequencies()
    term_scores = np.minimum(counts.count * doc_freqs[counts.term], 2**30)
    dominant_terms = (
        np.maximum.reduceat(term_scores << 32 | counts.term, doc_starts) & 0xFFFFFFFF
    )
    doc_order = np.lexsort((np.bincount(doc_indices), dominant_terms))
    columns = invert_permutation(doc_order)[doc_indices]
    centroids = np.bincount(counts.term, columns) / doc_freqs
    term_order = np.lexsort((centroids, -np.log2(doc_freqs).astype(int)))
    treap = Treap.of(
        invert_permutation(term_order)[counts.term],
        columns,
        impacts.of(counts.count, doc_indices),
    )
    list_offsets = [0, len(term_order)]
    return pa.record_batch(
        {
            "n_docs": pa.array([len(doc_starts)], pa.int32()),
            "terms": pa.ListArray.from_arrays(
                list_offsets, counts.vocabulary.take(term_order)
            ),
            "frequencies": pa.ListArray.from_arrays(
                list_offsets, doc_freqs[term_order].astype(np.int32)
            ),
            "doc_ids": [
                doc_ids[counts.text[doc_starts]][doc_order].astype("<i8").tobytes()
            ],
            "treap": [treap.to_bytes()],
        }
    )


def _search_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a task's blocks, using top-k scores from earlier blocks to prune later ones."""
    top_k_by_batch = defaultdict(partial(TopKResults, k))

    def flush_results() -> Iterator[pa.RecordBatch]:
        while top_k_by_batch:
            _, top_k = top_k_by_batch.popitem()
            columns = {
                "item_id": top_k.items,
                "doc_id": top_k.doc_ids,
                "score": top_k.scores,
            }
            yield pa.record_batch(columns)

    for pairs in batches:
        for batch_id, query_terms, vocabulary, doc_ids, treap in zip(*pairs.columns):
            term_rows = pc.index_in(query_terms.values.field("term"), vocabulary.values)
            query_ids, _, weights = query_terms.values.filter(
                term_rows.is_valid()
            ).flatten()
            query_arrays = (
                column.to_numpy()
                for column in (query_ids, term_rows.drop_null(), weights)
            )
            block = Treap.from_bytes(treap.as_py()), np.frombuffer(
                doc_ids.as_py(), "<i8"
            )
            BestFirstSearch(*block).run(*query_arrays, top_k_by_batch[batch_id.as_py()])
            if len(top_k_by_batch) >= _HELD_BATCHES:
                yield from flush_results()
    yield from flush_results()
