"""Measure term distribution divergence between each language's sources with exact chi-square sums.

Each language has a sparse count matrix with one row per source and one column per term. Spark
computes the non-zero cells and partitions them into tiles. Each task builds a k²-tree for its
tile and traverses it for all row pairs at once. Quadrants that are empty for both rows are skipped:
all their terms contribute the same amount, so a single multiplication accounts for them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.support.arrays import invert_permutation
from ledgerloom.llm.support.quadtree import (
    EMPTY,
    Quadtree,
    build_bitmap,
    encode_morton_codes,
    compute_tree_height,
)
from ledgerloom.llm.support.tables import stage_table
from ledgerloom.llm.support.terms import LETTERS, count_terms_by_slice
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import top_k_per_group
from ledgerloom.operators.sizing import repartition_if_small

# Fixed-point scale for shares (smoothed term probabilities).
SCALE = 1_000_000_000
# A tile spans two bands of `BAND_SOURCES` sources and enough terms for about `TILE_CELLS` cells.
BAND_SOURCES = 64
TILE_CELLS = 2**18

# Side length of the tree's dense leaf blocks, and the number of leaf pairs processed per batch.
_LEAF_SIZE = 4
_LEAF_PAIRS = 4096
_TILE_KEYS = ("lang", "stripe", "low_band", "high_band")


@dataclass(frozen=True)
class SourceAudit:
    """Audit results, ranked from 1 per `(lang, source)` by descending `value`, then by name.

    `pairs` holds the divergence from each `other` source in the same language. `terms` holds the
    source's most overrepresented terms relative to the language as a whole.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    *,
    min_doc_freq: int = 3,
    top_terms: int = 200,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> SourceAudit:
    """Compare each source's term distribution with the other sources in the same language.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the V terms that occur in at least `min_doc_freq` of its documents. For a source
    with N occurrences of those terms, each term's share is `1 + SCALE * (count + 1) div (N + V)`.
    The divergence of shares p from shares q is the sum of `(p - q)² div q` over all V terms.

    A null text, language or source is treated as ''. Every row counts as a document, including
    duplicates; ids and other columns are ignored. Sources with no terms are still compared, a
    language with an empty vocabulary has zero divergences, and empty input gives empty results.
    Each text is loaded fully into a task's memory, regardless of length.
    """
    input_cols = {"lang": lang_col, "source": source_col, "text": text_col}
    rows = docs.select(
        [
            coalesce(F.col(col).cast("string"), lit("")).alias(alias)
            for alias, col in input_cols.items()
        ]
    )
    term_counts = stage_table(_build_term_counts(rows, min_doc_freq))
    source_stats = stage_table(_build_source_stats(rows, term_counts))
    cells = _with_shares(term_counts, source_stats)
    return SourceAudit(
        _compute_pairwise_divergences(cells, source_stats),
        _rank_overrepresented_terms(cells, top_terms),
    )


def _build_term_counts(rows: DataFrame, min_doc_freq: int) -> DataFrame:
    """Compute the non-zero matrix cells. Each term's window has at most one row per source."""
    texts = repartition_if_small(
        rows.withColumn("text", F.col("text").cast("binary")), "text"
    )
    term_window = Window.partitionBy("lang", "term")
    return (
        texts.mapInArrow(
            _count_term_batches,
            "lang string, source string, term binary, n bigint, docs bigint",
        )
        .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns(
            {
                "lang_n": F.sum("n").over(term_window),
                "docs": F.sum("docs").over(term_window),
                "is_first": F.col("source") == F.min("source").over(term_window),
            }
        )
        .filter(F.col("docs") >= min_doc_freq)
        .drop("docs")
    )


def _count_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, counts in count_terms_by_slice(batches, LETTERS):
        first_row_by_key, keys = {}, zip(
            rows["lang"].to_pylist(), rows["source"].to_pylist()
        )
        group_ids = np.array(
            [first_row_by_key.setdefault(key, row) for row, key in enumerate(keys)]
        )
        cell_keys, cell_idx = np.unique(
            group_ids[counts.text] << 32 | counts.term, return_inverse=True
        )
        yield pa.record_batch(
            {
                "lang": rows["lang"].take(cell_keys >> 32),
                "source": rows["source"].take(cell_keys >> 32),
                "term": counts.vocabulary.take(cell_keys & 0xFFFFFFFF),
                "n": np.bincount(cell_idx, counts.count).astype(np.int64),
                "docs": np.bincount(cell_idx),
            }
        )


def _build_source_stats(rows: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Compute each source's matrix row index (largest source first) and normalization totals."""
    source_totals = term_counts.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), count_if("is_first").alias("firsts")
    )
    lang_window = Window.partitionBy("lang")
    return (
        rows.select("lang", "source")
        .distinct()
        .join(source_totals, ["lang", "source"], "left")
        .fillna(0)
        .select(
            "lang",
            "source",
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("firsts").over(lang_window).alias("n_terms"),
            count("*").over(lang_window).alias("n_sources"),
            (row_number().over(lang_window.orderBy(desc("total"), "source")) - 1).alias(
                "row"
            ),
        )
    )


def _with_shares(term_counts: DataFrame, source_stats: DataFrame) -> DataFrame:
    join_key = struct("lang", "source")
    totals = source_stats.withColumn("group", join_key).drop("lang", "source")
    cells = lookup_join(
        term_counts.withColumn("group", join_key), totals, "group", salt_by="term"
    )
    return cells.withColumn("share", _scaled_share("n", "total"))


def _scaled_share(count_expr: str, total_col: str) -> Column:
    """Compute the smoothed share, using slower decimal arithmetic only to avoid 64-bit overflow."""
    scale_sql = f"* {SCALE} div ({total_col} + n_terms)"
    bigint_sql = f"({count_expr} + 1L) {scale_sql}"
    decimal_sql = f"CAST({count_expr} + 1L AS DECIMAL(19)) {scale_sql}"
    return expr(
        f"1 + IF({count_expr} < {2**63 // SCALE - 1}, {bigint_sql}, {decimal_sql})"
    )


def _chi_square_term(observed: str, expected: str) -> Column:
    return expr(f"({observed} - {expected}) * ({observed} - {expected}) div {expected}")


def _rank_overrepresented_terms(cells: DataFrame, top_terms: int) -> DataFrame:
    scored_terms = (
        cells.withColumn("lang_share", _scaled_share("lang_n", "lang_total"))
        .filter(F.col("share") > F.col("lang_share"))
        .select(
            "lang",
            "source",
            "term",
            _chi_square_term("share", "lang_share").alias("value"),
        )
    )
    return top_k_per_group(
        scored_terms, ["lang", "source"], [desc("value"), "term"], top_terms, "rank"
    )


def _compute_pairwise_divergences(
    cells: DataFrame, source_stats: DataFrame
) -> DataFrame:
    tile_rows = least("n_sources", lit(2 * BAND_SOURCES))
    n_stripes = floor(F.col("n_terms") * tile_rows / TILE_CELLS) + 1
    striped_cells = cells.withColumn("stripe", pmod(xxhash64("term"), n_stripes))
    striped_stats = source_stats.select(
        "*",
        when(F.col("n_terms") > 0, _scaled_share("0", "total"))
        .otherwise(1)
        .alias("absent_share"),
        explode(sequence(lit(0), n_stripes - 1)).alias("stripe"),
    )
    tile_divergences = (
        _group_by_tile(striped_cells, "row", "term", "share")
        .cogroup(
            _group_by_tile(striped_stats, "row", "source", "absent_share", "n_terms")
        )
        .applyInArrow(
            _compute_tile_divergence,
            "lang string, source string, other string, all_absent bigint, in_leaves bigint",
        )
    )
    rank_window = Window.partitionBy("lang", "source").orderBy(desc("value"), "other")
    return (
        tile_divergences.groupBy("lang", "source", "other")
        .agg((F.max("all_absent") + F.sum("in_leaves")).alias("value"))
        .withColumn("rank", row_number().over(rank_window))
    )


def _group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
    """Group rows by tile, pairing each band once with every band in the same language."""
    band, last_band = (
        expr(f"({row_expr}) div {BAND_SOURCES}")
        for row_expr in ("row", "n_sources - 1")
    )
    replicated = df.withColumn("partner", explode(sequence(lit(0), last_band)))
    band_cols = {
        "low_band": least(band, "partner"),
        "high_band": greatest(band, "partner"),
    }
    # Re-alias the columns: the two sides of a cogroup cannot share a column with the same lineage.
    aliased_cols = [F.col(name).alias(name) for name in (*_TILE_KEYS, *columns)]
    return replicated.withColumns(band_cols).select(aliased_cols).groupBy(*_TILE_KEYS)


def _compute_tile_divergence(cells: pa.Table, source_stats: pa.Table) -> pa.Table:
    """Return each source pair's baseline divergence and the correction from this tile's leaves.

    The baseline assumes a zero count for every term in the vocabulary.
    """
    source_stats = source_stats.sort_by("row")
    rows = source_stats["row"].to_numpy()
    absent_shares = source_stats["absent_share"].to_numpy()
    baseline_per_term = (absent_shares[:, None] - absent_shares) ** 2 // absent_shares
    corrections = np.zeros_like(baseline_per_term)
    if len(cells):
        terms = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        local_rows = np.searchsorted(rows, cells["row"].to_numpy())
        leaf_sums, column_counts = ShareTree(
            local_rows, terms, cells["share"].to_numpy(), absent_shares
        ).leaf_prices()
        corrections = leaf_sums - column_counts * baseline_per_term
    bands = rows // BAND_SOURCES
    sides = rows if bands[0] == bands[-1] else bands
    source_idx, other_idx = np.nonzero(sides[:, None] != sides)
    return pa.table(
        {
            "lang": source_stats["lang"].take(source_idx),
            "source": source_stats["source"].take(source_idx),
            "other": source_stats["source"].take(other_idx),
            "all_absent": source_stats["n_terms"][0].as_py()
            * baseline_per_term[source_idx, other_idx],
            "in_leaves": corrections[source_idx, other_idx],
        }
    )


class ShareTree:
    """The k²-tree for one tile, storing `shares` at the coordinates `(rows, terms)`.

    `absent_shares` holds each row's smoothed share for a zero count.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        shares: np.ndarray,
        absent_shares: np.ndarray,
    ):
        columns = _order_columns_by_sparsity(rows, terms)[terms]
        self._n_rows = len(absent_shares)
        self._n_strips = -(-len(absent_shares) // _LEAF_SIZE)
        self._height = compute_tree_height(
            self._n_strips, columns.max() // _LEAF_SIZE + 1
        )
        codes, leaf_idx = np.unique(
            encode_morton_codes(rows // _LEAF_SIZE, columns // _LEAF_SIZE),
            return_inverse=True,
        )
        levels = [
            np.unique(codes >> 2 * levels_below)
            for levels_below in range(self._height, -1, -1)
        ]
        self._tree = Quadtree(build_bitmap(levels))
        self._first_leaf = sum(map(len, levels[:-1]))
        # The last leaf is an all-zero sentinel, indexed by `EMPTY`.
        self._leaves = np.zeros((len(codes) + 1, _LEAF_SIZE, _LEAF_SIZE), np.int64)
        self._leaves[leaf_idx, rows % _LEAF_SIZE, columns % _LEAF_SIZE] = shares
        self._absent = np.resize(absent_shares, (self._n_strips, _LEAF_SIZE, 1))

    def leaf_pairs(self) -> np.ndarray:
        """Find pairs of leaves that cover the same terms and are not both empty.

        Traverses both sides together and returns four arrays: the row strip and node of the first
        leaf, then those of the second.
        """
        pairs = np.zeros((4, 1), np.int32)
        for levels_below in reversed(range(self._height)):
            strip, node, other_strip, other_node = pairs
            pairs = np.hstack(
                [
                    (
                        2 * strip + half,
                        self._tree.child(node, half, column_half),
                        2 * other_strip + other_half,
                        self._tree.child(other_node, other_half, column_half),
                    )
                    for half, other_half, column_half in product((0, 1), repeat=3)
                ]
            )
            in_bounds = (pairs[0::2] << levels_below < self._n_strips).all(axis=0)
            pairs = pairs[:, in_bounds & (pairs[1::2] != EMPTY).any(axis=0)]
        return pairs

    def leaf_prices(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the chi-square sum and column count over `leaf_pairs` for each pair of rows."""
        pairs = self.leaf_pairs()
        leaf_sums = np.zeros(
            (self._n_strips, self._n_strips, _LEAF_SIZE, _LEAF_SIZE), np.int64
        )
        column_counts = np.zeros((self._n_strips, self._n_strips), np.int64)
        for start in range(0, pairs.shape[1], _LEAF_PAIRS):
            strip, node, other_strip, other_node = pairs[:, start : start + _LEAF_PAIRS]
            observed = self._shares(strip, node)[:, :, None]
            expected = self._shares(other_strip, other_node)[:, None]
            np.add.at(
                leaf_sums,
                (strip, other_strip),
                ((observed - expected) ** 2 // expected).sum(axis=-1),
            )
            np.add.at(column_counts, (strip, other_strip), _LEAF_SIZE)
        strips, offsets = np.divmod(np.arange(self._n_rows), _LEAF_SIZE)
        strip_idx = np.ix_(strips, strips)
        return (
            leaf_sums[*strip_idx, *np.ix_(offsets, offsets)],
            column_counts[strip_idx],
        )

    def _shares(self, strips: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        leaf_shares = self._leaves[np.maximum(nodes - self._first_leaf, EMPTY)]
        return np.where(leaf_shares > 0, leaf_shares, self._absent[strips])


def _order_columns_by_sparsity(rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Order terms by the row strips they occur in, so that zeros form large blocks."""
    patterns = np.zeros(terms.max() + 1, np.int64)
    np.bitwise_or.at(patterns, terms, 1 << rows // _LEAF_SIZE % 63)
    return invert_permutation(np.argsort(patterns, kind="stable"))
