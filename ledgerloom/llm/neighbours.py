"""Inner-product nearest neighbour search using multiprobe p-stable LSH.

Each task hashes a slice of the stored vectors, probes the buckets for each query in a block,
merges the candidates and reranks them exactly. There are two layouts: either a task holds all
hash tables for its slice and every query is sent to every slice, or each table is partitioned
into **cells** of buckets and a query is sent only to the cells it probes. Both produce the same
candidates, so the one that shuffles fewer rows is used.

Hashing scales vectors by the maximum norm, which skews vectors with much smaller norms into a
few buckets. To avoid this, each **band** of vectors with similar norms gets its own tables, as in
Yan et al., "Norm-Ranging LSH for Maximum Inner Product Search" (2018).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    hypot,
    lit,
    log2,
    pmod,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from ledgerloom.llm.stable_hashing import HashTables, tune_hash_tables
from ledgerloom.llm.support.arrays import expand_ranges, lengths_to_offsets
from ledgerloom.llm.support.tables import keeps_only_its_result, stage_table
from ledgerloom.llm.support.vectors import to_matrix, unit_rows, select_unique_vectors
from ledgerloom.operators.columns import union_all
from ledgerloom.operators.joins import lookup_join

_ROWS_PER_BATCH = 512
_QUERIES_PER_MATMUL = 32
# Once candidates reach this fraction of a slice, gathering them costs more than scoring all rows.
_DENSE_FRACTION = 0.2
# A new band starts when the cumulative vector count, by descending norm, has grown by this factor
# since the start of the previous band.
_BAND_GROWTH = 4


class _NormBand(NamedTuple):
    """Stored vectors with similar norms and the hash tables used to search them."""

    rows: DataFrame
    count: int
    tables: HashTables


@keeps_only_its_result
def nearest_neighbours(
    vectors: DataFrame,
    /,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    tables: int = 8,
    tuning_queries: int = 128,
    tuning_vectors: int = 4096,
    task_rows: int = 2**15,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `(query_id, rank, vec_id, score)`.

    A query never matches its own id. Scores are exact, in double precision, and ties go to the
    smaller id. Every vector is indexed. Each band's hashes and probes are tuned to reach `recall`
    against exact results for at most `tuning_queries` queries, while retrieving few candidates
    from a sample of `tuning_vectors` vectors. Queries with fewer than `k` candidates fall back to
    exact search, which is used for all queries if `recall` is 1. A task holds about `task_rows`
    vectors and a quarter as many queries.

    Null, zero and non-finite vectors are dropped, as are rows with a null id. Duplicate ids keep
    the vector that sorts first. Vectors with fewer dimensions are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    stored = stage_table(
        select_unique_vectors(vectors, id_col, vector_col)
        .dropna()
        .withColumn("length", norm)
    )
    valid_queries = stage_table(
        select_unique_vectors(queries, id_col, vector_col).dropna()
    )
    (dimensions,) = (
        stored.drop("length").union(valid_queries).agg(F.max(size("vector"))).first()
    )
    band_sizes = _count_vectors_per_band(stored)
    exact_tables = HashTables.draw(dimensions or 1, max(band_sizes, default=1.0))
    exact_bands = [
        _NormBand(stored.drop("length"), sum(band_sizes.values()), exact_tables)
    ]
    search = partial(_search, k=k, task_rows=task_rows)
    if recall == 1:
        return search(valid_queries, exact_bands)

    query_sample = stage_table(_sample(valid_queries, tuning_queries, seed))
    ground_truth = (
        search(query_sample, exact_bands)
        .join(query_sample.toDF("query_id", "query"), "query_id")
        .hint("broadcast")
        .join(stored.toDF("vec_id", "neighbour", "length"), "vec_id")
        .toArrow()
    )
    if not len(ground_truth):
        return search(valid_queries, exact_bands)

    def tune_band(band: _NormBand, pairs: pa.Table) -> HashTables:
        vector_sample = _sample(band.rows, tuning_vectors, seed).toArrow()["vector"]
        return tune_hash_tables(
            *(
                to_matrix(column, dimensions)
                for column in (pairs["query"], pairs["neighbour"], vector_sample)
            ),
            n_stored=band.count,
            longest=band.tables.longest,
            tables=tables,
            recall=recall,
            seed=seed,
        )

    tuned_bands = _tune_bands(stored, band_sizes, ground_truth, exact_tables, tune_band)
    results = stage_table(search(valid_queries, tuned_bands))
    complete_ids = results.where(col("rank") == k).select("query_id")
    fallback_queries = valid_queries.join(complete_ids.toDF("id"), "id", "left_anti")
    if fallback_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        search(fallback_queries, exact_bands)
    )


def _count_vectors_per_band(stored: DataFrame) -> dict[float, int]:
    """Return each band's vector count, keyed by its maximum norm in descending order.

    Norms are binned by powers of sqrt(2), so doubles yield at most about four thousand bins.
    """
    norm_bins = stored.groupBy(rint(2 * log2("length"))).agg(
        F.max("length"), F.count("*")
    )
    band_sizes = {}
    running_count = 0
    band_start_count = 0
    for _, max_norm, count in sorted(norm_bins.collect(), reverse=True):
        if (running_count := running_count + count) >= _BAND_GROWTH * band_start_count:
            band_sizes[max_norm], band_start_count = 0, running_count
        band_sizes[min(band_sizes)] += count
    return band_sizes


def _tune_bands(
    stored: DataFrame,
    band_sizes: dict,
    ground_truth: pa.Table,
    untuned: HashTables,
    tune_band: Callable,
) -> list[_NormBand]:
    """Build the bands and tune each one's hash tables on its `ground_truth` neighbours.

    A band with no such neighbours reuses the parameters of the band with the most.
    """
    bands = []
    for max_norm, next_max_norm in pairwise([*band_sizes, 0.0]):
        rows = stored.where(
            (col("length") <= max_norm) & (col("length") > next_max_norm)
        )
        pairs = ground_truth.filter(
            (pc.field("length") <= max_norm) & (pc.field("length") > next_max_norm)
        )
        band = _NormBand(
            rows.drop("length"),
            band_sizes[max_norm],
            replace(untuned, longest=max_norm),
        )
        bands.append(
            (
                band._replace(tables=tune_band(band, pairs)) if pairs else band,
                len(pairs),
            )
        )
    default_tables = max(bands, key=lambda entry: entry[1])[0].tables
    return [
        (
            band
            if n_pairs
            else band._replace(
                tables=replace(default_tables, longest=band.tables.longest)
            )
        )
        for band, n_pairs in bands
    ]


def _sample(vectors: DataFrame, rows: int, seed: int) -> DataFrame:
    return vectors.orderBy(xxhash64(lit(seed), "id"), "id").limit(rows)


def cells_per_table(
    n_stored: int, n_queries: int, tables: int, probes: int, task_rows: int
) -> int:
    """Return the cell count per hash table, or 0 if colocating the tables shuffles fewer rows."""
    n_cells = 2 * n_stored // task_rows + 1
    probe_rows = n_queries * min(probes, n_cells)
    partitioned_cost = tables * (
        n_stored * math.ceil(4 * probe_rows / n_cells / task_rows) + probe_rows
    )
    n_slices = math.ceil(n_stored / task_rows)
    n_blocks = math.ceil(4 * n_queries / task_rows)
    return (
        n_cells if partitioned_cost < n_stored * n_blocks + n_queries * n_slices else 0
    )


def _search(
    asked: DataFrame, bands: list[_NormBand], k: int, task_rows: int
) -> DataFrame:
    n_queries = asked.count()
    scored = union_all(
        _search_band(band, asked, n_queries, k, task_rows) for band in bands
    )
    # A vector appears at most once per table, so this many candidates cover the distinct top k.
    max_candidates = k * max(len(band.tables.mixers) for band in bands)
    merged = sort_array(flatten(collect_list(arrays_zip("loss", "vec_id"))))
    top_k = F.slice(array_distinct(F.slice(merged, 1, max_candidates)), 1, k)
    return (
        scored.groupBy("query_id")
        .agg(top_k.alias("best"))
        .select("query_id", posexplode("best").alias("place", "hit"))
        .select(
            "query_id",
            (col("place") + 1).alias("rank"),
            "hit.vec_id",
            (0.0 - col("hit.loss")).alias("score"),
        )
    )


def _search_band(
    band: _NormBand, asked: DataFrame, n_queries: int, k: int, task_rows: int
) -> DataFrame:
    stored, n_stored, tables = band
    shape = len(tables.mixers), len(tables.perturbations)
    if n_cells := cells_per_table(n_stored, n_queries, *shape, task_rows):
        entries, probes = _assign_cells(stored, asked, tables, n_cells, task_rows)
    else:
        parallelism = min(
            stored.sparkSession.sparkContext.defaultParallelism, n_stored // k + 1
        )
        grid = {
            "cell": lit(0),
            "slices": lit(max(math.ceil(n_stored / task_rows), parallelism)).cast(
                "bigint"
            ),
            "blocks": lit(max(math.ceil(4 * n_queries / task_rows), 1)).cast("bigint"),
        }
        entries = stored.withColumns(grid)
        probes = asked.withColumns(grid)

    def score_group(
        key: tuple[pa.Scalar, ...], stored_rows: pa.Table, query_rows: pa.Table
    ) -> pa.Table:
        return _score_candidates(
            stored_rows,
            query_rows,
            tables.only(key[0].as_py() // n_cells) if n_cells else tables,
            k,
        )

    return (
        _partition_and_replicate(entries, own="slice", every="block")
        .cogroup(_partition_and_replicate(probes, own="block", every="slice"))
        .applyInArrow(
            score_group, "query_id bigint, vec_id array<bigint>, loss array<double>"
        )
    )


def _assign_cells(
    stored: DataFrame,
    asked: DataFrame,
    tables: HashTables,
    n_cells: int,
    task_rows: int,
) -> Iterator[DataFrame]:
    """Yield the vectors, then the queries, with `cell` and its `slices` and `blocks` counts."""
    entries = _route_to_cells(
        stored, lambda rows: tables.buckets(rows)[:, :, None], tables, n_cells
    )
    probes = _route_to_cells(asked, tables.probes, tables, n_cells)
    slice_counts = entries.groupBy("cell").agg(
        ceil(F.count("*") / task_rows).alias("slices")
    )
    block_counts = probes.groupBy("cell").agg(
        ceil(F.count("*") * 4 / task_rows).alias("blocks")
    )
    grid = stage_table(slice_counts.join(block_counts, "cell"))
    for side, count_col in ((entries, "slices"), (probes, "blocks")):
        counts = grid.select("cell", col(count_col).alias("count"))
        yield lookup_join(side, grid, "cell", salt_by="id", key_counts=counts)


def _route_to_cells(
    vectors: DataFrame, bucket_fn: Callable, tables: HashTables, n_cells: int
) -> DataFrame:
    """Replicate each vector to every `cell` that contains at least one of its buckets."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _ROWS_PER_BATCH):
                batch = input_batch.slice(start, _ROWS_PER_BATCH)
                buckets = bucket_fn(to_matrix(batch["vector"], tables.dimensions))
                local_cells = np.sort((buckets >> 32) % n_cells)
                is_first = np.diff(local_cells, prepend=-1) != 0
                cell_ids = np.nonzero(is_first)[1] * n_cells + local_cells[is_first]
                offsets = pa.array(
                    lengths_to_offsets(is_first.sum(axis=(1, 2))), pa.int32()
                )
                yield batch.append_column(
                    "cell", pa.ListArray.from_arrays(offsets, cell_ids)
                )

    schema = f"id bigint, vector {vectors.dtypes[1][1]}, cell array<bigint>"
    return vectors.mapInArrow(route_batches, schema).withColumn("cell", explode("cell"))


def _partition_and_replicate(side: DataFrame, own: str, every: str) -> GroupedData:
    """Hash-partition rows along the grid axis `own` and replicate them along the axis `every`."""
    return (
        side.withColumn(own, pmod(xxhash64("id", "cell"), f"{own}s"))
        .withColumn(every, explode(sequence(lit(0), col(f"{every}s") - 1)))
        .drop("slices", "blocks")
        .groupBy("cell", "slice", "block")
    )


def _score_candidates(
    stored_rows: pa.Table, query_rows: pa.Table, tables: HashTables, k: int
) -> pa.Table:
    """Return each query's top `k` vectors from its probed buckets. `loss` is the negated score."""
    ids = stored_rows["id"].to_numpy()
    vectors, queries = (
        to_matrix(side["vector"], tables.dimensions)
        for side in (stored_rows, query_rows)
    )
    # Keep k + 1 candidates because a query may match itself.
    candidates = _prune_candidates(vectors, queries, tables, k + 1)
    top_ids, top_losses = [], []
    for query_id, query, rows in zip(query_rows["id"].to_numpy(), queries, candidates):
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie.
        losses = 0.0 - np.einsum("ij,j->i", vectors[rows], query)
        top_k = np.lexsort((ids[rows], losses))[:k]
        top_ids.append(ids[rows[top_k]])
        top_losses.append(losses[top_k])
    return pa.table(
        {
            "query_id": query_rows["id"],
            "vec_id": pa.array(top_ids, pa.list_(pa.int64())),
            "loss": pa.array(top_losses, pa.list_(pa.float64())),
        }
    )


def _prune_candidates(
    vectors: np.ndarray, queries: np.ndarray, tables: HashTables, k: int
) -> Iterator[np.ndarray]:
    """Yield, for each query, the row indices of candidates that could be in its top `k`.

    Scores are single precision, so a candidate is dropped only if it falls below the k-th best
    score by more than the rounding error bound.
    """
    tolerance = 2 * (tables.dimensions + 2) * np.finfo(np.float32).eps
    for rows, scores in _scored_candidates(vectors, queries, tables):
        yield (
            rows[scores >= np.partition(scores, -k)[-k] - tolerance]
            if len(rows) > k
            else rows
        )


def _scored_candidates(
    vectors: np.ndarray, queries: np.ndarray, tables: HashTables
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's candidate row indices across all tables, with approximate scores.

    A query is normally scored against only its own candidates. When a batch of queries matches a
    large fraction of the slice, one dense matrix product scores the whole slice instead.
    """
    scaled_vectors = (vectors / tables.longest).astype(np.float32)
    buckets = tables.buckets(vectors)
    keys, sizes = np.unique(buckets, return_counts=True)
    # The index returns -1 for an empty bucket, which selects the appended sentinel size of 0.
    index, starts, sizes = (
        pd.Index(keys),
        lengths_to_offsets(sizes),
        np.append(sizes, 0),
    )
    rows_by_bucket = np.argsort(buckets, axis=None) // buckets.shape[1]
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        batch = queries[start : start + _QUERIES_PER_MATMUL]
        probed_buckets = index.get_indexer(tables.probes(batch).ravel()).reshape(
            len(batch), -1
        )
        hits_per_query = (
            rows_by_bucket[expand_ranges(starts[indices], sizes[indices])]
            for indices in probed_buckets
        )
        unit_queries = unit_rows(batch).astype(np.float32)
        if sizes[probed_buckets].sum() < _DENSE_FRACTION * len(batch) * len(vectors):
            for unit_query, hits in zip(unit_queries, map(np.sort, hits_per_query)):
                rows = hits[np.diff(hits, prepend=-1) > 0]
                yield rows, scaled_vectors.take(rows, axis=0) @ unit_query
            continue
        is_candidate = np.zeros((len(batch), len(vectors)), bool)
        for scores, mask, hits in zip(
            unit_queries @ scaled_vectors.T, is_candidate, hits_per_query
        ):
            mask[hits] = True
            yield (rows := np.flatnonzero(mask)), scores[rows]
