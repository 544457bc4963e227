"""Near-duplicate detection for embeddings, using sorted passes over random projections.

This is the LSH method of Charikar, "Similarity Estimation Techniques from Rounding Algorithms"
(2002). Each pass concatenates the sign bits of a vector's random projections into a key and sorts
by that key. Similar vectors share long prefixes, so each is compared only within a sliding window.
The sorted keys are partitioned into sections by their leading bits, with one task per section.

A **run** is an LSH bucket: the vectors in one pass that share a `run_bits` prefix. The prefix is
long enough that a run usually fits in a window; larger runs are compared exhaustively in tiles.
Every pair that shares a run is therefore found, and is counted in the first pass where it collides
without being materialized. The few pairs found only across run boundaries are emitted explicitly
and deduplicated.

Real embeddings often share a dominant direction, so hyperplanes through the origin split them
poorly. The hyperplanes instead pass through a **centre** between the origin and the mean. The
centre is tuned on a sample, along with the prefix length and the number of passes they require.

Most vectors have no near duplicate, so shuffling them once per pass is wasteful. The passes first
run on **sketches**, a few hundred additional sign bits per vector. A vector becomes a candidate
for exact verification only if its sketch matches another in its window or run, or if its run is
larger than a tile. If the sample shows that this prefilter would prune almost nothing, it is
skipped and all vectors are verified.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from ledgerloom.llm.support.arrays import flatten_list_array
from ledgerloom.llm.support.links import (
    LINK_STATS_SCHEMA,
    NO_CORE,
    compute_core_link_stats,
    filter_non_core_pairs,
    compute_region_loads,
    summarize_links,
    compute_pair_link_stats,
    tiles,
    with_representatives,
)
from ledgerloom.llm.support.tables import keeps_only_its_result, stage_table
from ledgerloom.llm.support.vectors import to_matrix, unit_rows, select_unique_vectors
from ledgerloom.operators.columns import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import top_k_per_group

KEY_BITS = 48
# Each section contains 2 ** SECTION_BITS runs.
SECTION_BITS = 5
# Number of largest runs whose centres define a core. Pairs within a core need no comparison.
NUM_CORE_CENTRES = 256
SKETCH_BITS = 256
# Upper bound on the probability that the sketch prefilter misses a linked pair.
SKETCH_MISS_PROBABILITY = 1e-9

# Number of distinct vectors, sampled by hash, used to tune the passes.
TUNING_SAMPLE_SIZE = 1024

_CENTRE_FRACTIONS = (0.0, 0.5, 0.75, 0.9, 1.0)
_PASS_COUNTS = np.unique(np.geomspace(1, 2**16, 1000).round()).astype(int)
_CENTRE_SAMPLE_SIZE = 31
_KEY_ORDER = [("key", "ascending"), ("id", "ascending")]


@keeps_only_its_result
def near_duplicate_vectors(
    df: DataFrame,
    /,
    *,
    threshold: float = 0.95,
    window: int = 128,
    recall: float = 0.999,
    tile_rows: int = 1024,
    passes_at_once: int = 8,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)`, marking each component's minimum id as kept.

    Pairs are linked only if their double-precision cosine similarity is at least `threshold`. The
    number of passes is tuned on `TUNING_SAMPLE_SIZE` vectors to reach `recall` for pairs at the
    threshold. Recall is higher for more similar pairs, and identical vectors are always found.
    Every vector goes through all passes. `window` and `tile_rows` bound the work per task without
    dropping pairs, regardless of cluster size. Disk usage is `passes_at_once` copies of the
    sketches, followed by as many copies of the candidate vectors.

    Null, zero and non-finite vectors are never linked. Rows with a null id are dropped, and
    duplicate ids resolve to the smallest vector. Shorter vectors are zero-padded. Other columns
    are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window be positive"
        )
    vectors_df = stage_table(select_unique_vectors(df, id_col, vector_col))
    digest = array(xxhash64("vector"), xxhash64(lit(1), "vector"))
    all_ids_df = with_representatives(
        vectors_df.select(
            "id",
            array_size("vector").alias("dimensions"),
            when(col("vector").isNotNull(), digest).alias("digest"),
        )
    )
    distinct_df = all_ids_df.dropna().filter(col("id") == col("representative"))
    n_vectors, dimensions = distinct_df.agg(count("*"), F.max("dimensions")).first()
    sample_ids_df = (
        distinct_df.select("id")
        .orderBy(xxhash64(lit(seed), "id"))
        .limit(TUNING_SAMPLE_SIZE)
    )
    sample = (
        vectors_df.join(broadcast(sample_ids_df), "id")
        .toArrow()
        .sort_by("id")["vector"]
    )
    unit_vectors = unit_rows(to_matrix(sample, dimensions or 1))
    passes = Passes.draw(
        n_vectors, unit_vectors, threshold, window, tile_rows, recall, seed
    )

    hashed_df = stage_table(
        _hash_vectors(vectors_df.dropna(), passes).join(
            distinct_df.select("id", "copies"), "id"
        )
    )
    candidates_df = hashed_df.drop("sketch")
    if passes.false_alarms(unit_vectors) < 1:
        candidates_df = candidates_df.join(
            _find_candidate_ids(hashed_df, passes, passes_at_once), "id"
        )
    keyed_df = stage_table(
        _with_cores(stage_table(vectors_df.join(candidates_df, "id")), passes)
    )
    verified_df = _verify_candidates(keyed_df, passes, passes_at_once)
    link_stats_dfs = [
        verified_df.filter(~col("is_listed")).drop("is_listed"),
        verified_df.filter("is_listed").drop("is_listed").distinct(),
        compute_core_link_stats(keyed_df),
    ]
    return summarize_links(all_ids_df, stage_table(union_all(link_stats_dfs))).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


@dataclass(frozen=True)
class Passes:
    """Random hyperplanes for all passes, and the per-task hashing and comparison logic."""

    planes: np.ndarray
    centre: np.ndarray
    sketch_planes: np.ndarray
    run_bits: int
    most_flips: int
    threshold: float
    window: int
    tile_rows: int

    @classmethod
    def draw(
        cls,
        n_vectors: int,
        sample: np.ndarray,
        threshold: float,
        window: int,
        tile_rows: int,
        recall: float,
        seed: int,
    ) -> "Passes":
        """Build the lowest-cost passes for `n_vectors`, tuned on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        neighbours = _sample_at_cosine(sample, threshold, rng)
        plans = _enumerate_plans(
            n_vectors, sample, neighbours, threshold, window, recall
        )
        _, centre, run_bits, n_passes = min(plans, key=lambda plan: plan[0])
        planes = rng.standard_normal((dimensions, n_passes, KEY_BITS))
        sketch_planes = rng.standard_normal((dimensions, SKETCH_BITS))
        max_distance = _max_hamming_distance(math.acos(threshold) / math.pi)
        return cls(
            planes,
            centre,
            sketch_planes,
            run_bits,
            max_distance,
            threshold,
            window,
            tile_rows,
        )

    @property
    def numbers(self) -> range:
        """The indices of all passes."""
        return range(self.planes.shape[1])

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a vector column to a matrix of L2-normalized rows."""
        return unit_rows(to_matrix(vectors, len(self.planes)))

    def keys(self, unit_vectors: np.ndarray, bits: int = KEY_BITS) -> np.ndarray:
        """Return the leading `bits` of each key, with one row per vector and column per pass."""
        bit_weights = 1 << np.arange(bits)[::-1]
        planes_by_pass = self.planes.swapaxes(0, 1)
        centred = unit_vectors - self.centre
        return np.column_stack(
            [
                (centred @ planes[:, :bits] > 0) @ bit_weights
                for planes in planes_by_pass
            ]
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch, packed into a row of 64-bit words."""
        return np.packbits(unit_vectors @ self.sketch_planes > 0, axis=1).view(np.int64)

    def false_alarms(self, sample: np.ndarray) -> float:
        """Estimate the false-positive sketch matches per vector across all of its windows."""
        signs = np.where(sample @ self.sketch_planes > 0, 1.0, -1.0)
        distances = (SKETCH_BITS - signs @ signs.T)[
            sample @ sample.T < self.threshold
        ] / 2
        false_positive_rate = (distances <= self.most_flips).sum() / max(
            len(sample), 1
        ) ** 2
        return false_positive_rate * 2 * self.window * len(self.numbers)

    def screen_windows(self, section: pa.Table) -> pa.Table:
        """Return the ids in a section whose sketch matches another in the same window or run."""
        section = section.sort_by(_KEY_ORDER)
        sketches = (
            flatten_list_array(section["sketch"])[0]
            .view(np.uint64)
            .reshape(len(section), -1)
        )
        is_candidate = self._resembling(sketches, self.window)
        runs = section["key"].to_numpy() >> (KEY_BITS - self.run_bits)
        for _, start, size in zip(
            *np.unique(runs, return_index=True, return_counts=True)
        ):
            if size > self.window:
                run = slice(start, start + size)
                is_candidate[run] |= self._resembling(sketches[run], size)
        return section.select(["id"]).filter(is_candidate)

    def compare_windows(self, section: pa.Table) -> pa.Table:
        """Compute link stats for a section's pairs at most `window` rows apart in key order."""
        section = section.sort_by(_KEY_ORDER)
        unit_vectors = self.units(section["vector"])
        pairs = []
        for start in range(0, len(unit_vectors), self.window):
            cosines = (
                unit_vectors[start : start + self.window]
                @ unit_vectors[start : start + 2 * self.window].T
            )
            is_linked = np.tril(np.triu(cosines >= self.threshold, 1), self.window)
            pairs.append(start + np.argwhere(is_linked))
        return self._report(section, unit_vectors, np.vstack(pairs))

    def compare_tile(self, tile: pa.Table) -> pa.Table:
        """Compute link stats for all pairs assigned to one tile of an oversized run."""
        unit_vectors = self.units(tile["vector"])
        sides = tile["side"].to_numpy()
        is_linked = (unit_vectors @ unit_vectors.T >= self.threshold) & (
            sides[:, None] & sides == 0
        )
        return self._report(tile, unit_vectors, np.argwhere(np.triu(is_linked, 1)))

    def _resembling(self, sketches: np.ndarray, max_offset: int) -> np.ndarray:
        """Flag sketches within Hamming distance `most_flips` of one up to `max_offset` rows away."""
        words = sketches.T.copy()
        has_match = np.zeros(len(sketches), bool)
        for offset in range(1, min(max_offset + 1, len(sketches))):
            distances = np.bitwise_count(words[:, offset:] ^ words[:, :-offset]).sum(
                axis=0, dtype=np.uint16
            )
            is_close = distances <= self.most_flips
            has_match[offset:] |= is_close
            has_match[:-offset] |= is_close
        return has_match

    def _report(
        self, table: pa.Table, unit_vectors: np.ndarray, pairs: np.ndarray
    ) -> pa.Table:
        """Count pairs that first share a run in this pass, and emit those that never share one."""
        ids = table["id"].to_numpy()
        copies = table["copies"].to_numpy()
        left, right = filter_non_core_pairs(pairs, table)
        paired_indices = np.flatnonzero(np.bincount(np.append(left, right)))
        runs_by_pass = np.zeros((len(self.numbers), len(ids)), np.int64)
        runs_by_pass[:, paired_indices] = self.keys(
            unit_vectors[paired_indices], self.run_bits
        ).T
        for pass_index, runs in enumerate(runs_by_pass):
            same_run = runs[left] == runs[right]
            if pass_index == table["pass"][0].as_py():
                link_stats = compute_pair_link_stats(
                    ids, copies, left[same_run], right[same_run]
                )
            left, right = left[~same_run], right[~same_run]
        left, right = np.append(left, right), np.append(right, left)
        cross_run_pairs = pa.table(
            {"id": ids[left], "other": ids[right], "links": copies[right]}
        )
        is_listed = np.repeat([False, True], [len(link_stats), len(cross_run_pairs)])
        return pa.concat_tables([link_stats, cross_run_pairs]).append_column(
            "is_listed", pa.array(is_listed)
        )


def _enumerate_plans(
    n_vectors: int,
    sample: np.ndarray,
    neighbours: np.ndarray,
    threshold: float,
    window: int,
    recall: float,
) -> Iterator[tuple]:
    """Yield `(comparisons per vector, centre, run_bits, n_passes)` plans for the target recall.

    A random hyperplane through the centre separates two vectors with probability angle / pi, with
    the angle measured at the centre. The minimum prefix length is the one at which a run of random
    vectors would fill half a window.
    """
    min_bits = min((2 * n_vectors // window).bit_length(), KEY_BITS) or 1
    sample_size = len(sample) or 1
    is_unlinked = np.triu(sample @ sample.T < threshold)
    for fraction in _CENTRE_FRACTIONS:
        centre = fraction * sample.sum(axis=0) / sample_size
        centred = _normalize_vectors(sample - centre)
        centred_neighbours = _normalize_vectors(neighbours - centre)
        pair_counts, bin_edges = np.histogram(
            _collision_probability((centred @ centred.T)[is_unlinked]), 1000, (0, 1)
        )
        collision_probs = _collision_probability(
            (centred * centred_neighbours).sum(axis=1)
        )
        for bits in range(min_bits, KEY_BITS + 1):
            miss_probs = 1 - collision_probs**bits
            index = bisect_left(
                _PASS_COUNTS,
                recall,
                key=lambda n: 1 - (miss_probs**n).sum() / sample_size,
            )
            n_passes = _PASS_COUNTS[min(index, len(_PASS_COUNTS) - 1)]
            false_positives = (
                n_vectors * 2 * (pair_counts @ bin_edges[:-1] ** bits) / sample_size**2
            )
            cost = (
                n_passes * max(window, 2 * false_positives)
                if index < len(_PASS_COUNTS)
                else math.inf
            )
            yield cost, centre, bits, n_passes


def _sample_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random unit vector at the given cosine similarity to each input vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = _normalize_vectors(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _collision_probability(cosines: np.ndarray) -> np.ndarray:
    return 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi


def _max_hamming_distance(flip_prob: float) -> int:
    """Return the Hamming distance cutoff for sketches whose bits differ with `flip_prob`."""
    distances = range(SKETCH_BITS, -1, -1)
    match_prob = 1 - flip_prob
    pmf = [
        math.comb(SKETCH_BITS, n) * flip_prob**n * match_prob ** (SKETCH_BITS - n)
        for n in distances
    ]
    return distances[np.searchsorted(np.cumsum(pmf), SKETCH_MISS_PROBABILITY)]


def _hash_vectors(df: DataFrame, passes: Passes) -> DataFrame:
    """Return `(id, keys, sketch)`, with one key per pass."""

    @arrow_udf("array<bigint>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        return pa.array(list(passes.keys(passes.units(vectors))), pa.list_(pa.int64()))

    @arrow_udf("array<bigint>")
    def compute_sketch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(passes.sketches(passes.units(vectors))), pa.list_(pa.int64())
        )

    return df.select(
        "id",
        compute_keys("vector").alias("keys"),
        compute_sketch("vector").alias("sketch"),
    )


def _find_candidate_ids(
    hashed_df: DataFrame, passes: Passes, passes_at_once: int
) -> DataFrame:
    """Return the distinct ids of vectors that need exact verification."""
    run_sizes_df = (
        _explode_passes(hashed_df, passes, passes.numbers).groupBy("region").count()
    )
    large_runs_df = stage_table(run_sizes_df.filter(col("count") > passes.tile_rows))
    candidate_dfs = []
    for sections, unscreened_df in _iter_pass_batches(
        hashed_df.drop("copies"), large_runs_df, passes, passes_at_once
    ):
        matched_df = sections.applyInArrow(
            lambda section: passes.screen_windows(section), "id bigint"
        )
        candidate_dfs.append(stage_table(matched_df.union(unscreened_df.select("id"))))
    return union_all(candidate_dfs).distinct()


def _verify_candidates(
    keyed_df: DataFrame, passes: Passes, passes_at_once: int
) -> DataFrame:
    """Compute link stats for all passes, using windows in sections and tiles in oversized runs."""
    weighted_df = keyed_df.withColumn("load", lit(1))
    loads_df = compute_region_loads(
        _explode_passes(weighted_df, passes, passes.numbers)
    )
    large_runs_df = stage_table(loads_df.filter(col("count") > passes.window))
    schema = f"{LINK_STATS_SCHEMA}, is_listed boolean"
    link_stats_dfs = []
    for sections, members_df in _iter_pass_batches(
        weighted_df, large_runs_df, passes, passes_at_once
    ):
        window_stats_df = sections.applyInArrow(
            lambda section: passes.compare_windows(section), schema
        )
        tile_stats_df = (
            tiles(members_df, passes.tile_rows)
            .groupBy("region", "tile")
            .applyInArrow(lambda tile: passes.compare_tile(tile), schema)
        )
        link_stats_dfs.append(stage_table(window_stats_df.union(tile_stats_df)))
    return union_all(link_stats_dfs)


def _explode_passes(
    keyed_df: DataFrame, passes: Passes, pass_indices: range
) -> DataFrame:
    """Explode to one row per `pass` in `pass_indices`, with its `key` and its run as `region`."""
    keys = F.slice("keys", pass_indices.start + 1, len(pass_indices))
    run = shiftright("key", KEY_BITS - passes.run_bits)
    return (
        keyed_df.select("*", posexplode(keys).alias("pass", "key"))
        .drop("keys")
        .withColumn("pass", col("pass").cast("bigint") + pass_indices.start)
        .withColumn("region", shiftleft("pass", KEY_BITS) + run)
    )


def _iter_pass_batches(
    keyed_df: DataFrame, large_runs_df: DataFrame, passes: Passes, passes_at_once: int
) -> Iterator[tuple[GroupedData, DataFrame]]:
    """Yield `(regular rows grouped by section, rows of oversized runs)` per batch of passes."""
    section = shiftright("region", SECTION_BITS).alias("section")
    is_oversized = col("count").isNotNull()
    for start in passes.numbers[::passes_at_once]:
        exploded_df = _explode_passes(
            keyed_df, passes, passes.numbers[start : start + passes_at_once]
        )
        joined_df = lookup_join(
            exploded_df,
            large_runs_df,
            "region",
            salt_by="id",
            how="left",
            key_counts=large_runs_df,
        )
        regular_df = joined_df.filter(~is_oversized).select(
            section, *exploded_df.drop("region", "load").columns
        )
        yield regular_df.groupBy("section"), joined_df.filter(is_oversized)


def _with_cores(keyed_df: DataFrame, passes: Passes) -> DataFrame:
    """Add `core`, the 1-based index of the first centre within half the threshold angle."""
    first_pass_df = keyed_df.select(
        shiftright(col("keys")[0], KEY_BITS - passes.run_bits).alias("run"),
        "id",
        "vector",
    )
    run_sizes_df = (
        first_pass_df.groupBy("run").count().filter(col("count") > passes.window)
    )
    largest_runs_df = broadcast(
        run_sizes_df.orderBy(desc("count"), "run").limit(NUM_CORE_CENTRES)
    )
    members_df = first_pass_df.join(largest_runs_df, "run")
    hash_order = [xxhash64("id"), "id"]
    # Downsample each run by hash before the shuffle so that a huge run cannot overload a task.
    members_df = members_df.filter(
        pmod(xxhash64("id"), "count") < 2 * _CENTRE_SAMPLE_SIZE
    )
    sampled_df = top_k_per_group(
        members_df, ["run"], hash_order, _CENTRE_SAMPLE_SIZE, "place"
    )
    samples = sampled_df.orderBy(desc("count"), "run", "place").toArrow()
    if not len(samples):
        return keyed_df.withColumn("core", lit(NO_CORE).cast("bigint"))
    starts = np.flatnonzero(samples["place"].to_numpy() == 1)[1:]
    medians = [
        np.median(run, axis=0)
        for run in np.split(passes.units(samples["vector"]), starts)
    ]
    centres = np.array([median / (np.linalg.norm(median) or 1) for median in medians])
    min_cosine = math.cos(math.acos(passes.threshold) / 2) + 1e-9

    @arrow_udf("bigint")
    def assign_core(vectors: pa.Array) -> pa.Array:
        in_core = passes.units(vectors) @ centres.T >= min_cosine
        return pa.array(
            np.where(in_core.any(axis=1), in_core.argmax(axis=1) + 1, NO_CORE)
        )

    return keyed_df.withColumn("core", assign_core("vector"))
