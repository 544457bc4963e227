"""Voronoi partitioning, boundary windows and exact comparison of shingle sets within one task.

Jaccard distance is a metric. Let x and y be within distance e of each other, with x nearest to
pivot p and y nearest to q. Then d(y, p) <= d(x, p) + e <= d(x, q) + e <= d(y, q) + 2e.
It is therefore enough to replicate y into the regions of earlier pivots that are at most 2e
farther away than its own. Pairs of replicas are handled in another region, so each split level
flags replicas with one bit of their `mask`, and members that share a bit are not compared. This
prevents duplicate pairs.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from ledgerloom.llm.support.arrays import lengths_to_offsets

NUM_PIVOTS = 8
# Split only if at most this fraction of the pairs remains; otherwise compare the region directly.
MAX_SPLIT_COST_RATIO = 0.75
MIN_SPLIT_SIZE = 16
MASK_BITS = 63
# Tolerance that widens windows and narrows cores by more than any rounding error in a distance.
EPSILON = 1e-9

# Shingles found in more sets than the threshold are counted by blockwise matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 16
_COLUMN_BLOCK_SIZE = 4096

ShingleSets = Sequence[np.ndarray]


def compute_pivot_distances(sets: ShingleSets, pivots: ShingleSets) -> np.ndarray:
    """Return the Jaccard distance from each non-empty sorted set (rows) to each pivot (columns)."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    columns = []
    for pivot in pivots:
        in_pivot = pivot[np.searchsorted(pivot, shingles) % len(pivot)] == shingles
        intersection = np.add.reduceat(
            in_pivot, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        columns.append(1 - intersection / (sizes + len(pivot) - intersection))
    return np.column_stack(columns)


def choose_pivots(candidates: ShingleSets, max_distance: float) -> list[np.ndarray]:
    """Choose well-separated pivots, merging nearby candidates by majority vote on their shingles.

    For near-duplicates this recovers the original text, which is the best cluster center.
    """
    distances = compute_pivot_distances(candidates, candidates)
    unassigned = np.ones(len(candidates), bool)
    pivots = []
    while unassigned.any():
        seed = unassigned.argmax()
        neighbors = np.flatnonzero(unassigned & (distances[seed] <= 2 * max_distance))
        unassigned[neighbors] = False
        shingles, votes = np.unique_counts(
            np.concatenate([candidates[i] for i in neighbors])
        )
        majority = np.sort(shingles[2 * votes > len(neighbors)])
        pivots.append(majority if len(majority) else candidates[seed])
    return pivots


def assign(
    sets: ShingleSets, pivots: ShingleSets, max_distance: float
) -> tuple[np.ndarray, ...]:
    """Assign each set to its nearest pivot's region and replicate it into each window it falls in.

    Returns `(row, pivot, is_replica, is_core)` arrays. `max_distance` is the maximum distance
    between linked sets. A region's core lies within half that distance of its pivot.
    """
    distances = compute_pivot_distances(sets, pivots)
    nearest_pivots = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    in_window = distances <= min_distances[:, None] + 2 * max_distance + EPSILON
    rows, regions = np.nonzero(
        in_window & (np.arange(len(pivots)) <= nearest_pivots[:, None])
    )
    is_replica = regions != nearest_pivots[rows]
    return (
        rows,
        regions,
        is_replica,
        ~is_replica & (min_distances[rows] <= max_distance / 2 - EPSILON),
    )


def find_similar_pairs(
    sets: ShingleSets, masks: np.ndarray, threshold: Fraction, next_bit: int
) -> Iterator[np.ndarray]:
    """Yield a region's similar row pairs once each. Splits use mask bits from `next_bit` onward."""
    max_distance = float(1 - threshold)
    if len(sets) >= MIN_SPLIT_SIZE and next_bit < MASK_BITS:
        pivots = choose_pivots(sets[:: -(-len(sets) // NUM_PIVOTS)], max_distance)
        rows, regions, is_replica, _ = assign(sets, pivots, max_distance)
        if (np.bincount(regions) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(sets) ** 2:
            for region in np.unique(regions):
                members, replica_flags = (
                    rows[regions == region],
                    is_replica[regions == region],
                )
                subregion = [sets[row] for row in members], masks[
                    members
                ] | replica_flags * (1 << next_bit)
                yield from (
                    members[pairs]
                    for pairs in find_similar_pairs(*subregion, threshold, next_bit + 1)
                )
            return
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    intersection = _count_intersections(sets)
    union = sizes[:, None] + sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    yield np.argwhere(np.triu(is_similar & (masks[:, None] & masks == 0), 1))


def _count_intersections(sets: ShingleSets) -> np.ndarray:
    """Return a matrix of intersection sizes between sets i and j, valid for i < j."""
    n_sets, shingles = len(sets), np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    rows = np.repeat(np.arange(n_sets), list(map(len, sets)))[order]
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    columns = np.cumsum(is_run_start)
    is_rare = np.bincount(columns)[columns] <= _RARE_SHINGLE_THRESHOLD

    intersections = np.zeros((n_sets, n_sets), np.int64)
    has_next = np.append(~is_run_start[1:], False)
    left = right = np.flatnonzero(is_rare)
    while len(left := left[has_next[right]]):
        right = right[has_next[right]] + 1
        np.add.at(intersections.ravel(), rows[left] * n_sets + rows[right], 1)

    rows = rows[~is_rare]
    columns = np.cumsum(is_run_start[~is_rare]) - 1
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BLOCK_SIZE):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMN_BLOCK_SIZE]))
        incidence = np.zeros((n_sets, columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
