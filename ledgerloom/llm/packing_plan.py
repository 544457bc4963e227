"""Plan sequence packing from a histogram of chunk lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends on the window size, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of chunks ranked `[first, end)` to consecutive sequences, `per_sequence` each."""

    first: int
    end: int
    first_sequence: int
    per_sequence: int


def plan_packing(histogram: np.ndarray, depth: int, bins: int) -> list[Placement]:
    """Assign all chunks, ranked from 0 by descending length, to sequences.

    `histogram[n]` is the number of chunks of length n, and its last index is the window size.
    Lengths are rounded up into at most `bins` sizes. Each combination of up to `depth` sizes that
    fills the window gets a repeat count from non-negative least squares. Chunks remaining after
    the counts are rounded are packed greedily by exact length.
    """
    window = len(histogram) - 1
    bins = min(bins, window)
    length_to_bin = -(-np.arange(window + 1) * bins // window)
    unassigned = np.zeros(bins + 1, np.int64)
    np.add.at(unassigned, length_to_bin, histogram)
    bin_ends = _compute_rank_ends(unassigned)

    combinations = np.array(list(enumerate_packing_combinations(bins, depth, bins)))
    repeats = solve_repeat_counts(combinations, unassigned)
    placements, n_sequences = [], 0
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        size_counts = Counter(size for size in combinations[index] if size)
        count = min(
            round(repeats[index]),
            *(unassigned[size] // n for size, n in size_counts.items()),
        )
        for size, n in size_counts.items() if count else ():
            first_rank = bin_ends[size] - unassigned[size]
            placements.append(
                Placement(first_rank, first_rank + count * n, n_sequences, n)
            )
            unassigned[size] -= count * n
        n_sequences += count

    rank_ends = _compute_rank_ends(histogram)
    residual = np.clip(rank_ends - (bin_ends - unassigned)[length_to_bin], 0, histogram)
    return [*placements, *_pack_best_fit_decreasing(residual, rank_ends, n_sequences)]


def enumerate_packing_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of `depth` sizes summing to `capacity`; 0 is an unused slot."""
    if depth == 0:
        yield ()
        return
    for size in range(min(capacity, max_size), -(-capacity // depth) - 1, -1):
        yield from (
            (size, *rest)
            for rest in enumerate_packing_combinations(capacity - size, depth - 1, size)
        )


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the combinations' repeat counts to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method, which selects at most one combination per size, so
    rounding the counts introduces little error.
    """
    target = histogram[1:].astype(float)
    tolerance = 1e-7 * max(target.max(), 1)
    selected = np.zeros(0, int)
    counts = np.zeros(0)
    basis = np.zeros((0, len(target)))
    for _ in range(10 * len(target)):
        gains = np.append(0, target - counts @ basis)[combinations].sum(axis=1)
        if gains[best := gains.argmax()] <= tolerance:
            break
        selected = np.append(selected, best)
        counts = np.append(counts, 0)
        basis = np.vstack(
            [basis, np.bincount(combinations[best], minlength=len(histogram))[1:]]
        )
        while (
            unconstrained := np.linalg.solve(basis @ basis.T, basis @ target)
        ).min() < 0:
            # Move towards the unconstrained solution until the first count reaches zero.
            negative_indices = np.flatnonzero(unconstrained < 0)
            steps = counts[negative_indices] / (
                counts[negative_indices] - unconstrained[negative_indices]
            )
            counts = counts + steps.min() * (unconstrained - counts)
            keep_mask = np.arange(len(counts)) != negative_indices[steps.argmin()]
            selected = selected[keep_mask]
            counts = counts[keep_mask]
            basis = basis[keep_mask]
        counts = unconstrained
    return np.bincount(selected, counts, len(combinations))


def _pack_best_fit_decreasing(
    histogram: np.ndarray, rank_ends: np.ndarray, first_sequence: int
) -> Iterator[Placement]:
    """Pack chunks by best-fit decreasing, batching runs of sequences with equal free capacity."""
    window = len(histogram) - 1
    runs_by_capacity: list[list[range]] = [[] for _ in histogram]
    runs_by_capacity[window].append(
        range(first_sequence, first_sequence + histogram.sum())
    )
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if runs_by_capacity[capacity]
            )
            run = runs_by_capacity[capacity].pop()
            per_sequence = min(capacity // length, remaining)
            filled = run[: remaining // per_sequence]
            untouched = run[remaining // per_sequence :]
            runs_by_capacity[capacity - per_sequence * length].append(filled)
            if untouched:
                runs_by_capacity[capacity].append(untouched)
            first_rank = rank_ends[length] - remaining
            remaining = remaining - per_sequence * len(filled)
            yield Placement(
                first_rank, rank_ends[length] - remaining, filled.start, per_sequence
            )


def _compute_rank_ends(histogram: np.ndarray) -> np.ndarray:
    """Return, for each size, the number of chunks of that size or larger."""
    return np.cumsum(histogram[::-1])[::-1]
