"""P-stable LSH tables for maximum inner product search, with multi-probe queries.

The hash functions follow Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004), and the probe sequence follows Lv et al., "Multi-Probe LSH" (2007).
As in Neyshabur and Srebro (2015), an extra coordinate maps all vectors onto a sphere, where
maximizing the inner product is equivalent to minimizing the Euclidean distance.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

from ledgerloom.llm.support.vectors import unit_rows

MAX_PROBES = 256
MAX_HASHES = 32
# Bucket width, as a multiple of the distance between a query and a target neighbour.
BUCKET_WIDTH = 3.0
# A bucket lookup costs about as much as scoring this many candidates.
PROBE_COST = 3

_ORIGIN = 2**31 - 1


@dataclass(frozen=True)
class HashTables:
    """A set of LSH tables whose bucket keys each combine several hash values.

    With zero hash functions there is a single bucket, so search is exact.
    """

    dimensions: int
    longest: float
    planes: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def draw(
        cls,
        dimensions: int,
        longest: float,
        *,
        tables: int = 1,
        hashes: int = 0,
        width: float = 1.0,
        probes: int = MAX_PROBES,
        seed: int = 0,
    ) -> "HashTables":
        """Generate random hash tables for vectors whose norm is at most `longest`."""
        rng = np.random.default_rng(seed)
        return cls(
            dimensions,
            longest,
            rng.standard_normal((dimensions + 1, tables, hashes)) / width,
            rng.random((tables, hashes)),
            rng.integers(-(2**63), 2**63, (tables, hashes)),
            perturbation_order(hashes, probes),
        )

    def only(self, table_index: int) -> "HashTables":
        """Return a copy containing only the given table."""
        indices = [table_index]
        return replace(
            self,
            planes=self.planes[:, indices],
            shifts=self.shifts[indices],
            mixers=self.mixers[indices],
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each stored vector in each table."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._keys(self._project(scaled, extra_coord))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most promising first."""
        projections = self._project(unit_rows(queries), np.zeros(len(queries)))
        offsets = projections - np.floor(projections)
        boundary_order = np.argsort(np.dstack([offsets, 1 - offsets]), axis=2)
        key_deltas = np.take_along_axis(
            np.hstack([-self.mixers, self.mixers])[None], boundary_order, 2
        )
        return self._keys(projections)[:, :, None] + key_deltas @ self.perturbations.T

    def _project(self, vectors: np.ndarray, extra_coord: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(np.column_stack([vectors, extra_coord]), self.planes, 1)
            + self.shifts
        )

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        # Without the offset, the bucket at the origin would have the same key in every table.
        return ((np.floor(projections).astype(np.int64) + _ORIGIN) * self.mixers).sum(
            axis=2
        )


def perturbation_order(hashes: int, probes: int) -> np.ndarray:
    """Return the most likely perturbation sets, one per row, starting with the empty set.

    Each set marks the bucket boundaries to cross. Boundaries are indexed by increasing distance
    from the query, so j and 2 * hashes - 1 - j belong to the same hash function. Sets with a
    smaller expected sum of squared distances are more likely.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1]]
    ).tolist()
    perturbations = [()]
    heap = [(cost, (0,)) for cost in costs[:1]]
    while heap and len(perturbations) < probes:
        cost, boundaries = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            cost += costs[next_boundary]
            heapq.heappush(heap, (cost, (*boundaries, next_boundary)))
            heapq.heappush(
                heap,
                (cost - costs[next_boundary - 1], (*boundaries[:-1], next_boundary)),
            )
    return np.array(
        [[i in boundaries for i in range(len(costs))] for boundaries in perturbations],
        np.int64,
    )


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    stored_sample: np.ndarray,
    *,
    n_stored: int,
    longest: float,
    tables: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Return the lowest-cost tables that reach the target `recall` on known neighbours.

    Row i of `neighbours` is a true neighbour of row i of `queries`, and `stored_sample` is a sample
    of the `n_stored` vectors. More hash functions give smaller buckets but require more probes.
    """
    dimensions = queries.shape[1]
    similarities = (unit_rows(queries) * neighbours / longest).sum(axis=1)
    width = BUCKET_WIDTH * np.sqrt(
        max(2 - 2 * np.quantile(similarities, 1 - recall), 1e-6)
    )
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    best = HashTables.draw(dimensions, longest)
    min_cost = np.inf
    for hashes in range(2, MAX_HASHES + 1):
        hash_tables = HashTables.draw(
            dimensions, longest, tables=tables, hashes=hashes, width=width, seed=seed
        )
        probes = hash_tables.probes(unique_queries)
        is_hit = (
            probes[query_indices] == hash_tables.buckets(neighbours)[:, :, None]
        ).any(axis=1)
        recalls = np.maximum.accumulate(is_hit, axis=1).mean(axis=0)
        if recalls[-1] < recall:
            break
        n_probes, buckets = np.searchsorted(recalls, recall) + 1, np.sort(
            hash_tables.buckets(stored_sample).T
        )
        n_candidates = sum(
            np.searchsorted(keys, probe_keys, "right").sum()
            - np.searchsorted(keys, probe_keys).sum()
            for keys, probe_keys in zip(buckets, probes[:, :, :n_probes].swapaxes(0, 1))
        )
        cost = PROBE_COST * tables * n_probes + n_stored * n_candidates / len(
            unique_queries
        ) / len(stored_sample)
        if cost < min_cost:
            best = replace(
                hash_tables, perturbations=hash_tables.perturbations[:n_probes]
            )
            min_cost = cost
    return best
