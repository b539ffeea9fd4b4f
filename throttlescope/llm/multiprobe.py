"""Multi-probe locality-sensitive hashing (LSH) with p-stable projections.

Each table quantizes several Gaussian projections into equal-width slots (Datar et al., 2004). A
near neighbour outside the query's bucket most likely lies across the slot boundaries closest to
the query, so those perturbed buckets are probed first (Lv et al., 2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np

from throttlescope.llm.tasks import concat_ranges

# Measured in standard deviations of the projection of a unit vector.
_SLOT_WIDTH = 3.0
_MAX_PROJECTIONS = 20
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class HashTables:
    """Hash functions for all LSH tables, and the perturbations used to probe each table.

    A bucket key is a random linear combination of its slot indices, so moving to an adjacent slot
    adds or subtracts one multiplier.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def random(
        cls, dimension: int, tables: int, projections: int, probes: int
    ) -> "HashTables":
        rng = np.random.default_rng(0)
        return cls(
            rng.standard_normal((dimension, tables * projections)) / _SLOT_WIDTH,
            rng.random((tables, projections)),
            # Keep the multipliers small enough that their sums are exact in floating point.
            rng.integers(1, 2**40, (tables, projections)).astype(float),
            perturbation_sets(projections, probes),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return (np.floor(self._positions(vectors)) * self.multipliers).sum(axis=2)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most promising first."""
        slot_offsets = self._positions(queries) % 1
        boundary_order = np.argsort(np.minimum(slot_offsets, 1 - slot_offsets), axis=2)
        near_deltas = np.where(slot_offsets < 0.5, -self.multipliers, self.multipliers)
        sorted_deltas = np.take_along_axis(near_deltas, boundary_order, axis=2)
        key_deltas = np.concatenate([sorted_deltas, -sorted_deltas[:, :, ::-1]], axis=2)
        return self.keys(queries)[:, :, None] + key_deltas @ self.perturbations.T

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index the vectors and yield, per query, a boolean mask of those in any probed bucket."""
        keys = self.keys(vectors).ravel()
        vector_indices = np.argsort(keys) // len(self.shifts)
        buckets, sizes = np.unique(keys, return_counts=True)
        starts = np.cumsum(sizes) - sizes
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for probe_keys in self.probes(
                queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            ):
                probe_keys = np.sort(probe_keys, axis=None)
                bucket_indices = np.minimum(
                    np.searchsorted(buckets, probe_keys), len(buckets) - 1
                )
                bucket_indices = bucket_indices[buckets[bucket_indices] == probe_keys]
                mask = np.zeros(len(vectors), bool)
                mask[
                    vector_indices[
                        concat_ranges(starts[bucket_indices], sizes[bucket_indices])
                    ]
                ] = True
                yield mask

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions).reshape(
            len(vectors), *self.shifts.shape
        ) + self.shifts


def calibrate_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    tables: int,
    max_probes: int,
    recall: float,
) -> HashTables:
    """Return tables with the most projections, then the fewest probes, that reach `recall`.

    `neighbours` holds the same number of vectors for each query. If no configuration reaches the
    target recall, fall back to a single bucket, which makes the search exact.
    """
    dimension = queries.shape[1]
    for projections in range(_MAX_PROJECTIONS if neighbours.size else 0, 0, -1):
        lsh = HashTables.random(dimension, tables, projections, max_probes)
        required_probes = []
        for query, nearest in zip(queries, neighbours, strict=True):
            hits = (lsh.keys(nearest)[:, :, None] == lsh.probes(query[None])).any(
                axis=1
            )
            required_probes.append(
                np.where(hits.any(axis=1), hits.argmax(axis=1), max_probes) + 1
            )
        if (
            probes := np.quantile(required_probes, recall, method="higher")
        ) <= max_probes:
            return replace(lsh, perturbations=lsh.perturbations[:probes])
    return HashTables.random(dimension, tables=1, projections=0, probes=1)


def perturbation_sets(projections: int, max_sets: int) -> np.ndarray:
    """Return up to `max_sets` perturbation sets as 0/1 rows, ordered by expected squared distance.

    Each set marks the slot boundaries to cross. Boundaries are indexed from nearest to farthest, so
    n and -n - 1 are the two sides of one slot and never appear together. The first set is empty.
    """
    rank = np.arange(1, projections + 1)
    near_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (projections + 1) + near_costs)[::-1]]
    )
    valid_sets = [()]
    heap = [(costs[0], (0,))] if projections else []
    while heap and len(valid_sets) < max_sets:
        cost, boundaries = heappop(heap)
        last = boundaries[-1]
        if last + 1 < len(costs):
            heappush(
                heap,
                (cost + costs[last + 1] - costs[last], (*boundaries[:-1], last + 1)),
            )
            heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            valid_sets.append(boundaries)
    return np.array(
        [np.isin(range(len(costs)), boundaries) for boundaries in valid_sets], float
    )
