"""Geometry for the Voronoi kNN join: cells, cell statistics and distance bounds.

The inner product is not a metric, so vectors are first lifted onto a sphere. Each data vector gets
an extra coordinate that makes its norm equal the radius, and each query is scaled to that radius.
A higher inner product then means a smaller distance, and the triangle inequality applies.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clickledger.llm.arrays import slice_by_weight

# Bounds are widened by this fraction of the radius, well above any floating-point rounding error.
_TOLERANCE = 1e-5
_REFINEMENTS = 5


def lift_to_sphere(vectors: np.ndarray, radius: float, are_queries: bool) -> np.ndarray:
    """Map vectors onto the sphere. A zero query stays at the centre, equidistant from all points."""
    points = vectors.astype(np.float64)
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    if are_queries:
        return np.hstack(
            [points * (radius / np.maximum(norms, 1)), np.zeros_like(norms)]
        )
    return np.hstack([points, np.sqrt(np.maximum(radius**2 - norms**2, 0))])


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_dists = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-point sampling and refine them with k-means."""
    seed_indices = [0]
    min_dists = pairwise_distances(sample, sample[:1])[:, 0]
    while len(seed_indices) < max_pivots and min_dists.max() > 0:
        seed_indices.append(int(min_dists.argmax()))
        min_dists = np.minimum(
            min_dists, pairwise_distances(sample, sample[seed_indices[-1:]])[:, 0]
        )
    pivots = sample[seed_indices]
    for _ in range(_REFINEMENTS):
        cells = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


class CellSummary(NamedTuple):
    """The point count and maximum point-to-pivot distance of each cell."""

    counts: np.ndarray
    reaches: np.ndarray


@dataclass(frozen=True)
class CellIndex:
    """Pivots and statistics for all cells.

    ``closest`` holds each cell's smallest data-to-pivot distances, padded with inf.
    """

    pivots: np.ndarray
    radius: float
    queries: CellSummary
    data: CellSummary
    closest: np.ndarray

    def query_groups(self, max_queries: int) -> list[np.ndarray]:
        """Group nearby query cells, up to ``max_queries``. An oversized cell gets its own group."""
        pivot_dists = pairwise_distances(self.pivots, self.pivots)
        groups = []
        unassigned = np.flatnonzero(self.queries.counts)
        while len(unassigned):
            unassigned = unassigned[
                np.argsort(pivot_dists[unassigned[-1], unassigned], kind="stable")
            ]
            num_cells = next(
                slice_by_weight(self.queries.counts[unassigned], max_queries)
            ).stop
            groups.append(unassigned[:num_cells])
            unassigned = unassigned[num_cells:]
        return groups

    def admission_distances(self, group: np.ndarray) -> np.ndarray:
        """Return, per data cell, the minimum pivot distance of a candidate for the query group.

        Every query has k neighbours within its cell's radius plus ``kth_bounds``, an upper bound on
        the distance from its pivot to the k-th nearest data point. Farther points can be pruned.
        """
        pivot_dists = pairwise_distances(self.pivots[group], self.pivots)
        k = self.closest.shape[1]
        upper_bounds = (
            (dists[:, None] + self.closest).ravel() for dists in pivot_dists
        )
        kth_bounds = np.array(
            [np.partition(bounds, k - 1)[k - 1] for bounds in upper_bounds]
        )
        search_radii = (
            2 * self.queries.reaches[group] + kth_bounds + _TOLERANCE * self.radius
        )
        return (pivot_dists - search_radii[:, None]).min(axis=0)
