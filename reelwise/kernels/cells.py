"""Partition vectors into cells and compute an upper bound on the scores in each cell.

The partitioner is fitted on a sample and only affects performance. Each vector has an *extent*
(its distance to the centroid, or its norm). A cell's upper bound for a query is derived from the
maximum extent of the vectors actually assigned to it, so it is valid regardless of sample quality.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

# Cosine similarity assigned when either vector is zero.
ZERO_VECTOR_COSINE = -1.0
# Sized so that score arrays fit in the CPU cache.
SCORES_PER_BATCH = 1 << 18
SAMPLE_ROWS_PER_CELL = 32
K_MEANS_ITERATIONS = 10
# Pads every upper bound by more than its floating-point error.
BOUND_TOLERANCE = 1e-6


class CosinePartitioner(NamedTuple):
    """Partitions unit vectors for cosine search. The extent is the distance to the centroid."""

    centres: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, max_cells: int) -> Self:
        """Fit up to ``max_cells`` centroids by running k-means on a sample."""
        unique_vectors = np.unique(sample, axis=0)
        centroids = np.random.default_rng(0).permutation(unique_vectors)[:max_cells]
        for _ in range(K_MEANS_ITERATIONS):
            labels, _ = find_nearest_centroids(unique_vectors, centroids)
            sums = np.zeros_like(centroids)
            np.add.at(sums, labels, unique_vectors)
            sizes = np.bincount(labels, minlength=len(centroids))
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        return cls(centroids)

    @property
    def cell_count(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.centres)

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and extent. Zero vectors score lowest, so their extent is 0."""
        cells, distances = find_nearest_centroids(vectors, self.centres)
        return cells, distances * vectors.any(axis=1)

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """Return a probe priority per query and cell; higher means good matches are more likely."""
        return _centroid_scores(queries, self.centres)

    def ceilings(self, queries: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return an upper bound on cosine similarity for each unit query and cell.

        A cell's vectors lie inside the ball around its centroid, and beyond the hyperplane halfway
        between that centroid and the one nearest to the query. The query's distances to the ball
        and to the hyperplane are both lower bounds on its distance to those vectors.
        """
        scores = _centroid_scores(queries, self.centres)
        nearest = self.centres[scores.argmax(axis=1)]
        centroid_dist = _distances(
            (nearest**2).sum(axis=1), _centroid_scores(nearest, self.centres)
        )
        plane_dist = (scores.max(axis=1, keepdims=True) - scores) / (
            centroid_dist + BOUND_TOLERANCE
        )
        ball_dist = _distances(np.ones(len(queries)), scores) - extents
        return (1 - np.maximum(plane_dist, ball_dist) ** 2 / 2).clip(
            ZERO_VECTOR_COSINE
        ) + BOUND_TOLERANCE


class NormPartitioner(NamedTuple):
    """Partitions vectors by descending norm for dot product search. The extent is the norm.

    A dot product cannot exceed the product of the two norms, which in factor models prunes all
    but the few highest-norm vectors (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).
    """

    edges: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, max_cells: int) -> Self:
        """Fit up to ``max_cells`` equal-frequency norm bands on a sample."""
        norms = np.sort(np.linalg.norm(sample, axis=1))
        return cls(np.unique(norms[len(norms) * np.arange(1, max_cells) // max_cells]))

    @property
    def cell_count(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.edges) + 1

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and extent."""
        norms = np.linalg.norm(vectors, axis=1)
        bin_indices = np.searchsorted(self.edges, norms, side="right")
        return (len(self.edges) - bin_indices).astype(np.int32), norms

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """Return a probe priority per query and cell; higher means good matches are more likely."""
        return np.broadcast_to(
            -np.arange(self.cell_count), (len(queries), self.cell_count)
        )

    def ceilings(self, queries: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product for each query and cell."""
        return (
            np.outer(np.linalg.norm(queries, axis=1), extents * (1 + BOUND_TOLERANCE))
            + BOUND_TOLERANCE
        )


VectorPartitioner = CosinePartitioner | NormPartitioner


def fit_partitioner(
    sample: np.ndarray, max_cells: int, by_cosine: bool
) -> VectorPartitioner:
    """Fit the partitioner for the chosen similarity metric, with up to ``max_cells`` cells."""
    return (CosinePartitioner if by_cosine else NormPartitioner).learn(
        sample, max_cells
    )


class CellStats(NamedTuple):
    """A partitioner with the size, maximum extent and minimum id of each cell.

    All candidates tie for a zero query vector, so it is routed to the cells with the smallest ids.
    """

    division: VectorPartitioner
    sizes: np.ndarray
    extents: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(cls, partitioner: VectorPartitioner, stats: Iterable[tuple]) -> Self:
        """Build from the ``(cell, size, extent, first_id)`` rows of the non-empty cells."""
        stats_by_cell = {cell: values for cell, *values in stats}
        rows = [
            stats_by_cell.get(cell, (0, 0.0, 0))
            for cell in range(partitioner.cell_count)
        ]
        return cls(partitioner, *map(np.array, zip(*rows)))

    def preference(self, queries: np.ndarray) -> np.ndarray:
        """Return the cell indices for each query in descending order of probe priority."""
        order = np.argsort(
            np.where(self.sizes > 0, -self.division.promise(queries), np.inf)
        )
        order[~queries.any(axis=1)] = np.lexsort((self.first_ids, self.sizes == 0))
        return order

    def first_choice(
        self, queries: np.ndarray, min_rows: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return a mask of each query's top ``probes`` cells, extended to cover ``min_rows``."""
        order = self.preference(queries)
        sizes = self.sizes[order]
        needs_more_rows = sizes.cumsum(axis=1) - sizes < min_rows[:, None]
        is_probed = (
            np.arange(len(self.sizes))
            < np.where(queries.any(axis=1), probes, min_rows)[:, None]
        )
        cell_mask = np.empty_like(is_probed)
        np.put_along_axis(cell_mask, order, needs_more_rows | is_probed, axis=1)
        return cell_mask & (self.sizes > 0)

    def challengers(
        self, queries: np.ndarray, thresholds: np.ndarray, kth_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cells that could improve each query's top-k results.

        ``thresholds`` and ``kth_ids`` hold the score and id of each query's current k-th match.
        """
        cell_mask = self.division.ceilings(queries, self.extents) >= thresholds[:, None]
        is_zero = ~queries.any(axis=1)
        cell_mask[is_zero] = np.isinf(thresholds[is_zero, None]) | (
            self.first_ids < kth_ids[is_zero, None]
        )
        return cell_mask & (self.sizes > 0)


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the distance to it."""
    batch_size = max(1, SCORES_PER_BATCH // len(centroids))
    labels = np.concatenate(
        [
            _centroid_scores(vectors[start : start + batch_size], centroids).argmax(
                axis=1
            )
            for start in range(0, len(vectors), batch_size)
        ]
    )
    return labels.astype(np.int32), np.linalg.norm(vectors - centroids[labels], axis=1)


def _centroid_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute ``(|v|^2 - |v - c|^2) / 2`` for each vector ``v`` and centroid ``c``."""
    return vectors @ centroids.T - (centroids**2).sum(axis=1) / 2


def _distances(squared_norms: np.ndarray, centroid_scores: np.ndarray) -> np.ndarray:
    return np.sqrt((squared_norms[:, None] - 2 * centroid_scores).clip(0))
