"""Inverted multi-index (Babenko and Lempitsky, 2012) with one codebook per vector half."""

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
# Number of vectors per batch when computing centroid distances.
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two vector halves. A cell is a pair of centroids, one from each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "MultiIndex":
        """Run k-means on each half independently, initialized from the sample's first rows."""
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        """The vector dimensionality."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` nearest cells by distance, its assigned cell first."""
        batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
        return np.concatenate([self._traverse(batch, count) for batch in batches])

    def _traverse(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over the batch.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row,
        so the next cell is the nearest among the first unvisited cells of the rows.
        """
        ranked = []
        for half, codebook in zip(
            np.array_split(vectors, 2, axis=1), (self.first, self.second)
        ):
            distances = _centroid_distances(half, codebook)
            order = np.argsort(distances, axis=1, kind="stable")[:, :count]
            ranked.append((order, np.take_along_axis(distances, order, axis=1)))
        (rows, row_distances), (columns, column_distances) = ranked
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )

        vector_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), count), np.int64)
        visited = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        for step in range(count):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * len(self.second) + columns[vector_idx, column]
            )
            visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
        return cells


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
