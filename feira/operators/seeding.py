"""K-Means centroid initialization on a compact grid summary of the points.

K-Means converges to a local optimum near its initial centroids. With a few outliers, a single
initialization, as in MLlib, can end 40% or more above the best inertia, so many restarts are needed.
Spark aggregates the points into a bounded grid, on which a restart needs no pass over the data.
``clustering.fit_kmeans`` validates the best restart on all points, and refines it there if needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feira.errors import require
from feira.functions.columns import alias_columns

_CELLS_PER_CENTROID = 25
_MAX_CELLS = 1_000_000
_NUM_RESTARTS = 20
_ITERATIONS_PER_RESTART = 100

# Cells per unit near the origin. Each resolution is tried only if the previous one produced too
# few cells, and splits every cell into four along each axis.
_RESOLUTIONS = [6 * 4**step for step in range(20)]


@dataclass(frozen=True)
class Grid:
    """The mean and count of the points in each non-empty grid cell."""

    means: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, max_centroids: int) -> Grid:
        """Aggregate standardized, low-dimensional points into a grid fine enough for ``max_centroids``.

        Cells widen with distance from the origin, so points within a thousand standard deviations
        span under a hundred cells per axis. The job fails if there are more than a million cells.
        """
        aggregates = alias_columns(
            mean=f"array({', '.join(f'avg({name})' for name in points.columns)})",
            weight="count(*)",
            one_point=" AND ".join(
                f"min({name}) = max({name})" for name in points.columns
            ),
        )
        for resolution in _RESOLUTIONS:
            cell_keys = [
                expr(f"floor(asinh({name}) * {resolution})") for name in points.columns
            ]
            cells = sorted(
                points.groupBy(*cell_keys).agg(*aggregates).take(_MAX_CELLS + 1)
            )
            require(
                len(cells) <= _MAX_CELLS,
                "the points are too scattered to be standardized",
            )
            if len(cells) >= _CELLS_PER_CENTROID * max_centroids or all(
                c.one_point for c in cells
            ):
                break
        return cls(
            np.array([c.mean for c in cells]),
            np.array([c.weight for c in cells], float),
        )

    def __len__(self) -> int:
        return len(self.weights)

    def starting_centres(self, k: int, seed: int) -> np.ndarray:
        """Return the sorted centroids of the best k-means++ restart (Arthur and Vassilvitskii, 2007)."""
        rng = np.random.default_rng([seed, k])
        candidates = [
            self._settled(self._scattered(k, rng)) for _ in range(_NUM_RESTARTS)
        ]
        best = min(
            candidates,
            key=lambda centroids: self.weights @ self._distances(centroids).min(axis=1),
        )
        return np.array(sorted(best.tolist()))

    def _scattered(self, k: int, rng: np.random.Generator) -> np.ndarray:
        indices, sampling_weights = [], self.weights
        for _ in range(k):
            indices.append(
                rng.choice(len(self), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = self.weights * self._distances(self.means[indices]).min(
                axis=1
            )
        return self.means[indices]

    def _settled(self, centroids: np.ndarray) -> np.ndarray:
        for _ in range(_ITERATIONS_PER_RESTART):
            labels = self._distances(centroids).argmin(axis=1)
            member_weights = (
                labels == np.arange(len(centroids))[:, None]
            ) * self.weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            updated = np.divide(
                member_weights @ self.means,
                sizes,
                out=centroids.copy(),
                where=sizes > 0,
            )
            if np.array_equal(updated, centroids):
                break
            centroids = updated
        return centroids

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        return sum(
            np.subtract.outer(*coords) ** 2 for coords in zip(self.means.T, centroids.T)
        )
