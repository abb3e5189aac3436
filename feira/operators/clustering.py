"""K-Means clustering and silhouette scores implemented as DataFrame aggregations.

MLlib's K-Means does not accept initial centroids, and scans the data once per iteration for every
model and every restart. Here a single aggregation updates all models together, and good initial
centroids keep the number of passes small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from feira.errors import require
from feira.functions.columns import alias_columns, sql_double
from feira.operators.frames import union_with_label
from feira.operators.seeding import Grid

_MAX_PASSES = 300

# A fit has converged when updating its centroids would reduce inertia by less than this fraction.
_CONVERGENCE_TOLERANCE = 5e-4


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster size, mean and spread (the points' mean squared distance to that mean)."""

    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


@dataclass(frozen=True)
class KMeansFit:
    """Centroids and the statistics of the points assigned to each."""

    centres: np.ndarray
    clusters: ClusterStats

    @property
    def inertia(self) -> float:
        """The sum of squared distances from the points to their centroids."""
        return float(self.clusters.sizes @ self.clusters.spreads) + self.slack

    @property
    def slack(self) -> float:
        """The part of the inertia caused by the offset between centroids and cluster means."""
        return float(
            self.clusters.sizes @ np.square(self.moved() - self.centres).sum(axis=1)
        )

    def moved(self) -> np.ndarray:
        """Return the cluster means as updated centroids; empty clusters keep their centroid."""
        return np.where(
            self.clusters.sizes[:, None] > 0, self.clusters.means, self.centres
        )


def with_nearest_centroid(
    points: DataFrame,
    features: Sequence[str],
    centroids: Sequence,
    output_col: str = "cluster",
) -> DataFrame:
    """Add the index of each point's nearest centroid, breaking ties by lowest index."""
    distances = {
        f"_to_{i}": _squared_distance_sql(features, centroid)
        for i, centroid in enumerate(centroids)
    }
    when_clauses = " ".join(
        f"WHEN {column} THEN {i}" for i, column in enumerate(distances)
    )
    return (
        points.select("*", *alias_columns(**distances))
        .selectExpr("*", f"least({', '.join(distances)}, NULL) AS _least")
        .selectExpr(*points.columns, f"CASE _least {when_clauses} END AS {output_col}")
    )


def summarise_clusters(
    assignments: Mapping[int, DataFrame], features: Sequence[str]
) -> dict[int, ClusterStats]:
    """Compute cluster statistics for each k, given ``cluster`` labels from 0 to k - 1."""
    stats_by_k = {
        k: ClusterStats(np.zeros(k, int), np.zeros((k, len(features))), np.zeros(k))
        for k in assignments
    }
    aggregations = alias_columns(
        size="count(*)",
        mean=f"array({', '.join(f'avg({feature})' for feature in features)})",
        spread=" + ".join(f"var_pop({feature})" for feature in features),
    )
    for row in (
        union_with_label(assignments, "k")
        .groupBy("k", "cluster")
        .agg(*aggregations)
        .collect()
    ):
        stats = stats_by_k[row.k]
        stats.sizes[row.cluster] = row.size
        stats.means[row.cluster] = row.mean
        stats.spreads[row.cluster] = row.spread
    return stats_by_k


def run_lloyd_iterations(
    points: DataFrame, centroids: np.ndarray, iterations: int
) -> KMeansFit:
    """Run Lloyd's algorithm for up to ``iterations`` iterations and return the last fit."""
    (fit,) = _evaluate_centroids(points, [centroids]).values()
    for _ in range(iterations - 1):
        if np.array_equal(fit.moved(), fit.centres):
            break
        (fit,) = _evaluate_centroids(points, [fit.moved()]).values()
    return fit


def fit_kmeans(
    points: DataFrame, k_values: Sequence[int], seed: int = 0
) -> dict[int, KMeansFit]:
    """Fit K-Means on all points for each k, leaving no cluster empty.

    Each k is capped at the number of distinct points, so empty input produces no fits.
    ``points`` is scanned repeatedly and should be cached. The job fails if a fit does not converge.
    """
    grid = Grid.of(points, max(k_values))
    pending = [
        grid.starting_centres(k, seed)
        for k in sorted({min(k, len(grid)) for k in k_values} - {0})
    ]
    fits: dict[int, KMeansFit] = {}
    for _ in range(_MAX_PASSES):
        if not pending:
            break
        fits.update(_evaluate_centroids(points, pending))
        pending = [
            _update_centroids(points, fit)
            for fit in fits.values()
            if not _has_converged(fit)
        ]
    unconverged = [len(centroids) for centroids in pending]
    require(
        not pending,
        f"K-Means has not settled after {_MAX_PASSES} passes for k in {unconverged}",
    )
    return fits


def with_silhouette(
    points: DataFrame, features: Sequence[str], stats: ClusterStats
) -> DataFrame:
    """Add each point's exact ``silhouette`` for its ``cluster``, using squared Euclidean distance.

    Pairwise comparisons are avoided: the mean squared distance to a cluster's points equals the
    squared distance to their mean plus their spread. The score is 0 for singleton clusters and
    when there is only one cluster.
    """
    mean_distances = {}
    intra_cluster = []
    inter_cluster = []
    for i, (size, mean, spread) in enumerate(
        zip(stats.sizes, stats.means, stats.spreads)
    ):
        mean_distances[f"_to_{i}"] = (
            f"{_squared_distance_sql(features, mean)} + {sql_double(spread)}"
        )
        # Exclude the point itself from its mean intra-cluster distance.
        intra_cluster.append(f"WHEN {i} THEN _to_{i} * try_divide({size}, {size - 1})")
        inter_cluster.append(f"IF(cluster <> {i} AND {size} > 0, _to_{i}, NULL)")
    return (
        points.select("*", *alias_columns(**mean_distances))
        .selectExpr("*", f"CASE cluster {' '.join(intra_cluster)} END AS _a")
        .selectExpr("*", f"least({', '.join(inter_cluster)}, NULL) AS _b")
        .selectExpr(
            *points.columns,
            "coalesce(try_divide(_b - _a, greatest(_a, _b)), 0) AS silhouette",
        )
    )


def _evaluate_centroids(
    points: DataFrame, models: Sequence[np.ndarray]
) -> dict[int, KMeansFit]:
    """Assign all points under each centroid set and return fits by k, which must be distinct."""
    assignments = {
        len(centroids): with_nearest_centroid(points, points.columns, centroids)
        for centroids in models
    }
    stats_by_k = summarise_clusters(assignments, points.columns)
    return {
        len(centroids): KMeansFit(centroids, stats_by_k[len(centroids)])
        for centroids in models
    }


def _has_converged(fit: KMeansFit) -> bool:
    threshold = _CONVERGENCE_TOLERANCE * fit.inertia + np.finfo(float).eps
    return bool(fit.clusters.sizes.all()) and fit.slack <= threshold


def _update_centroids(points: DataFrame, fit: KMeansFit) -> np.ndarray:
    """Update the centroids, reseeding one empty cluster at the point farthest from any centroid."""
    centroids, features = fit.moved(), points.columns
    if not fit.clusters.sizes.all():
        min_distance = f"least({', '.join(_squared_distance_sql(features, centroid) for centroid in centroids)})"
        farthest_df = points.selectExpr(
            f"max_by(array({', '.join(features)}), {min_distance})"
        )
        centroids[fit.clusters.sizes.argmin()] = farthest_df.first()[0]
    return centroids


def _squared_distance_sql(features: Sequence[str], centroid: Sequence[float]) -> str:
    deltas = [
        f"({feature} - {sql_double(value)})"
        for feature, value in zip(features, centroid)
    ]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)
