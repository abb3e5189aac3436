"""The customer segmentation model and its training helpers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feira.operators.clustering import (
    KMeansFit,
    fit_kmeans,
    with_nearest_centroid,
    with_silhouette,
)
from feira.operators.frames import create_small_dataframe, union_with_label
from feira.plans.gold.rfm import FEATURES, FeatureScaler
from feira.session import cached


@dataclass(frozen=True)
class SegmentModel:
    """K-Means centroids and the feature scaler they were trained with."""

    scaling: FeatureScaler
    centres: list[list[float]]

    @classmethod
    def train(cls, rfm: DataFrame, k: int) -> SegmentModel:
        """Fit a model with ``k`` segments, capped at the number of distinct feature vectors."""
        with feature_space(rfm) as (scaler, features):
            fits = fit_kmeans(features, [k])
        return cls(
            scaler,
            [centroid for fit in fits.values() for centroid in fit.centres.tolist()],
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> SegmentModel:
        """Load a model serialized by ``as_table``."""
        row = df.first()
        return cls(FeatureScaler(row.means, row.deviations), row.centres)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be stored like any other table."""
        return create_small_dataframe(
            spark,
            [
                (
                    list(FEATURES.values()),
                    self.scaling.means,
                    self.scaling.deviations,
                    self.centres,
                )
            ],
            "features array<string>, means array<double>, deviations array<double>,"
            " centres array<array<double>>",
        )

    def score(self, rfm: DataFrame, output_column: str = "segment") -> DataFrame:
        """Add each customer's segment, or null if the model was trained on an empty dataset."""
        if not self.centres:
            return rfm.withColumn(output_column, lit(None).cast("int"))
        scored = with_nearest_centroid(
            self.scaling.apply(rfm), list(FEATURES), self.centres, output_column
        )
        return scored.drop(*FEATURES)


@dataclass(frozen=True)
class CandidateModel:
    """A model trained for one candidate segment count, with its evaluation metrics."""

    model: SegmentModel
    inertia: float
    silhouette: float

    @property
    def k(self) -> int:
        """The number of segments."""
        return len(self.model.centres)


@contextmanager
def feature_space(rfm: DataFrame) -> Iterator[tuple[FeatureScaler, DataFrame]]:
    """Yield the fitted scaler and the standardized features, cached for iterative training."""
    scaler = FeatureScaler.fit(rfm)
    with cached(scaler.apply(rfm).select(*FEATURES)) as features:
        yield scaler, features


def train_candidate_models(
    rfm: DataFrame, k_values: Sequence[int]
) -> list[CandidateModel]:
    """Train one model per k and sort by descending silhouette score, breaking ties by lowest k."""
    with feature_space(rfm) as (scaler, features):
        fits = fit_kmeans(features, k_values)
        if not fits:
            return []
        scored = union_with_label(
            {k: _compute_silhouettes(features, fit) for k, fit in fits.items()}, "k"
        )
        silhouettes = dict(scored.groupBy("k").avg("silhouette").collect())
    candidates = [
        CandidateModel(
            SegmentModel(scaler, fit.centres.tolist()), fit.inertia, silhouettes[k]
        )
        for k, fit in fits.items()
    ]
    return sorted(
        candidates, key=lambda candidate: (-candidate.silhouette, candidate.k)
    )


def _compute_silhouettes(features: DataFrame, fit: KMeansFit) -> DataFrame:
    assignments = with_nearest_centroid(features, features.columns, fit.centres)
    return with_silhouette(assignments, features.columns, fit.clusters)
