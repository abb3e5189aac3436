"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feira.functions.columns import alias_columns
from feira.functions.money import sum_cents, to_money
from feira.operators.clustering import run_lloyd_iterations
from feira.operators.frames import create_small_dataframe
from feira.plans.gold.churn import PurchaseTimeline
from feira.plans.gold.rfm import cast_to_output_types, compute_customer_rfm
from feira.plans.orders import PURCHASE_TABLES, purchases
from feira.plans.rules import VIP_MIN_ORDERS
from feira.plans.segments.model import SegmentModel, feature_space
from feira.session import run_concurrently
from feira.sources.folders import Folder, WorkDir, resolve_work_folder
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable

NUM_SEGMENTS = 4
SCORING_LAG_DAYS = 90

# Initial centroids for deterministic segmentation, as standardized recency, frequency and spend.
INITIAL_CENTROIDS = {
    "recent small buyers": (-1.0, 0.0, -1.0),
    "lapsed buyers": (1.0, 0.0, 0.0),
    "recent big spenders": (-1.0, 0.0, 1.0),
    "loyal big spenders": (0.0, 2.0, 2.0),
}
FIXED_ITERATIONS = 10

_TRANSITION_COLUMNS = ("segment_then", "segment_now")


def customer_segments(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Assign each customer to one of ``k`` K-Means segments and save the model."""
    shop = open_shop(spark, source)
    work_folder = resolve_work_folder(spark, work_dir)
    version = shop.version(*PURCHASE_TABLES)
    rfm = compute_customer_rfm(purchases(shop))
    return cast_to_output_types(
        _load_or_train_model(work_folder / "models/segments", rfm, k, version).score(
            rfm
        )
    )


def segment_profiles(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Write segment profiles for the dashboard, numbered by descending mean spend."""
    shop = open_shop(spark, source)
    work_folder = resolve_work_folder(spark, work_dir)
    version = shop.version(*PURCHASE_TABLES)

    def build_profiles() -> DataFrame:
        rfm = compute_customer_rfm(purchases(shop))
        model = _load_or_train_model(work_folder / "models/segments", rfm, k, version)
        summary = describe_segments(model.score(rfm), "segment")
        segments = sorted(
            summary.collect(), key=lambda row: (-row.mean_monetary, row.segment)
        )
        return create_small_dataframe(
            spark,
            [
                (rank, model.centres[row.segment], *row[1:])
                for rank, row in enumerate(segments)
            ],
            f"segment int, centre array<double>, {summary.drop('segment').schema.toDDL()}",
        )

    return StoredTable(work_folder / "dashboard/segment_profiles").refresh(
        build_profiles, f"{version}, k={k}"
    )


def describe_segments(rfm: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate customer and VIP counts, mean RFM values and revenue for each group."""
    summary = rfm.groupBy(*group_columns).agg(
        *alias_columns(
            customers="count(*)",
            vips=f"count_if(frequency >= {VIP_MIN_ORDERS})",
            mean_recency_days="avg(recency_days)",
            mean_frequency="avg(frequency)",
            cents=sum_cents("monetary"),
        )
    )
    spend_columns = alias_columns(
        mean_monetary="cents / 100 / customers", revenue=to_money("cents")
    )
    return summary.select("*", *spend_columns).drop("cents")


def segment_scoring(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each customer's segment 90 days ago and now, using a model fit on the earlier data.

    The model is not retrained on current data, so segment changes reflect customer behaviour only.
    """
    return cast_to_output_types(_score_segment_transitions(spark, source, work_dir, k))


def segment_transitions(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Count customers and VIPs for each segment-to-segment transition over 90 days.

    ``share`` is the fraction of the previous segment. That segment is null for new customers.
    """
    return (
        describe_segments(
            _score_segment_transitions(spark, source, work_dir, k), *_TRANSITION_COLUMNS
        )
        .select(*_TRANSITION_COLUMNS, "customers", "vips", "revenue")
        .selectExpr(
            "*", "customers / sum(customers) OVER (PARTITION BY segment_then) AS share"
        )
    )


def rfm_kmeans_fixed_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return segment sizes and centroids after ten K-Means iterations from ``INITIAL_CENTROIDS``.

    Training is deterministic, so segment IDs are stable across runs.
    """
    initial_centroids = np.array(list(INITIAL_CENTROIDS.values()))
    with feature_space(compute_customer_rfm(purchases(open_shop(spark, source)))) as (
        _,
        features,
    ):
        fit = run_lloyd_iterations(features, initial_centroids, FIXED_ITERATIONS)
    segments = zip(fit.clusters.sizes.tolist(), fit.moved().tolist())
    return create_small_dataframe(
        spark,
        [
            (segment_id, size, *centroid)
            for segment_id, (size, centroid) in enumerate(segments)
        ],
        "segment int, customers bigint,"
        " centre_recency double, centre_frequency double, centre_monetary double",
    )


def _score_segment_transitions(
    spark: SparkSession, source: Source, work_dir: WorkDir, k: int
) -> DataFrame:
    shop = open_shop(spark, source)
    work_folder = resolve_work_folder(spark, work_dir)
    version = shop.version(*PURCHASE_TABLES)
    timeline = PurchaseTimeline.of(shop)
    previous_purchases = timeline.purchases.filter(
        col("data_compra") <= timeline.days_back(SCORING_LAG_DAYS)
    )
    previous_rfm, current_rfm = run_concurrently(
        spark,
        [
            lambda: compute_customer_rfm(previous_purchases),
            lambda: compute_customer_rfm(timeline.purchases),
        ],
    )
    model = _load_or_train_model(
        work_folder / "models/earlier_segments", previous_rfm, k, version
    )
    previous_segments = model.score(previous_rfm, "segment_then").select(
        "customer_unique_id", "segment_then"
    )
    return model.score(
        current_rfm.join(previous_segments, "customer_unique_id", "left"), "segment_now"
    )


def _load_or_train_model(
    folder: Folder, rfm: DataFrame, k: int, version: str
) -> SegmentModel:
    """Load the k-segment model for this data version, training and saving it first if needed."""
    model_table = StoredTable(folder).refresh(
        lambda: SegmentModel.train(rfm, k).as_table(folder.spark), f"{version}, k={k}"
    )
    return SegmentModel.from_table(model_table)
