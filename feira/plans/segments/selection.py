"""Select the segment count by silhouette score and segment at-risk VIPs with the best model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, lit

from feira.functions.columns import alias_columns
from feira.operators.clustering import summarise_clusters, with_silhouette
from feira.operators.frames import create_small_dataframe
from feira.plans.gold.churn import vips_at_risk
from feira.plans.gold.rfm import (
    FEATURES,
    RFM_COLUMNS,
    FeatureScaler,
    compute_customer_rfm,
    rfm_gold_build,
)
from feira.plans.orders import PURCHASE_TABLES, purchases
from feira.plans.rules import LOYALTY_CLASSES, SINGLE_PURCHASE, loyalty_class
from feira.plans.segments.model import (
    SegmentModel,
    CandidateModel,
    train_candidate_models,
)
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable

SEGMENT_COUNTS = range(3, 9)


def segment_count_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Train K-Means with 3 to 8 segments and flag the count with the best silhouette score."""
    rfm = compute_customer_rfm(purchases(open_shop(spark, source)))
    candidates = train_candidate_models(rfm, SEGMENT_COUNTS)
    return _build_selection_report(
        spark, [candidate for candidate in candidates if candidate.k in SEGMENT_COUNTS]
    )


def vip_churn_segments(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Build the at-risk VIP list from the silver layer, with segments assigned by the best model.

    The gold RFM table, silhouette scores, model, segment assignments and VIP list are written in
    sequence. A rerun on the same data resumes after the last completed step.
    """
    shop = open_shop(spark, source)
    work_folder = resolve_work_folder(spark, work_dir)
    version = shop.version(*PURCHASE_TABLES)
    rfm = rfm_gold_build(spark, shop, work_folder).select(*RFM_COLUMNS)

    def train_best_model() -> DataFrame:
        candidates = train_candidate_models(rfm, SEGMENT_COUNTS)
        report = _build_selection_report(spark, candidates)
        StoredTable(work_folder / "models/segment_count_trials").replace(
            report, version
        )
        return (
            candidates[0].model
            if candidates
            else SegmentModel(FeatureScaler.fit(rfm), [])
        ).as_table(spark)

    model_table = StoredTable(work_folder / "models/best_segments").refresh(
        train_best_model, version
    )
    model = SegmentModel.from_table(model_table)
    scored = model.score(rfm).withColumn("segment_count", lit(len(model.centres)))
    segmented = StoredTable(work_folder / "gold/customer_segments").replace(
        scored, version
    )
    return StoredTable(work_folder / "dashboard/vips_at_risk").refresh(
        lambda: vips_at_risk(segmented).drop("threshold_days"), version
    )


def loyalty_class_silhouette(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean RFM silhouette per rule-based loyalty class, as a baseline for K-Means."""
    rfm = compute_customer_rfm(purchases(open_shop(spark, source)))
    classes = [*LOYALTY_CLASSES, SINGLE_PURCHASE]
    class_name = coalesce(loyalty_class("frequency"), lit(SINGLE_PURCHASE))
    class_index = (array_position(lit(classes), class_name) - 1).cast("int")
    features = FeatureScaler.fit(rfm).apply(rfm)
    assignments = features.select(
        *FEATURES, *alias_columns(loyalty_class=class_name, cluster=class_index)
    )
    (clusters,) = summarise_clusters(
        {len(classes): assignments}, list(FEATURES)
    ).values()
    return (
        with_silhouette(assignments, list(FEATURES), clusters)
        .groupBy("loyalty_class")
        .agg(*alias_columns(customers="count(*)", mean_silhouette="avg(silhouette)"))
    )


def _build_selection_report(
    spark: SparkSession, candidates: list[CandidateModel]
) -> DataFrame:
    rows = [
        (c.k, c.model.centres, c.inertia, c.silhouette, c is candidates[0])
        for c in candidates
    ]
    return create_small_dataframe(
        spark,
        sorted(rows),
        "k int, centres array<array<double>>, inertia double, silhouette double, chosen boolean",
    )
