"""Tests for segmentation jobs against brute-force K-Means and silhouette implementations."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from feira import read_table
from feira.errors import CheckFailed
from feira.operators import clustering
from feira.operators.frames import create_small_dataframe
from feira.operators.seeding import Grid
from feira.plain_sql import load_sql
from feira.plans import segments
from feira.plans.gold.rfm import cast_to_output_types
from feira.plans.segments.model import SegmentModel
from feira.plans.segments.segmentation import INITIAL_CENTROIDS
from tests.support.compare import run_reference_query, run_sql
from tests.support.running import get_file_mtimes
from tests.support.shops import day, make_paid_orders, write_shop

parametrize_shops = pytest.mark.parametrize("shop", ["usual", "awkward"])


@cache
def customers(data_dir):
    """Return RFM rows sorted by customer ID, along with their standardized features."""
    rows = sorted(run_reference_query("rfm_scaled_features", data_dir).rows)
    return [row[:4] for row in rows], np.array([row[4:] for row in rows])


def squared_distances(points, other_points):
    return np.square(points[:, None] - np.array(other_points)[None]).sum(axis=2)


def run_lloyd_kmeans(points, centroids, iterations):
    """Run Lloyd's algorithm and return the last labels and the centroids updated from them."""
    centroids = np.array(centroids, float)
    for _ in range(iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for label in set(labels.tolist()):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels, centroids


def inertia(points, centroids):
    return squared_distances(points, centroids).min(axis=1).sum()


def best_inertia(points, k):
    initializations = np.random.default_rng(k).choice(points, (20, k))
    return min(
        inertia(points, run_lloyd_kmeans(points, centroids, 25)[1])
        for centroids in initializations
    )


def brute_force_silhouettes(points, labels):
    """Compute each point's silhouette score from all pairwise squared distances."""
    scores = []
    for label, distances in zip(labels, squared_distances(points, points)):
        intra_cluster_distances = distances[labels == label]
        a = intra_cluster_distances.sum() / max(len(intra_cluster_distances) - 1, 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append((b - a) / max(a, b) if len(intra_cluster_distances) > 1 else 0)
    return np.array(scores)


def load_saved_model(spark, path):
    return SegmentModel.from_table(read_table(spark, path))


@parametrize_shops
def test_segments_and_profiles_use_same_near_optimal_model(
    spark, shops, shop, tmp_path
):
    rfm_rows, points = customers(shops[shop])
    rows = sorted(segments.customer_segments(spark, shops[shop], tmp_path).collect())
    centroids = load_saved_model(spark, tmp_path / "models/segments").centres
    labels, cluster_means = run_lloyd_kmeans(points, centroids, 1)
    assert rows == [(*customer, label) for customer, label in zip(rfm_rows, labels)]
    assert set(labels) == {0, 1, 2, 3}
    assert (
        squared_distances(points, cluster_means).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert inertia(points, centroids) <= 1.02 * best_inertia(points, 4)

    profiles = sorted(segments.segment_profiles(spark, shops[shop], tmp_path).collect())
    labels = squared_distances(points, [profile.centre for profile in profiles]).argmin(
        axis=1
    )
    rfm_values = np.array([customer[1:] for customer in rfm_rows], float)
    for profile in profiles:
        segment_rfm = rfm_values[labels == profile.segment]
        expected = (
            len(segment_rfm),
            (segment_rfm[:, 1] >= 5).sum(),
            *segment_rfm.mean(axis=0),
            segment_rfm[:, 2].sum(),
        )
        assert list(map(float, profile[2:])) == pytest.approx(expected)
    assert profiles == sorted(profiles, key=lambda profile: -profile.mean_monetary)


@parametrize_shops
def test_selects_segment_count_with_highest_silhouette(spark, shops, shop):
    _, points = customers(shops[shop])
    trials = segments.segment_count_selection(spark, shops[shop]).collect()
    assert [(trial.k, len(trial.centres)) for trial in trials] == [
        (k, k) for k in range(3, 9)
    ]
    for trial in trials:
        labels = squared_distances(points, trial.centres).argmin(axis=1)
        assert trial.inertia == pytest.approx(inertia(points, trial.centres))
        assert trial.inertia <= 1.1 * best_inertia(points, trial.k)
        assert trial.silhouette == pytest.approx(
            brute_force_silhouettes(points, labels).mean()
        )
    assert [t for t in trials if t.chosen] == [
        max(trials, key=lambda trial: trial.silhouette)
    ]


@parametrize_shops
def test_fixed_initialization_matches_ten_lloyd_iterations(spark, shops, shop):
    labels, centroids = run_lloyd_kmeans(
        customers(shops[shop])[1], list(INITIAL_CENTROIDS.values()), 10
    )
    rows = segments.rfm_kmeans_fixed_start(spark, shops[shop]).collect()
    assert [row.customers for row in rows] == np.bincount(labels, minlength=4).tolist()
    assert np.array([row[2:] for row in rows]) == pytest.approx(centroids)


@parametrize_shops
def test_loyalty_class_silhouettes_match_pairwise_computation(spark, shops, shop):
    rfm_rows, points = customers(shops[shop])
    class_names = [
        "Compra única",
        "Retornou uma vez",
        *["Recorrente frequente"] * 2,
        "VIP",
    ]
    labels = np.array(
        [
            class_names.index(class_names[min(customer[2], 5) - 1])
            for customer in rfm_rows
        ]
    )
    scores = brute_force_silhouettes(points, labels)
    report = segments.loyalty_class_silhouette(spark, shops[shop]).collect()
    assert len(report) == 4
    for class_name, size, mean_score in report:
        class_scores = scores[labels == class_names.index(class_name)]
        assert (size, mean_score) == pytest.approx(
            (len(class_scores), class_scores.mean())
        )


def test_current_customers_are_scored_with_historical_scaling_and_centroids(
    spark, shops, tmp_path
):
    def log_transform(rows):
        recency, frequency, monetary = np.array([row[1:4] for row in rows], float).T
        return np.column_stack(
            [recency, np.log1p(frequency), np.log1p(monetary.clip(0))]
        )

    historical_query = f"""
        SELECT customer_unique_id, date_sub('day', max(data_compra), max(max(data_compra)) OVER ()),
               count(*), round(sum(paid), 2)
        FROM (FROM ({load_sql("purchases")})
              QUALIFY data_compra <= max(data_compra) OVER () - INTERVAL 90 DAYS)
        GROUP BY customer_unique_id"""
    historical_rfm, (current_rfm, _) = run_sql(
        historical_query, shops["awkward"]
    ).rows, customers(shops["awkward"])
    rows = sorted(segments.segment_scoring(spark, shops["awkward"], tmp_path).collect())
    centroids = load_saved_model(spark, tmp_path / "models/earlier_segments").centres

    def assign_segments(rfm_rows):
        points = (
            log_transform(rfm_rows) - log_transform(historical_rfm).mean(axis=0)
        ) / log_transform(historical_rfm).std(axis=0, ddof=1)
        return dict(
            zip(
                (row[0] for row in rfm_rows),
                squared_distances(points, centroids).argmin(axis=1),
            )
        )

    segments_before = assign_segments(historical_rfm)
    segments_after = assign_segments(current_rfm)
    assert set(segments_before.values()) == {0, 1, 2, 3}
    assert rows == [
        (*customer, segments_before.get(customer[0]), segments_after[customer[0]])
        for customer in current_rfm
    ]

    transitions = segments.segment_transitions(
        spark, shops["awkward"], tmp_path
    ).collect()
    origin_counts = Counter(row.segment_then for row in rows)
    assert {t[:2]: t.customers for t in transitions} == Counter(row[4:] for row in rows)
    assert all(
        t.share == t.customers / origin_counts[t.segment_then] for t in transitions
    )


@parametrize_shops
def test_at_risk_vips_are_segmented_with_best_model(spark, shops, shop, tmp_path):
    rfm_rows, points = customers(shops[shop])
    rows = sorted(segments.vip_churn_segments(spark, shops[shop], tmp_path).collect())
    centroids = load_saved_model(spark, tmp_path / "models/best_segments").centres
    trials_df = read_table(spark, tmp_path / "models/segment_count_trials")
    assert trials_df.orderBy("silhouette", ascending=False).first().centres == centroids
    segment_by_customer = dict(
        zip(rfm_rows, squared_distances(points, centroids).argmin(axis=1))
    )
    at_risk = sorted(
        row[:4] for row in run_reference_query("vip_churn_risk", shops[shop]).rows
    )
    assert at_risk
    assert rows == [
        (*customer, segment_by_customer[customer], len(centroids))
        for customer in at_risk
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    segments.vip_churn_segments(spark, shops[shop], tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_inertia_is_no_worse_than_mllib_and_silhouette_matches(spark, shops):
    points_df = create_small_dataframe(
        spark, customers(shops["awkward"])[1], "x double, y double, z double"
    )
    fit = clustering.fit_kmeans(points_df, [5])[5]
    assigned_df = clustering.with_nearest_centroid(
        points_df, points_df.columns, fit.centres
    )
    scored_df = clustering.with_silhouette(assigned_df, points_df.columns, fit.clusters)
    features_df = VectorAssembler(
        inputCols=points_df.columns, outputCol="features"
    ).transform(assigned_df)
    assert fit.inertia <= KMeans(k=5, seed=0).fit(features_df).summary.trainingCost * (
        1 + 1e-9
    )
    mllib_silhouette = ClusteringEvaluator(predictionCol="cluster").evaluate(
        features_df
    )
    assert scored_df.selectExpr("avg(silhouette)").first()[0] == pytest.approx(
        mllib_silhouette
    )


def test_segment_count_is_capped_by_number_of_distinct_points(spark, tmp_path):
    tables = make_paid_orders(
        *[(f"p{n}", day(0), [1.0, 1.01, 1.02, 9000.0][n % 4]) for n in range(12)]
    )
    trials = segments.segment_count_selection(
        spark, write_shop(tmp_path, **tables)
    ).collect()
    assert [trial.k for trial in trials] == [3, 4]
    assert (trials[1].inertia, trials[1].silhouette) == pytest.approx((0, 1))


def test_frequency_overflowing_int32_is_segmented_but_fails_output_cast(spark):
    rows = [(0, frequency, 1.0) for frequency in (1, 2, 3, 2**33)]
    rfm_df = create_small_dataframe(
        spark, rows, "recency_days int, frequency bigint, monetary double"
    )
    scored_df = SegmentModel.train(rfm_df, 2).score(rfm_df)
    assert dict(scored_df.select("frequency", "segment").collect()) == {
        1: 0,
        2: 0,
        3: 0,
        2**33: 1,
    }
    with pytest.raises(PySparkException, match="does not fit 32 bits"):
        cast_to_output_types(scored_df).collect()


def test_empty_cluster_centroid_is_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(Grid, "starting_centres", lambda *_: np.array([[0.0], [1e6]]))
    points_df = create_small_dataframe(spark, [(0.0,), (1.0,), (10.0,)], "x double")
    assert clustering.fit_kmeans(points_df, [2])[2].centres.tolist() == [[0.5], [10.0]]


@pytest.mark.parametrize(
    "job", sorted(set(segments.__all__) - {"rfm_kmeans_fixed_start"})
)
def test_empty_input_returns_no_rows(spark, shops, job):
    assert getattr(segments, job)(spark, shops["empty"]).isEmpty()


def test_empty_input_keeps_initial_centroids(spark, shops):
    rows = segments.rfm_kmeans_fixed_start(spark, shops["empty"]).collect()
    assert [row[1:] for row in rows] == [
        (0, *centroid) for centroid in INITIAL_CENTROIDS.values()
    ]


def test_fit_raises_when_kmeans_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_PASSES", 1)
    monkeypatch.setattr(Grid, "starting_centres", lambda *_: np.array([[0.0], [0.1]]))
    with pytest.raises(CheckFailed, match="not settled after 1 passes"):
        clustering.fit_kmeans(spark.range(100).selectExpr("id / 10 AS x"), [2])
