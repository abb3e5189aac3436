"""Tests for the gold layer's auxiliary tables, edge cases and churn model."""

from datetime import timedelta

import numpy as np
import pytest

from feira import read_table
from feira.plans import gold
from feira.plans.gold.churn import ChurnModel
from tests.support.compare import run_reference_query
from tests.support.shops import day, make_paid_orders, write_shop


def area_under_roc(scores, labels):
    """Return ROC AUC: the fraction of (churned, retained) pairs ranked correctly; ties count half."""
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_rfm_records_one_reason_per_excluded_order(spark, tmp_path):
    tables = make_paid_orders(
        *[("ana", day(n), 1.0) for n in range(4)], (None, day(9), 1.0)
    )
    tables["orders_silver"][3]["status_pedido"] = "canceled"
    del tables["order_payments"][2:4]
    rfm_df = gold.rfm_gold_build(
        spark, write_shop(tmp_path / "shop", **tables), tmp_path
    )
    assert rfm_df.collect() == [("ana", day(0), day(1), day(1), 0, 2, 2)]
    assert dict(read_table(spark, tmp_path / "gold/rfm_orders_left_out").collect()) == {
        "no payment": 1,
        "canceled or unavailable": 1,
        "no person on the customer row": 1,
    }


def test_constant_features_scale_to_zero_and_scaling_params_are_saved(spark, tmp_path):
    tables = make_paid_orders(*[(f"p{n}", day(n), 0.1) for n in range(3)])
    features_df = gold.rfm_scaled_features(
        spark, write_shop(tmp_path / "shop", **tables), tmp_path
    )
    assert sorted(row[-3:] for row in features_df.collect()) == [
        (-1, 0, 0),
        (0, 0, 0),
        (1, 0, 0),
    ]
    assert read_table(spark, tmp_path / "gold/rfm_scaling").first() == (
        "z_recency",
        1,
        1,
    )


def test_same_day_purchases_have_zero_repurchase_gap(spark, tmp_path):
    timestamps = [day(0), *[day(10, minutes=n) for n in range(9)], day(10, hours=30)]
    shop = write_shop(
        tmp_path, **make_paid_orders(*[("ana", ts, 1.0) for ts in timestamps])
    )
    report = sorted(row[:4] for row in gold.repurchase_gaps(spark, shop).collect())
    assert report == [(2, 1, 1, 10), (3, 1, 1, 0), (4, 1, 1, 0), (5, 7, 1, 1 / 7)]


def test_vip_churn_risk_accepts_custom_thresholds(spark, tmp_path):
    shop = write_shop(
        tmp_path, **make_paid_orders(*[(f"p{n}", day(n), n + 1.0) for n in range(5)])
    )
    at_risk_df = gold.vip_churn_risk(spark, shop, vip_orders=1, quantile=0.25)
    priorities = dict(at_risk_df.select("customer_unique_id", "priority").collect())
    assert priorities == {"p2": 1, "p1": 2, "p0": 3}


@pytest.mark.parametrize("shop", ["usual", "awkward"])
def test_churn_model_scores_all_customers_known_at_cutoff(spark, shops, shop):
    rows = gold.churn_probability(spark, shops[shop]).collect()
    expected = run_reference_query("customers_at_cutoff", shops[shop]).rows
    assert sorted(row[:3] for row in rows) == sorted(
        (*row[:2], row.churned) for row in expected
    )
    assert all(0 < row.probability < 1 for row in rows)


def test_churn_model_generalizes_to_holdout_set(spark, shops, tmp_path):
    rows = gold.churn_probability(spark, shops["usual"], tmp_path).collect()
    holdout = [row for row in rows if row.held_out]
    labels = [row.churned for row in holdout]
    scores = [row.probability for row in holdout]
    auc = area_under_roc(scores, labels)
    assert len(holdout) / len(rows) == pytest.approx(0.25, abs=0.05)
    assert auc >= area_under_roc([-row.frequency for row in holdout], labels) - 0.05
    assert np.mean(scores) == pytest.approx(
        np.mean([row.churned for row in rows]), abs=0.05
    )
    metrics = read_table(spark, tmp_path / "models/churn_quality").first()
    assert (metrics.customers, metrics.area_under_roc) == pytest.approx(
        (len(holdout), auc)
    )


def test_post_cutoff_spend_and_holdout_labels_do_not_leak_into_model(spark, tmp_path):
    def train_and_score(name, later_orders):
        early_orders = [(f"p{n}", day(n), 1.0 + n % 7) for n in range(60)]
        shop = write_shop(
            tmp_path / name, **make_paid_orders(*early_orders, *later_orders)
        )
        scores = gold.churn_probability(spark, shop, tmp_path / name).collect()
        return scores, ChurnModel.from_table(
            read_table(spark, tmp_path / name / "models/churn")
        )

    repeat_orders = [(f"p{n}", day(300), 5.0) for n in range(20, 60, 2)]
    scores, baseline_model = train_and_score("first", repeat_orders)
    high_value_orders = [
        (customer, ts - timedelta(days=9), 900.0) for customer, ts, _ in repeat_orders
    ]
    holdout_orders = [
        (row.customer_unique_id, day(299), 5.0) for row in scores if row.held_out
    ]
    _, retrained_model = train_and_score(
        "second", repeat_orders + high_value_orders + holdout_orders
    )
    assert retrained_model.weights == pytest.approx(baseline_model.weights)


def test_churn_model_handles_single_class_and_empty_input(spark, shops, tmp_path):
    one_time_orders = [(f"p{n}", day(n), 1.0) for n in range(8)] + [
        ("new", day(300), 1.0)
    ]
    scores_df = gold.churn_probability(
        spark, write_shop(tmp_path, **make_paid_orders(*one_time_orders))
    )
    assert [row.probability for row in scores_df.collect()] == [1] * 8
    assert gold.churn_probability(spark, shops["empty"]).isEmpty()
