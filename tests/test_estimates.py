"""Tests that approximate results stay within their error bounds of the exact values."""

import math

import pytest

from feira.plans import gold, marts
from tests.support.compare import run_reference_query, run_sql

pytestmark = pytest.mark.parametrize("shop", ["usual", "awkward", "empty"])


def assert_near_quantile(estimate, values, probability):
    """Assert that the estimate's rank error is within 0.1% of the value count, plus one rank."""
    values, count = sorted(values), len(values)
    rank_tolerance = 0.001 * count + 1
    lower = values[max(math.floor(probability * count - rank_tolerance), 1) - 1]
    upper = values[min(math.ceil(probability * count + rank_tolerance), count) - 1]
    assert lower - 1e-9 * abs(lower) <= estimate <= upper + 1e-9 * abs(upper)


def test_approx_outlier_fences_report_exact_counts(spark, shops, shop):
    items = run_sql("SELECT price, freight_value FROM order_items", shops[shop]).rows
    report = marts.approx_outlier_fences(spark, shops[shop]).collect()
    assert [row.column_name for row in report] == ["price", "freight_value"]
    for row in report:
        values = [
            item[row.column_name] for item in items if item[row.column_name] is not None
        ]
        assert row.value_count == len(values)
        assert row.below == sum(value < row.lower_fence for value in values)
        assert row.above == sum(value > row.upper_fence for value in values)
        if values:
            assert_near_quantile(row.q1, values, 0.25)
            assert_near_quantile(row.q3, values, 0.75)
            iqr_margin = 1.5 * (row.q3 - row.q1)
            assert (row.lower_fence, row.upper_fence) == (
                row.q1 - iqr_margin,
                row.q3 + iqr_margin,
            )
        else:
            assert {row.q1, row.q3, row.lower_fence, row.upper_fence} == {None}


def test_approx_price_quartiles_per_category(spark, shops, shop):
    prices_query = """
        SELECT grouping(category) = 1 AS is_total, category, list(price) AS prices
        FROM (SELECT product_category_name AS category, avg(price) AS price
              FROM order_items JOIN products_silver USING (product_id)
              WHERE price IS NOT NULL
              GROUP BY product_id, category)
        GROUP BY ROLLUP (category)
        HAVING count(*) > 0"""
    prices_by_group = {
        row[:2]: row.prices for row in run_sql(prices_query, shops[shop]).rows
    }
    report = marts.approx_price_distribution(spark, shops[shop]).collect()
    assert len(report) == len(prices_by_group)
    for row in report:
        values = prices_by_group[row[:2]]
        exact = (len(values), sum(values) / len(values), min(values), max(values))
        assert (row.products, row.media, row.minimo, row.maximo) == pytest.approx(
            exact, rel=1e-9
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.mediana, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)


def test_approx_rfm_quintile_cutoffs(spark, shops, shop):
    customers = run_reference_query("rfm_gold_build", shops[shop]).rows
    report = gold.approx_rfm_cutoffs(spark, shops[shop]).collect()
    assert len({row[:2] for row in report}) == len(report) == (12 if customers else 0)
    for row in report:
        assert row.customers == len(customers)
        assert_near_quantile(
            row.cutoff, [float(c[row.measure]) for c in customers], row.quintile / 5
        )


def test_approx_active_customers_per_period_and_month_range(
    spark, shops, shop, tmp_path
):
    exact = {
        row.period: row
        for row in run_reference_query("active_customers", shops[shop]).rows
    }
    report = gold.approx_active_customers(spark, shops[shop], tmp_path).collect()
    assert sorted(row[:2] for row in report) == sorted(
        row[:2] for row in exact.values()
    )
    for row in report:
        assert row.customers == pytest.approx(exact[row.period].customers, rel=0.05)
    year_totals = gold.retention.buyers_between(
        spark, tmp_path, "2017-01", "2017-12"
    ).first()
    assert tuple(year_totals) == pytest.approx(
        exact["2017"][1:] if exact else (0, 0), rel=0.05
    )
