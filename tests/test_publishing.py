"""Test typed refreshes, quality gates and live views against tables merged by reference SQL.

The landing records are synthetic.
"""

from functools import cache
from itertools import product

import pytest

from feira import CatalogShop, read_table
from feira.jobs import JOBS
from feira.plans import publishing
from feira.plans.marts.catalogue import refresh_views, register_views
from feira.plans.marts.releases import ITEM_MART_INPUTS
from tests.support.compare import assert_results_equal, run_reference_query, run_sql
from tests.support.running import get_file_mtimes, side_by_side
from tests.support.shops import (
    TABLES,
    day,
    append_files,
    make_landing_records,
    make_paid_orders,
    write_shop,
)

MERGE_JOBS = {
    "orders_silver": "orders_silver_upsert",
    "order_items": "items_silver_merge",
    "order_customers": "merged_customers",
    "order_payments": "merged_payments",
    "order_reviews": "merged_reviews",
    "products_silver": "merged_products",
}
EMPTY_FEEDS = dict.fromkeys(["order_reviews", "orders_raw", "landing_records"], [])


def assert_typed(rows, shop, merged):
    assert len(rows) == 42
    conformance = {
        row[:2]: row
        for row in run_reference_query("silver_type_conformance", merged).rows
    }
    for row in rows:
        expected = conformance[row[:2]]
        assert row.misfits == expected.lost + expected.altered
        assert row.data_type == (
            expected.target_type if expected.safe else expected.data_type
        )
        sum_expr = (
            "NULL" if row.data_type in ("string", "timestamp_ntz") else "sum(v::DOUBLE)"
        )
        subquery = f"(SELECT {row.column_name} AS v FROM {row.table_name})"
        stats = run_sql(
            f"SELECT count(*), count(*) - count(v), {sum_expr} FROM {subquery}", merged
        )
        assert row[4:] == pytest.approx(tuple(stats.rows[0]))


def assert_gated(rows, shop, merged):
    def count_violations(shop_dir):
        join_stats = run_reference_query("join_completeness", shop_dir).rows
        column_stats = run_reference_query("numeric_profile", shop_dir).rows
        orphans = {
            row.relation: (row.left_rows, row.left_unmatched) for row in join_stats
        }
        return orphans | {
            row.column_name: (row.row_count, row.nulls) for row in column_stats
        }

    before = count_violations(shop)
    after = count_violations(merged)
    published = all(row.passed for row in rows)
    order_count = len(
        run_reference_query("sales_mart_build", merged if published else shop).rows
    )
    assert len(rows) == 7
    for check_name, *metrics in rows:
        (old_count, old_invalid), (new_count, new_invalid) = (
            before[check_name],
            after[check_name],
        )
        passed = (
            new_invalid / (new_count or 1) - old_invalid / (old_count or 1) <= 0.005
        )
        assert metrics == [
            old_count,
            new_count,
            old_invalid,
            new_invalid,
            passed,
            published,
            order_count,
        ]


def assert_viewed(rows, shop, merged):
    assert len(rows) == 14
    for row in rows:
        for shop_dir, count, total in (shop, *row[1::2]), (merged, *row[2::2]):
            mart = run_reference_query(row.view_name, shop_dir)
            numeric_columns = [
                name
                for name, dtype in mart.dtypes
                if dtype in ("int", "bigint", "double")
            ]
            sums = [
                sum(filter(None, (mart_row[name] for mart_row in mart.rows)))
                for name in numeric_columns
            ]
            assert count == len(mart.rows) and pytest.approx(total or 0) in sums


CHECKS = {
    "silver_typed_refresh": assert_typed,
    "silver_load_gate": assert_gated,
    "catalog_live_views": assert_viewed,
}


@pytest.fixture(scope="module")
def merged(shops, tmp_path_factory):
    @cache
    def write_merged_shop(shop):
        tables = {}
        for name, merge_job in MERGE_JOBS.items():
            rows = run_reference_query(merge_job, shops[shop]).rows
            tables[name] = [{c: row[c] for c in TABLES[name].columns} for row in rows]
        return write_shop(tmp_path_factory.mktemp("merged"), **tables)

    return write_merged_shop


@pytest.fixture(scope="module")
def report_of(request, spark, shops):
    def run_job(shop, job):
        return JOBS[job](spark, shops[shop]).collect()

    with side_by_side(
        request, test_the_report_describes_the_merged_tables, run_job
    ) as get_report:
        yield get_report


@pytest.mark.parametrize(
    ("shop", "job"),
    [
        *product(
            ["usual", "awkward", "empty"], ["silver_load_gate", "silver_typed_refresh"]
        ),
        *product(["bearable", "empty"], ["catalog_live_views"]),
    ],
)
def test_the_report_describes_the_merged_tables(report_of, shops, merged, shop, job):
    CHECKS[job](report_of(shop=shop, job=job), shops[shop], merged(shop))


def test_column_is_cast_only_while_all_values_fit_target_type(spark, tmp_path):
    tables = make_paid_orders(("ana", day(0), 1.0)) | EMPTY_FEEDS
    tables["products_silver"] = [{"product_id": "p", "product_weight_g": 2**40}]
    shop = append_files(tmp_path / "shop", **tables)
    work_dir = tmp_path / "work"

    def refresh_types():
        report = publishing.silver_typed_refresh(spark, shop, work_dir).collect()
        types = {row.column_name: (row.data_type, row.misfits) for row in report}
        return [types["order_item_id"], types["product_weight_g"]]

    assert refresh_types() == [("double", 0), ("bigint", 1)]
    mtimes_before = get_file_mtimes(work_dir)
    large_id_records = make_landing_records(
        "items", f"o0,{2**53 + 1},p,s,,1.00,1.00", file=2
    )
    append_files(
        shop,
        landing_records=make_landing_records("products", "p,,,,500.0,,,")
        + large_id_records,
    )
    assert refresh_types() == [("bigint", 1), ("int", 0)]
    items = read_table(spark, work_dir / "silver/order_items").collect()
    assert {row.order_item_id for row in items} == {1, 2**53 + 1}
    rewritten = {
        path.relative_to(work_dir).parts[1]
        for path in get_file_mtimes(work_dir).keys() - mtimes_before
    }
    assert rewritten == {"order_items", "products_silver"}


def test_rejected_load_is_published_after_correction(spark, tmp_path):
    tables = make_paid_orders(*[("ana", day(0), 1.0)] * 200) | EMPTY_FEEDS
    shop = append_files(tmp_path / "shop", **tables)
    work_dir = tmp_path / "work"

    def load_items(file_number, *records):
        append_files(
            shop,
            landing_records=make_landing_records("items", *records, file=file_number),
        )
        report = publishing.silver_load_gate(spark, shop, work_dir).filter(
            "check_name = 'price'"
        )
        null_price_count = (
            read_table(spark, work_dir / "silver/order_items")
            .filter("price IS NULL")
            .count()
        )
        return *report.first()[3:], null_price_count

    assert load_items(1, "o0,1,p,s,,,") == (0, 1, True, True, 200, 1)
    assert load_items(2, "o1,1,p,s,,,", "o2,1,p,s,,,") == (1, 3, False, False, 200, 1)
    assert load_items(3, "o1,1,p,s,,1.00,") == (1, 2, True, True, 200, 2)


def test_view_refresh_updates_outlier_bounds_and_quantiles_after_inserts(
    spark, tmp_path
):
    shop = append_files(
        tmp_path / "shop",
        **make_paid_orders(*[("ana", day(0), 10.0 + n) for n in range(5)]),
    )
    spark.sql("CREATE NAMESPACE live")
    for spec in ITEM_MART_INPUTS:
        spark.read.parquet(f"{shop}/{spec.name}.parquet").write.saveAsTable(
            f"live.{spec.name}"
        )
    views = register_views(spark, CatalogShop(spark, "live"), "live_")
    for batch in (1, 2):
        prices = {f"p{n}": 1000.0 * batch + n for n in range(99)}
        expensive_items = [
            {"order_id": "o0", "product_id": p, "price": price}
            for p, price in prices.items()
        ]
        append_files(shop, order_items=expensive_items)
        batch_df = spark.read.parquet(
            f"{shop}/order_items.parquet/delivery-00{batch}.parquet"
        )
        batch_df.write.insertInto("live.order_items")
        refresh_views(spark, views.values())
        for name in ("item_outliers", "product_price_distribution", "freight_share"):
            assert_results_equal(
                spark.table(views[name]), run_reference_query(name, shop)
            )
