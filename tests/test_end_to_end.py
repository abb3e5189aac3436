"""End-to-end pipeline tests: initial load, no-op rerun, incremental load and failed checks."""

import pytest

from feira import read_table
from feira.errors import CheckFailed
from feira.plans.end_to_end import raw_to_gold_run
from feira.sources.folders import Folder
from feira.sources.tables import StoredTable
from tests.support.awkward import PERMISSIVE_THRESHOLDS, make_in_range_tables
from tests.support.compare import assert_results_equal, run_reference_query
from tests.support.running import get_file_mtimes
from tests.support.shops import (
    day,
    append_files,
    make_landing_records,
    make_paid_orders,
)


def test_pipeline_loads_incrementally_and_stops_on_failed_check(spark, tmp_path):
    shop = append_files(tmp_path / "shop", **make_in_range_tables())
    work_dir = tmp_path / "work"

    def get_table(name):
        return StoredTable(Folder(spark, work_dir / name))

    def assert_items_are_merged():
        items_df = read_table(spark, work_dir / "silver/order_items")
        assert_results_equal(items_df, run_reference_query("items_silver_merge", shop))

    report_df = raw_to_gold_run(spark, shop, work_dir, **PERMISSIVE_THRESHOLDS)
    row_counts = {
        (row.layer, row.table_name): row.row_count for row in report_df.collect()
    }
    assert_items_are_merged()
    orders_df = read_table(spark, work_dir / "silver/orders_silver")
    assert_results_equal(orders_df, run_reference_query("orders_silver_upsert", shop))

    merged_dir = tmp_path / "merged"
    for layer, name in row_counts:
        if layer == "silver":
            silver_df = read_table(spark, work_dir / layer / name).drop(
                "origin", "action"
            )
            silver_df.write.parquet(str(merged_dir / f"{name}.parquet"))
    for (layer, name), query_name in {
        ("marts", "sales_mart"): "sales_mart_build",
        ("gold", "rfm"): "rfm_gold_build",
        ("gold", "customer_features"): "customer_gold_features",
        ("dashboard", "summary"): "dashboard_summary",
    }.items():
        expected = run_reference_query(query_name, merged_dir)
        assert_results_equal(get_table(f"{layer}/{name}").read(), expected)
        assert row_counts[layer, name] == len(expected.rows)
    for mart, expected_count in run_reference_query(
        "item_marts_rebuild", merged_dir
    ).rows:
        assert row_counts["marts/item_marts", mart] == expected_count
    segments = get_table("dashboard/segments").read().collect()
    assert sum(segment.customers for segment in segments) == row_counts["gold", "rfm"]

    mtimes_before = get_file_mtimes(work_dir)
    assert_results_equal(raw_to_gold_run(spark, shop, work_dir), report_df)
    assert get_file_mtimes(work_dir) == mtimes_before

    append_files(
        shop,
        landing_records=make_landing_records("items", "new,1,p,s,,1.00,1.00", file=700),
    )
    with pytest.raises(CheckFailed, match="lack a customer"):
        raw_to_gold_run(spark, shop, work_dir, most_incomplete=0.01)
    assert_items_are_merged()
    assert get_table("checks/orphan_reconciliation").commits == 2
    assert get_table("marts/sales_mart").commits == 1


def test_pipeline_writes_only_affected_tables_and_rejects_invalid_load(spark, tmp_path):
    tables = make_paid_orders(*[(f"person{n % 9}", day(n), 1.0 + n) for n in range(30)])
    empty_tables = dict.fromkeys(["order_reviews", "orders_raw", "landing_records"], [])
    shop = append_files(tmp_path / "shop", **tables, **empty_tables)
    work_dir = tmp_path / "work"
    raw_to_gold_run(spark, shop, work_dir)
    assert ("payment_sequential", "int") in read_table(
        spark, work_dir / "silver/order_payments"
    ).dtypes
    assert ("order_item_id", "double") in read_table(
        spark, work_dir / "silver/order_items"
    ).dtypes

    mtimes_before = get_file_mtimes(work_dir)
    append_files(
        shop, landing_records=make_landing_records("items", "o1,2,p,s,,5.00,1.00")
    )
    raw_to_gold_run(spark, shop, work_dir)
    new_paths = {
        path.relative_to(work_dir).parts
        for path in get_file_mtimes(work_dir).keys() - mtimes_before
    }
    assert {path[2] for path in new_paths if path[:2] == ("silver", "staged")} == {
        "order_items"
    }
    assert not {
        path
        for path in new_paths
        if path[0] in ("models", "quarantine") or "rfm" in path
    }
    mart_rows = read_table(spark, work_dir / "marts/sales_mart").collect()
    assert sum(order.total_itens_comprados for order in mart_rows) == 31

    orphan_items = [f"o{n},3,unlisted,s,,5.00,1.00" for n in range(9)]
    append_files(
        shop, landing_records=make_landing_records("items", *orphan_items, file=2)
    )
    with pytest.raises(CheckFailed, match="refused for items_products"):
        raw_to_gold_run(spark, shop, work_dir)
    assert read_table(spark, work_dir / "silver/order_items").count() == 31
    assert read_table(spark, work_dir / "silver/staged/order_items").count() == 40
