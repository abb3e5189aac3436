"""Tests for data quality checks. All keys are synthetic and deliberately corrupted."""

import csv
from decimal import Decimal

from feira import Shop, read_table
from feira.operators.frames import create_small_dataframe
from feira.plans import quality
from feira.sources.schemas import SILVER_TABLES
from feira.sources.shop import open_shop
from tests.support.shops import day, make_paid_orders, write_shop


def test_detects_unmatched_rows_when_counts_are_equal(spark, tmp_path):
    tables = make_paid_orders(("ana", day(0), 1.0), ("bia", day(0), 1.0))
    tables["order_items"] = tables["order_items"][:1] * 2
    report_df = quality.join_completeness(spark, write_shop(tmp_path, **tables))
    join_stats = report_df.filter("relation = 'orders_items'").first()
    assert (
        join_stats.counts_equal,
        join_stats.lossless,
        join_stats.left_unmatched,
    ) == (True, False, 1)


def test_order_missing_items_and_payments_counts_as_one_orphan(spark, tmp_path):
    tables = make_paid_orders(("ana", day(0), 1.0), ("bia", day(0), 1.0))
    del tables["order_items"][0], tables["order_payments"][0]
    report = quality.orphan_reconciliation(
        spark, write_shop(tmp_path, **tables)
    ).first()
    assert (report.gap, report.summed_orphans, report.distinct_orphans) == (1, 2, 1)
    assert not report.sum_explains_gap


def test_orphan_key_is_repaired_only_when_match_is_unique(spark, tmp_path):
    prefix = "0123456789abcdef"
    orders = [{"order_id": prefix + suffix} for suffix in ("aaaa", "aabb")]
    orphan_keys = [
        f" {prefix}aaaa",
        f"{prefix}AABB",
        f"{prefix}aab",
        f"{prefix}aa",
        prefix[:15],
    ]
    items = [{"order_id": key} for key in orphan_keys]
    shop = write_shop(tmp_path, orders_silver=orders, order_items=items)
    repairs = {
        row.orphan_key: row[3:]
        for row in quality.orphan_key_repair(spark, shop).collect()
    }
    assert [repairs[key] for key in orphan_keys] == [
        ("spaces", 1, f"{prefix}aaaa"),
        ("case", 1, f"{prefix}aabb"),
        ("truncated", 1, f"{prefix}aabb"),
        ("truncated", 2, None),
        ("unknown", 0, None),
    ]


def test_key_repair_recovers_customer_dropped_by_padded_payment_key(spark, tmp_path):
    tables = make_paid_orders(("ana", day(0), 9.9), ("bia", day(0), 1.0))
    tables["order_payments"][0]["order_id"] = "O0 "
    shop = write_shop(tmp_path, **tables)
    amount = Decimal("9.90")
    assert quality.customer_history_loss(spark, shop).collect() == [
        ("ana", 0, 1, 0, amount, True)
    ]
    recovered = quality.recovered_orders(spark, shop).collect()
    assert recovered == [("o0", "delivered", False, False, True, amount, amount)]


def test_counts_values_lost_or_altered_by_cast_to_target_type(spark, shops):
    empty_shop = open_shop(spark, shops["empty"])
    table_dfs = {spec.name: empty_shop.table(spec) for spec in SILVER_TABLES}
    table_dfs["order_payments"] = create_small_dataframe(
        spark,
        [("1", 1.0), ("01", 2.5), ("one", 3e9), (None, None)],
        "payment_sequential string, payment_installments double",
    )
    report_df = quality.silver_type_conformance(spark, Shop(spark, table_dfs)).filter(
        "NOT safe"
    )
    assert sorted(report_df.select("column_name", "lost", "altered").collect()) == [
        ("payment_installments", 1, 1),
        ("payment_sequential", 1, 1),
    ]


def test_type_inventory_exports_single_sorted_csv_with_header(spark, shops, tmp_path):
    inventory_df = quality.type_inventory_export(spark, shops["empty"], tmp_path)
    (csv_path,) = tmp_path.rglob("*.csv")
    header, *rows = csv.reader(csv_path.read_text().splitlines())
    assert header == inventory_df.columns
    assert len(rows) == sum(len(spec.columns) for spec in SILVER_TABLES)
    assert rows == sorted(rows)


def test_numeric_profile_preserves_earlier_snapshots(spark, shops, tmp_path):
    for _ in range(2):
        assert quality.numeric_profile(spark, shops["empty"], tmp_path).count() == 13
    history_df = read_table(spark, tmp_path / "checks/numeric_profiles")
    assert [
        row["count"] for row in history_df.groupBy("taken_at").count().collect()
    ] == [13, 13]
