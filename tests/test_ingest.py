"""Tests for loads, merges and ingestion. All records are synthetic, many deliberately invalid."""

import random

import pytest

from feira import read_table
from feira.errors import CheckFailed
from feira.operators.frames import create_small_dataframe
from feira.plans import ingest, marts
from feira.plans.ingest import feeds
from feira.plans.ingest.backlog import get_pending_batches
from feira.plans.ingest.intake import Intake
from feira.plans.ingest.merges import MergedOrders, MergedTable
from feira.sources.folders import Folder
from feira.sources.shop import open_shop
from feira.sources.tables import StoredTable
from tests.support.awkward import awkward_tables
from tests.support.compare import assert_results_equal, run_reference_query
from tests.support.running import get_file_mtimes
from tests.support.shops import (
    day,
    append_files,
    make_landing_records,
    make_paid_orders,
    write_shop,
)

PAYMENTS = [
    *make_landing_records(
        "payments",
        "order_id,payment_sequential,payment_type,payment_installments,payment_value",
        "a,1,voucher,1,10.00",
        " B ,1,voucher,1,20.00",
    ),
    *make_landing_records(
        "payments",
        "A,1,voucher,1,11.00",
        'b,1,voucher,1,"21,00"',
        "b,1,voucher",
        'b,1,vou"cher,1,22.00',
        ",1,voucher,1,23.00",
        None,
        file=2,
    ),
]


def test_load_keeps_latest_valid_record_and_quarantines_invalid_records(
    spark, tmp_path
):
    shop = write_shop(tmp_path / "shop", landing_records=PAYMENTS)
    work_dir = tmp_path / "work"
    silver_df = ingest.payments_csv_to_silver(spark, shop, work_dir)
    assert dict(silver_df.select("order_id", "payment_value").collect()) == {
        "a": 11,
        "b": 20,
    }
    quarantine_df = read_table(spark, work_dir / "loads/order_payments/quarantine")
    assert [(row.file_name, row.reason) for row in sorted(quarantine_df.collect())] == [
        ("payments-2.csv", "payment_value does not convert"),
        ("payments-2.csv", "3 fields, not 5"),
        ("payments-2.csv", "the quoting is broken"),
        ("payments-2.csv", "order_id is missing"),
        ("payments-2.csv", "the record is null"),
    ]
    mtimes_before = get_file_mtimes(work_dir)
    assert_results_equal(
        ingest.payments_csv_to_silver(spark, shop, work_dir), silver_df
    )
    assert get_file_mtimes(work_dir) == mtimes_before


def test_load_is_not_published_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_rejects = feeds.Feed.rejects
    monkeypatch.setattr(
        feeds.Feed, "rejects", lambda feed, df: original_rejects(feed, df).limit(1)
    )
    shop = write_shop(tmp_path / "shop", landing_records=PAYMENTS)
    with pytest.raises(CheckFailed, match="read 9 rows"):
        ingest.payments_csv_to_silver(spark, shop, tmp_path)
    assert not StoredTable(
        Folder(spark, tmp_path / "loads/order_payments/silver")
    ).exists()


@pytest.mark.parametrize("job", ["orders_silver_upsert", "items_silver_merge"])
def test_merge_is_idempotent_and_independent_of_batching(spark, shops, tmp_path, job):
    shop = open_shop(spark, shops["awkward"])
    work_dir = Folder(spark, tmp_path)
    if job == "orders_silver_upsert":
        feed = feeds.ORDER_FEED
        target = MergedOrders(shop, work_dir)
    else:
        feed = feeds.ITEM_EXPORT
        target = MergedTable(shop, feeds.ITEM_EXPORT, work_dir)
    for batch_filter in ("% 3 = 2", "% 3 < 2", "% 2 = 0"):
        target.apply(
            feed.rows(shop).filter(f"{feed.sequence} {batch_filter}"), batch_filter
        )
    assert_results_equal(target.read(), run_reference_query(job, shops["awkward"]))
    assert_results_equal(
        target.quarantine.read(), feed.rejects(feed.screen(feed.rows(shop))).distinct()
    )


def test_pending_batches_contain_only_new_rows_unless_a_row_is_backdated(spark):
    feed_rows, applied_batches = [], []

    def append_and_get_pending_ids(*new_rows):
        feed_rows.extend((row_id, day(load_day)) for row_id, load_day in new_rows)
        feed_df = create_small_dataframe(
            spark, feed_rows, "id bigint, loaded_at timestamp_ntz"
        )
        batches = get_pending_batches(feed_df, "id", applied_batches, count=2)
        applied_batches.extend(batches)
        return [sorted(row.id for row in batch.collect()) for batch in batches.values()]

    assert append_and_get_pending_ids((1, 0), (2, 1), (3, 9)) == [[1, 2], [3]]
    assert append_and_get_pending_ids() == []
    assert append_and_get_pending_ids((4, 10), (5, 12)) == [[4], [5]]
    assert append_and_get_pending_ids((6, 12), (6, 12)) == [[1, 2, 3, 4, 5, 6, 6], []]
    assert append_and_get_pending_ids() == []


def test_stale_review_does_not_overwrite_newer_silver_record(spark, tmp_path):
    reviews = [
        {
            "review_id": review_id,
            "order_id": "o",
            "review_score": 5,
            "updated_at": updated_at,
        }
        for review_id, updated_at in (("older", day(1)), ("newer", day(9)))
    ]
    records = [
        f"{review_id},o,1,,,,,,2017-01-05 00:00:00-03:00"
        for review_id in ("older", "newer")
    ]
    tables = {
        "order_reviews": reviews,
        "landing_records": make_landing_records("reviews", *records),
    }
    shop = open_shop(spark, write_shop(tmp_path / "shop", **tables))
    target = MergedTable(shop, feeds.REVIEW_EXPORT, Folder(spark, tmp_path))
    target.apply(feeds.REVIEW_EXPORT.rows(shop), "all")
    scores_df = target.read().select("review_id", "review_score")
    assert dict(scores_df.collect()) == {"older": 1, "newer": 5}


def test_files_are_ingested_exactly_once_across_runs(spark, shops, tmp_path):
    records = awkward_tables()["landing_records"]
    shop = tmp_path / "shop"
    work_dir = tmp_path / "work"
    file_names = sorted({record["file_name"] for record in records})
    for batch_files in (random.Random(0).sample(file_names, 4), file_names):
        append_files(
            shop, landing_records=[r for r in records if r["file_name"] in batch_files]
        )
        audit_df = ingest.landing_file_audit(spark, shop, work_dir)
    expected = run_reference_query("landing_file_audit", shops["awkward"])
    assert_results_equal(audit_df, expected)
    items_df = Intake(Folder(spark, work_dir)).bronze("items")
    assert items_df.count() == sum(
        row.wellformed for row in expected.rows if row.dataset == "items"
    )
    rejected_df = spark.read.parquet(str(work_dir / "intake/set_aside"))
    assert rejected_df.count() == sum(
        row.records - row.wellformed for row in expected.rows
    )
    mtimes_before = get_file_mtimes(work_dir)
    ingest.landing_file_audit(spark, shop, work_dir)
    assert get_file_mtimes(work_dir) == mtimes_before


def test_late_arriving_change_does_not_restore_order_deleted_from_mart(spark, tmp_path):
    def make_change(change_id, customer_id, change_day, load_day):
        timestamps = {
            "changed_at": day(change_day),
            "loaded_at": day(load_day),
            "data_compra": str(day(0)),
        }
        return {
            "change_id": change_id,
            "order_id": "o0",
            "customer_id": customer_id,
            **timestamps,
        }

    tables = make_paid_orders(("ana", day(0), 1.0), ("bia", day(0), 2.0))
    changes = [
        make_change(2, "unknown", change_day=5, load_day=5),
        make_change(1, "c0", change_day=4, load_day=9),
    ]
    shop = write_shop(tmp_path, **tables, orders_raw=changes)
    mart_df = marts.sales_mart_incremental_refresh(spark, shop)
    assert [row.id_pedido for row in mart_df.collect()] == ["o1"]
