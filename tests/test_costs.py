"""Read, shuffle and write costs of jobs that persist data, with auto-broadcast joins disabled."""

import re

import pytest

from feira import read_table, streaming
from feira.jobs import JOBS
from feira.operators import joins
from feira.plans import marts
from feira.plans.publishing.silver import merge_feeds
from feira.sources.folders import Folder
from feira.sources.schemas import ITEMS
from feira.sources.shop import open_shop
from tests.support.running import logged_work, get_physical_plan
from tests.support.shops import (
    STREAMED_TABLES,
    day,
    make_landing_records,
    make_paid_orders,
    write_shop,
)

NUM_ORDERS = 3000

INCREMENTAL_INPUTS = {
    **STREAMED_TABLES,
    "orders_silver_upsert": ["orders_raw"],
    "sales_mart_incremental_refresh": ["orders_raw"],
    "items_silver_merge": ["landing_records"],
}


def change(change_id, purchased_at):
    keys = {
        "change_id": change_id,
        "order_id": f"o{change_id}",
        "customer_id": f"c{change_id}",
    }
    timestamps = dict.fromkeys(["changed_at", "loaded_at"], day(400, minutes=change_id))
    return {**keys, **timestamps, "data_compra": str(purchased_at)}


def make_large_shop():
    ids = range(NUM_ORDERS)
    records = [
        make_landing_records("items", f"o{n},2,p,s,,1.00,1.00", file=n)[0] for n in ids
    ]
    return {
        **make_paid_orders(*[(f"person{n % 500}", day(n // 10), 1.0) for n in ids]),
        "order_reviews": [{"review_id": f"r{n}", "order_id": f"o{n}"} for n in ids],
        "orders_raw": [change(n, day(n // 10)) for n in ids],
        "landing_records": records,
    }


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return new_session


def test_incremental_inputs_cover_all_streaming_jobs():
    assert set(streaming.__all__) <= set(INCREMENTAL_INPUTS)


def test_sales_mart_month_filter_prunes_partitions(session, tmp_path):
    shop = write_shop(tmp_path / "shop", **make_large_shop())
    february_df = marts.sales_mart_build(session, shop, tmp_path, months=["2017-02"])
    assert re.search(
        r"PartitionFilters: \[[^\]]*_partition", get_physical_plan(february_df)
    )
    with logged_work(session, tmp_path / "log") as metrics:
        assert len(february_df.collect()) == 280
    assert metrics.read == 280


def test_item_marts_share_joins_and_scans(session, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    tables = make_paid_orders(*[("ana", day(n), 1.0 + n) for n in range(10)])
    shop = write_shop(
        tmp_path / "shop", **tables | {"order_items": tables["order_items"] * 1000}
    )
    with logged_work(session, tmp_path / "log") as metrics:
        marts.item_marts_rebuild(session, shop, tmp_path)
    join_nodes = [node for node in metrics.nodes if "Join" in node]
    assert sum("product_id" in node for node in join_nodes) == 1
    assert sum("customer_id" in node for node in join_nodes) == 1
    assert metrics.read // 10_000 <= 6


def test_initial_merge_shuffles_only_rows_matching_feed_keys(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    tables = make_large_shop()
    tables["landing_records"] = tables["landing_records"][:100]
    shop = open_shop(session, write_shop(tmp_path / "shop", **tables))
    with logged_work(session, tmp_path / "log") as metrics:
        (items,) = merge_feeds(
            shop, Folder(session, tmp_path), [ITEMS], typed=True
        ).values()
    assert metrics.shuffled < NUM_ORDERS / 3
    assert dict(items.read().groupBy("origin").count().collect()) == {
        "kept": NUM_ORDERS,
        "added": 100,
    }


def measure_shuffle_per_order(session, base_dir, job_name):
    tables = make_large_shop()
    feeds = {name: tables[name][:5] for name in ("orders_raw", "landing_records")}
    shop = write_shop(base_dir / "shop", **tables | feeds)
    with logged_work(session, base_dir / "log") as metrics:
        JOBS[job_name](session, shop).collect()
    return metrics.shuffled / NUM_ORDERS


def test_live_views_share_joins(session, tmp_path):
    assert measure_shuffle_per_order(session, tmp_path, "catalog_live_views") < 15


def test_duplicate_key_report_shuffles_only_hashes_for_unique_keys(session, tmp_path):
    assert measure_shuffle_per_order(session, tmp_path, "repeated_keys_report") < 5


def test_incomplete_orders_are_aggregated_once_per_batch(session, tmp_path):
    assert measure_shuffle_per_order(session, tmp_path, "stream_incomplete_orders") < 7


def test_sales_mart_write_adds_no_shuffle_after_join(session, tmp_path):
    assert measure_shuffle_per_order(session, tmp_path, "sales_mart_build") < 5.5


def test_payments_join_orders_and_history_in_one_shuffle(session, tmp_path):
    assert measure_shuffle_per_order(session, tmp_path, "stream_customer_rfm") < 7
