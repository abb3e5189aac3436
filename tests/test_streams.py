"""Test streaming jobs across multiple runs with out-of-order input."""

import random
from datetime import datetime

import pytest

from feira import read_table, streaming
from feira.__main__ import main
from feira.errors import CheckFailed
from feira.jobs import JOBS
from feira.operators import joins
from tests.support.awkward import awkward_tables
from tests.support.compare import Result, assert_results_equal, run_reference_query
from tests.support.running import side_by_side
from tests.support.shops import (
    STREAMED_TABLES,
    day,
    append_files,
    make_paid_orders,
    write_shop,
)


@pytest.fixture(scope="module")
def two_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_job_twice(job):
        """Return (actual, expected) after a large file, then after another large and a small one."""
        shop = root / job / "shop"
        tables = dict(awkward_tables())
        results = []
        streamed_rows = {name: list(tables.pop(name)) for name in STREAMED_TABLES[job]}
        for rows in streamed_rows.values():
            random.Random(0).shuffle(rows)
        append_files(shop, **tables)
        for file_slices in ([slice(50, None, 2)], [slice(51, None, 2), slice(50)]):
            for file_slice in file_slices:
                append_files(
                    shop,
                    **{name: rows[file_slice] for name, rows in streamed_rows.items()},
                )
            results.append(
                (
                    Result.of(JOBS[job](spark, shop, root / job)),
                    run_reference_query(job, shop),
                )
            )
        return results

    with side_by_side(
        request, test_each_run_takes_in_the_new_files, run_job_twice
    ) as get_results:
        yield get_results


@pytest.mark.parametrize("job", streaming.__all__)
def test_each_run_takes_in_the_new_files(two_runs, job):
    for actual, expected in two_runs(job=job):
        assert_results_equal(actual, expected)


@pytest.mark.parametrize(
    "job", ["stream_category_revenue", "stream_customer_rfm", "stream_delay_impact"]
)
def test_batches_too_large_to_broadcast_match_reference_sql(
    spark, shops, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_results_equal(
        JOBS[job](spark, shops["awkward"]), run_reference_query(job, shops["awkward"])
    )


def test_cli_streams_from_catalog_table(spark, shops, tmp_path):
    reviews_df = spark.read.parquet(str(shops["awkward"] / "order_reviews.parquet"))
    spark.sql("CREATE NAMESPACE followed")
    for batch in range(3):
        batch_df = reviews_df.filter(f"pmod(hash(review_id, updated_at), 2) = {batch}")
        batch_df.write.saveAsTable("followed.order_reviews", mode="append")
        main(
            [
                "run",
                "stream_reviews_upsert",
                "--namespace",
                "followed",
                "--work",
                str(tmp_path),
            ]
        )
    current_df = read_table(spark, tmp_path / "streams/reviews/current")
    assert_results_equal(
        current_df, run_reference_query("stream_reviews_upsert", shops["awkward"])
    )


def test_detects_duplicates_dated_in_julian_gregorian_gap(spark, tmp_path):
    loaded_at = datetime(1582, 10, 10)
    change = {"change_id": 1, "changed_at": loaded_at, "loaded_at": loaded_at}
    shop = write_shop(tmp_path, orders_raw=[change] * 3)
    assert streaming.stream_feed_quality(spark, shop).first()[:3] == (
        loaded_at.date(),
        3,
        1,
    )


def test_inactivity_raises_alert_and_late_order_retracts_it(spark, tmp_path):
    vip_orders = [("ana", day(n), 1.0) for n in range(5)]
    tables = make_paid_orders(
        *vip_orders, ("bia", day(93), 1.0), ("bia", day(94), 1.0), ("ana", day(50), 1.0)
    )
    orders = tables.pop("orders_silver")
    shop = tmp_path / "shop"
    append_files(shop, **tables)

    def ingest_and_collect_alerts(new_orders):
        append_files(shop, orders_silver=new_orders)
        return streaming.stream_vip_silence_alerts(spark, shop, tmp_path).collect()

    assert ingest_and_collect_alerts(orders[:6]) == []
    assert ingest_and_collect_alerts(orders[6:7]) == [("ana", day(4), 5, day(94), None)]
    assert ingest_and_collect_alerts(orders[7:]) == []


def test_single_file_source_replays_in_batches_and_fails_if_modified(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop", **make_paid_orders(*[("ana", day(0), 1.0)] * 6)
    )
    assert streaming.stream_orders_by_hour_state(spark, shop, tmp_path).first() == (
        day(0),
        None,
        6,
    )
    assert len(list(tmp_path.glob("streams/*/checkpoint/commits/[0-9]"))) == 3
    write_shop(shop)
    with pytest.raises(CheckFailed, match="has changed"):
        streaming.stream_orders_by_hour_state(spark, shop, tmp_path)
