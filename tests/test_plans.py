"""Tests for physical plan properties that affect performance on large tables."""

import inspect
import re

import pytest

from feira import Shop
from feira.jobs import JOBS
from feira.operators import joins
from feira.plans import gold, marts
from feira.plans.marts.catalogue import MARTS
from feira.sources.schemas import PRODUCTS, SILVER_TABLES
from feira.sources.shop import open_shop
from tests.support.running import get_physical_plan, side_by_side

VIEWS = [
    name
    for name, job in JOBS.items()
    if "work_dir" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def shop(spark, shops):
    """Open the tables with automatic broadcast joins disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return open_shop(session, shops["awkward"])


@pytest.fixture(scope="module")
def plan_of(request, shop):
    def explain_job(job):
        return get_physical_plan(JOBS[job](shop.spark, shop))

    with side_by_side(
        request, test_no_pairs_no_python_and_no_table_in_one_task, explain_job
    ) as get_plan:
        yield get_plan


def get_scanned_columns(plan, table):
    schemas = re.findall(rf"{table}\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


@pytest.mark.parametrize("job", VIEWS)
def test_no_pairs_no_python_and_no_table_in_one_task(plan_of, job):
    plan = plan_of(job=job)
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas", plan)
    for single_partition_input in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in single_partition_input


@pytest.mark.parametrize("name", MARTS)
def test_mart_scans_only_declared_item_columns(shop, name):
    plan = get_physical_plan(MARTS[name].view(shop))
    assert get_scanned_columns(plan, "order_items") - {"order_id"} == set(
        MARTS[name].item_columns
    )


def test_sales_mart_shuffles_orders_twice_and_other_tables_once(shop):
    plan = get_physical_plan(marts.sales_analytics(shop.spark, shop))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\(|_right_)?(\w+)#", plan
    )
    assert sorted(shuffle_keys) == ["customer_id"] * 2 + ["order_id"] * 3
    assert "LeftOuter" not in plan


@pytest.mark.parametrize(
    ("job", "tables"), [(marts.category_revenue, 2), (marts.cart_profile, 3)]
)
def test_product_join_adds_no_extra_order_id_shuffle(shop, monkeypatch, job, tables):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    plan = get_physical_plan(job(shop.spark, shop))
    assert plan.count("Exchange hashpartitioning(order_id") == tables


@pytest.mark.parametrize(
    "job", [marts.category_revenue, gold.customer_category_features]
)
def test_products_of_unknown_size_are_not_broadcast(shop, job):
    table_dfs = {spec.name: shop.table(spec) for spec in SILVER_TABLES}
    table_dfs[PRODUCTS.name] = shop.spark.createDataFrame(
        table_dfs[PRODUCTS.name].toArrow()
    )
    plan = get_physical_plan(job(shop.spark, Shop(shop.spark, table_dfs)))
    assert "SortMergeJoin [product_id" in plan


def test_filters_are_pushed_down_to_parquet_scan(shop):
    revenue_plan = get_physical_plan(marts.category_revenue(shop.spark, shop))
    assert "EqualTo(status_pedido,delivered)" in revenue_plan
    assert get_scanned_columns(revenue_plan, "orders_silver") == {
        "order_id",
        "status_pedido",
    }
    assert "GreaterThan(price," in get_physical_plan(
        marts.item_outliers(shop.spark, shop)
    )
