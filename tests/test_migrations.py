"""Tests that type migrations are published only if they are lossless."""

import pytest
from pyspark.sql.functions import lit

from feira import Shop, read_table
from feira.errors import SchemaMismatch
from feira.plans import migrations
from feira.plans.marts.catalogue import ITEM_MARTS, get_dependent_item_marts
from feira.plans.migrations.changes import (
    ITEM_TYPE_CHANGES,
    PAYMENT_TYPE_CHANGES,
    PRODUCT_TYPE_CHANGES,
)
from feira.sources.schemas import ITEMS, PAYMENTS, PRODUCTS
from feira.sources.shop import open_shop
from tests.support.compare import assert_results_equal, run_reference_query
from tests.support.running import get_file_mtimes
from tests.support.shops import write_shop


def get_published_type(spark, work_dir, spec, columns):
    """Return the single data type shared by ``columns`` in the published table."""
    published_df = read_table(spark, work_dir / "migrations" / spec.name / "in_force")
    (data_type,) = {dtype for name, dtype in published_df.dtypes if name in columns}
    return data_type


def test_items_type_migration_preserves_mart_results(spark, shops, tmp_path):
    shop = shops["awkward"]
    marts_dir = tmp_path / "marts/item_marts"
    input_mtimes = get_file_mtimes(shop)
    migrations.items_type_migration(spark, shop, tmp_path)
    assert get_published_type(spark, tmp_path, ITEMS, ITEM_TYPE_CHANGES) == "double"
    assert ("order_item_id", "double") in read_table(
        spark, marts_dir / "item_outliers"
    ).dtypes
    for mart in ITEM_MARTS[1:]:
        assert_results_equal(
            read_table(spark, marts_dir / mart.name),
            run_reference_query(mart.name, shop),
        )
    assert get_file_mtimes(shop) == input_mtimes


def test_dependent_marts_include_only_those_using_the_columns():
    assert [mart.name for mart in get_dependent_item_marts(["seller_id"])] == [
        "item_outliers"
    ]
    assert get_dependent_item_marts(ITEM_TYPE_CHANGES) == list(ITEM_MARTS)


@pytest.mark.parametrize(
    ("number", "lost", "kind"), [(2**31 - 1, 0, "int"), (2**31, 1, "bigint")]
)
def test_payment_counts_are_downcast_only_without_overflow(
    spark, tmp_path, number, lost, kind
):
    payments = [{"order_id": "o", "payment_sequential": number}, {"order_id": "o"}]
    shop = write_shop(tmp_path / "shop", order_payments=payments)
    report_df = migrations.payments_type_migration(spark, shop, tmp_path)
    assert {row.published for row in report_df.collect()} == {not lost}
    assert get_published_type(spark, tmp_path, PAYMENTS, PAYMENT_TYPE_CHANGES) == kind
    (lost_values_path,) = tmp_path.glob("migrations/order_payments/*/lost_values")
    assert read_table(spark, lost_values_path).count() == lost


@pytest.mark.parametrize(
    ("weight", "kind"), [(9, "int"), (2**40, "double"), (2**53 + 1, "bigint")]
)
def test_round_trip_publishes_last_lossless_stage(spark, tmp_path, weight, kind):
    products = [{"product_id": "p", "product_weight_g": weight}]
    shop = write_shop(tmp_path / "shop", products_silver=products)
    migrations.products_type_round_trip(spark, shop, tmp_path)
    assert get_published_type(spark, tmp_path, PRODUCTS, PRODUCT_TYPE_CHANGES) == kind


def test_unexpected_source_type_aborts_migration(spark, shops, tmp_path):
    payments_df = open_shop(spark, shops["empty"]).table(PAYMENTS)
    shop = Shop(
        spark, {PAYMENTS.name: payments_df.withColumn("payment_sequential", lit("1"))}
    )
    with pytest.raises(SchemaMismatch, match="payment_sequential is string"):
        migrations.payments_type_migration(spark, shop, tmp_path)
    assert not get_file_mtimes(tmp_path)
