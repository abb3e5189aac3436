"""Per-customer feature tables for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.columns import as_int, alias_columns
from feira.functions.money import to_money
from feira.operators.joins import join_lookup
from feira.operators.ranking import with_global_row_number
from feira.plans.orders import (
    ORDER_TABLES,
    join_item_categories,
    aggregate_items,
    purchases,
)
from feira.plans.rules import is_late
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.schemas import PRODUCTS
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import StoredTable

_CATEGORY_COLUMN = "product_category_name"


def customer_category_features(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Return each customer's item counts by category as a sparse vector, and their top category.

    Categories are indexed from 1 in name order, with 0 reserved for unknown. The index is stored
    because model weights cannot be interpreted without it.
    """
    shop = open_shop(spark, source)
    version = shop.version(PRODUCTS)
    category_index = StoredTable(
        resolve_work_folder(spark, work_dir) / "gold/category_numbers"
    ).refresh(lambda: _index_categories(shop.table(PRODUCTS)), version)
    return (
        join_lookup(
            join_item_categories(shop, "left"), category_index, _CATEGORY_COLUMN, "left"
        )
        .groupBy(
            "order_id", _CATEGORY_COLUMN, *alias_columns(number="coalesce(number, 0)")
        )
        .agg(*alias_columns(items="count(*)"))
        .join(purchases(shop), "order_id")
        .groupBy("customer_unique_id", _CATEGORY_COLUMN, "number")
        .agg(*alias_columns(items="sum(items)"))
        # Each customer now has at most one row per category, so the collected list is bounded.
        .groupBy("customer_unique_id")
        .agg(
            *alias_columns(
                vector="sort_array(collect_list(struct(number, items)))",
                top_category=f"max_by({_CATEGORY_COLUMN}, struct(number > 0, items, -number))",
            )
        )
        .selectExpr(
            "customer_unique_id",
            "vector.number AS category_numbers",
            "vector.items AS item_counts",
            "top_category",
        )
    )


def customer_gold_features(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Write one wide row per customer: spend, items, freight, categories, late orders, latest state."""
    shop = open_shop(spark, source)
    table = StoredTable(resolve_work_folder(spark, work_dir) / "gold/customer_features")
    return table.refresh(
        lambda: _build_wide_features(shop), shop.version(*ORDER_TABLES, PRODUCTS)
    )


def _index_categories(products: DataFrame) -> DataFrame:
    categories = products.select(_CATEGORY_COLUMN).dropna().distinct()
    return with_global_row_number(categories, [_CATEGORY_COLUMN], "number").withColumn(
        "number", as_int("number")
    )


def _build_wide_features(shop: Shop) -> DataFrame:
    # Both collected sets are bounded by the number of categories, regardless of purchase volume.
    order_totals = aggregate_items(
        join_item_categories(shop, "left"),
        categories=f"collect_set({_CATEGORY_COLUMN})",
    )

    # Orders are exploded to one row per category, so sum only the first to avoid double counting.
    def sum_over_orders(expr: str) -> str:
        return f"coalesce(sum(IF(place > 0, NULL, {expr})), 0)"

    return (
        purchases(shop)
        .withColumn("late", is_late())
        .join(order_totals, "order_id", "left")
        .selectExpr("*", "posexplode_outer(categories) AS (place, category)")
        .groupBy("customer_unique_id")
        .agg(
            *alias_columns(
                orders=as_int(sum_over_orders("1")),
                paid=to_money(sum_over_orders("paid_cents")),
                max_installments="max(max_installments)",
                items=sum_over_orders("item_rows"),
                goods=to_money(sum_over_orders("goods_cents")),
                freight=to_money(sum_over_orders("freight_cents")),
                categories="size(collect_set(category))",
                late_orders=as_int(sum_over_orders("int(late)")),
                last_state="max_by(customer_state, struct(data_compra, order_id))",
            )
        )
    )
