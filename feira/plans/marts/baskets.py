"""Basket marts: basket sizes, per-order totals and per-customer cart profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from feira.functions.columns import as_int, alias_columns
from feira.functions.money import percent, ratio, to_money
from feira.plans.orders import (
    join_item_categories,
    aggregate_items,
    join_orders_with_payments,
)
from feira.plans.rules import is_valid_sale
from feira.sources.schemas import CUSTOMERS, ITEMS, ORDERS
from feira.sources.shop import Shop, Source, open_shop

# Cart-size labels displayed in reports.
SINGLE_ITEM_CART = "1. Carrinho Unitário (1 Item)"
MULTI_ITEM_CART = "2. Carrinho Múltiplo (2 a 3 Itens)"
LARGE_CART = "3. Carrinho Volumoso (+3 Itens)"


def compute_basket_sizes(shop: Shop) -> DataFrame:
    """Return the number of item rows per order as ``size``."""
    return (
        shop.table(ITEMS)
        .groupBy("order_id")
        .agg(*alias_columns(size="count(*)"))
        .select("size")
    )


def basket_size_distribution(
    spark: SparkSession, source: Source, *, wide_counts: bool = False
) -> DataFrame:
    """Return the count and percentage of orders for each basket size."""
    size_counts_df = (
        compute_basket_sizes(open_shop(spark, source)).groupBy("size").count()
    )
    total_orders = size_counts_df.agg(F.sum("count")).scalar()
    return size_counts_df.withColumn("all_orders", total_orders).select(
        *alias_columns(
            quantidade_itens=as_int("size", wide_counts),
            quantidade_pedidos=as_int("count", wide_counts),
            percentual=percent("count", "all_orders"),
        )
    )


def basket_size_summary(
    spark: SparkSession, source: Source, *, wide_counts: bool = False
) -> DataFrame:
    """Summarize basket sizes in one row: mean, range and share of multi-item orders."""
    multi_item_count = "count_if(size > 1)"
    return compute_basket_sizes(open_shop(spark, source)).agg(
        *alias_columns(
            total_pedidos=as_int("count(*)", wide_counts),
            media_itens_por_pedido=ratio("sum(size)", "count(*)"),
            menor_carrinho=as_int("min(size)", wide_counts),
            maior_carrinho=as_int("max(size)", wide_counts),
            pedidos_multiplos_itens=as_int(multi_item_count, wide_counts),
            percentual_multiplos_itens=percent(multi_item_count, "count(*)"),
        )
    )


def order_multi_item(spark: SparkSession, source: Source) -> DataFrame:
    """Return item counts, product counts and totals per paid order, flagging multi-item orders.

    Only items of catalogued products count, and joining items to payments causes no fan-out.
    """
    shop = open_shop(spark, source)
    return order_multi_item_of(
        _build_cart_totals(shop, products="count(DISTINCT product_id)")
    )


def order_multi_item_of(carts: DataFrame) -> DataFrame:
    """Compute ``order_multi_item`` from the output of ``build_order_carts``."""
    return _filter_paid_carts(carts).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "status_pedido",
        "data_compra",
        *alias_columns(
            total_items="units",
            unique_products="products",
            total_produtos="coalesce(goods, 0)",
            total_frete="coalesce(freight, 0)",
            valor_total_gasto="coalesce(paid, 0)",
            has_multiple_items="units > 1",
        ),
    )


def cart_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each customer's valid, paid orders: items, categories, mean spend and size label.

    Distinct categories are counted per order and then summed, so one in two orders counts twice.
    """
    # Category cardinality is low, so use collect_set to avoid the shuffle of a distinct count.
    category_count = "bigint(size(collect_set(product_category_name)))"
    return cart_profile_of(
        _build_cart_totals(open_shop(spark, source), categories=category_count)
    )


def cart_profile_of(carts: DataFrame) -> DataFrame:
    """Compute ``cart_profile`` from the output of ``build_order_carts``."""
    label = (
        when(expr("sum(units) = count(*)"), SINGLE_ITEM_CART)
        .when(
            expr("sum(units) > count(*) AND sum(units) <= 3 * count(*)"),
            MULTI_ITEM_CART,
        )
        .otherwise(LARGE_CART)
    )
    mean_spend = to_money("sum(paid_cents)", per="count(*)", half_even=True)
    return (
        _filter_paid_carts(carts)
        .filter(is_valid_sale())
        .groupBy("customer_unique_id")
        .agg(
            *alias_columns(
                total_pedidos="count(*)",
                total_itens_comprados="sum(units)",
                total_categorias_exploradas="sum(categories)",
                media_itens_por_pedido=ratio("sum(units)", "count(*)"),
                ticket_medio_cliente=mean_spend.cast("double"),
                padrao_comportamental_carrinho=label,
            )
        )
    )


def cart_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's mean cart size and goods value across paid and unpaid orders."""
    orders_df, customers_df, items_df = open_shop(spark, source).tables(
        ORDERS, CUSTOMERS, ITEMS
    )
    joined_df = orders_df.join(customers_df, "customer_id").withColumn(
        "has_customer", lit(True)
    )
    return cart_average_of(joined_df.join(aggregate_items(items_df), "order_id"))


def cart_average_of(carts: DataFrame) -> DataFrame:
    """Compute ``cart_average`` from the output of ``build_order_carts``."""
    return (
        carts.filter("has_customer")
        .groupBy("customer_unique_id")
        .agg(
            *alias_columns(
                total_pedidos="count(*)",
                total_itens="sum(units)",
                media_itens_por_pedido=ratio("sum(units)", "count(*)"),
                ticket_medio=to_money("sum(goods_cents)", per="count(*)"),
            )
        )
    )


def _build_cart_totals(shop: Shop, **measures: str) -> DataFrame:
    """Build one mart's subset of ``build_order_carts``: catalogued item totals and ``measures``."""
    totals_df = aggregate_items(join_item_categories(shop), **measures)
    prefixed_df = totals_df.toDF(
        "order_id", *[f"listed_{name}" for name in totals_df.columns[1:]]
    )
    return join_orders_with_payments(shop).join(prefixed_df, "order_id")


def _filter_paid_carts(carts: DataFrame) -> DataFrame:
    """Return orders that have a customer, a payment and catalogued items, with the item totals."""
    paid_df = carts.filter(
        "has_customer AND has_payments AND listed_units IS NOT NULL"
    ).drop("units")
    return paid_df.toDF(*[name.removeprefix("listed_") for name in paid_df.columns])
