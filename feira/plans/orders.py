"""Order-level facts shared by the marts, data quality checks and gold tables.

Items and payments are aggregated to one row per order before any join. Partial aggregation runs
within each task first, so even an order with a third of all rows causes no skew, and an order's
items and payments never fan out. Customers are joined first, in a plain join that Spark can split
if ``customer_id`` is heavily skewed; all joins on ``order_id`` then share a shuffle.

The facts are defined once, with outer joins. Catalyst converts these to inner joins when a job
filters on the flags, and prunes unused measures all the way down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from feira.functions.columns import as_int, alias_columns
from feira.functions.money import sum_cents
from feira.operators.joins import join_lookup, left_join_salting_nulls
from feira.plans.rules import is_customer_purchase
from feira.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from feira.sources.shop import Shop

PURCHASE_TABLES = (ORDERS, CUSTOMERS, PAYMENTS)
ORDER_TABLES = (*PURCHASE_TABLES, ITEMS)

# Predicate for the rows of ``build_order_facts`` that ``get_complete_orders`` returns.
IS_COMPLETE = "(has_customer AND has_items AND has_payments)"


def aggregate_items(items: DataFrame, **extra_measures: Column | str) -> DataFrame:
    """Aggregate items per order: row count, non-null item IDs (``units``) and amount totals."""
    return items.groupBy("order_id").agg(
        *alias_columns(**_item_measures(), **extra_measures)
    )


def category_measures() -> dict[str, Column | str]:
    """Return the item aggregates used to derive a category's revenue and mean price."""
    return {
        "goods": "sum(price)",
        "goods_cents": sum_cents("price"),
        "prices": "count(price)",
    }


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: counts, totals, maximum installments and payment types."""
    return payments.groupBy("order_id").agg(
        *alias_columns(
            payment_rows="count(*)",
            payment_values="count(payment_value)",
            paid="sum(payment_value)",
            paid_cents=sum_cents("payment_value"),
            max_installments="CAST(max(payment_installments) AS bigint)",
            payment_types="sort_array(collect_set(payment_type))",
        )
    )


def join_item_categories(shop: Shop, how: str = "inner") -> DataFrame:
    """Join items to their product category; ``how="left"`` also keeps unmatched items."""
    items, products = shop.tables(ITEMS, PRODUCTS)
    categories = products.select("product_id", "product_category_name")
    return join_lookup(items, categories, "product_id", how)


def join_orders_with_payments(shop: Shop) -> DataFrame:
    """Left join orders to customers and payment totals, adding a match flag for each."""
    orders, customers, payments = shop.tables(*PURCHASE_TABLES)
    flagged_customers = customers.selectExpr(
        "* EXCEPT (customer_zip_code_prefix)", "true AS _matched"
    )
    return (
        left_join_salting_nulls(orders, flagged_customers, "customer_id", "order_id")
        .join(aggregate_payments(payments), "order_id", "left")
        .selectExpr(
            "* EXCEPT (_matched)",
            "_matched IS NOT NULL AS has_customer",
            "payment_rows IS NOT NULL AS has_payments",
        )
    )


def get_paid_orders(shop: Shop) -> DataFrame:
    """Return orders that have a customer and a payment, joined to both."""
    return join_orders_with_payments(shop).filter("has_customer AND has_payments")


def purchases(shop: Shop) -> DataFrame:
    """Return the paid orders that count toward customer metrics."""
    return get_paid_orders(shop).filter(is_customer_purchase())


def build_order_facts(shop: Shop) -> DataFrame:
    """Extend ``join_orders_with_payments`` with item totals and a ``has_items`` flag."""
    *_, items = shop.tables(*ORDER_TABLES)
    orders = join_orders_with_payments(shop).join(
        aggregate_items(items), "order_id", "left"
    )
    return orders.selectExpr("*", "item_rows IS NOT NULL AS has_items")


def get_complete_orders(shop: Shop) -> DataFrame:
    """Return the facts for orders that have a customer, an item and a payment."""
    return build_order_facts(shop).filter(IS_COMPLETE)


def build_order_carts(shop: Shop) -> DataFrame:
    """Build the input to the cart and category marts for every order that has items.

    ``units`` and ``goods_cents`` cover all of an order's items. The ``listed_`` totals cover only
    items found in the products table, and ``by_category`` breaks those down by category.
    """
    items, products = shop.tables(ITEMS, PRODUCTS)
    category_columns = alias_columns(
        categoria_produto="product_category_name", is_listed="true"
    )
    product_lookup = products.select("product_id", *category_columns)
    measures = {
        **_item_measures(),
        **category_measures(),
        "products": "count(DISTINCT product_id)",
    }
    listed_filter = "FILTER (WHERE is_listed)"
    sum_columns = ("units", "goods", "freight", "products")
    category_struct = f"struct(categoria_produto, {', '.join(category_measures())})"
    carts = (
        join_lookup(items, product_lookup, "product_id", "left")
        .groupBy("order_id", "is_listed", "categoria_produto")
        .agg(*alias_columns(**measures))
        .groupBy("order_id")
        .agg(
            *alias_columns(
                units="sum(units)",
                goods_cents="sum(goods_cents)",
                **{
                    f"listed_{name}": f"sum({name}) {listed_filter}"
                    for name in sum_columns
                },
                listed_categories="count(categoria_produto)",
                by_category=f"collect_list({category_struct}) {listed_filter}",
            )
        )
    )
    customer_columns = ("customer_id", "customer_unique_id", "has_customer")
    orders = join_orders_with_payments(shop).select(
        "order_id",
        "status_pedido",
        "data_compra",
        *customer_columns,
        "paid",
        "paid_cents",
        "has_payments",
    )
    return orders.join(carts, "order_id")


def fanout_totals() -> dict[str, Column]:
    """Return the sales mart's totals, reproducing the fan-out of joining items to payments.

    That join repeats each item once per payment and vice versa, so each side's total is multiplied
    by the other side's row count. A side with no rows counts as one row of nulls.
    """
    return {
        "total_itens_comprados": as_int(
            "double(coalesce(units, 0)) * coalesce(payment_rows, 1)"
        ),
        "faturamento_produtos": expr("goods * coalesce(payment_rows, 1)"),
        "custo_frete": expr("freight * coalesce(payment_rows, 1)"),
        "valor_efetivamente_pago": expr("paid * coalesce(item_rows, 1)"),
    }


def _item_measures() -> dict[str, Column | str]:
    return {
        "item_rows": "count(*)",
        "units": "count(order_item_id)",
        "goods": "sum(price)",
        "freight": "sum(freight_value)",
        "goods_cents": sum_cents("price"),
        "freight_cents": sum_cents("freight_value"),
    }
