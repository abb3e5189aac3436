"""Checks for dropped rows and fan-out in joins between the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.columns import alias_columns
from feira.functions.moments import month_label
from feira.operators.frames import count_rows_per_key, union_by_name, unpivot_metrics
from feira.plans.orders import IS_COMPLETE, build_order_facts, get_complete_orders
from feira.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SILVER_TABLES,
)
from feira.sources.shop import Source, open_shop

# Join key -> relation name -> (left table, right table).
_RELATIONS = {
    "customer_id": {"orders_customers": (ORDERS, CUSTOMERS)},
    "order_id": {
        "orders_items": (ORDERS, ITEMS),
        "orders_payments": (ORDERS, PAYMENTS),
        "orders_reviews": (ORDERS, REVIEWS),
    },
    "product_id": {"items_products": (ITEMS, PRODUCTS)},
}


def join_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the left, right, joined and unmatched row counts for each relation.

    Duplicates can mask dropped rows when counts are equal, so ``lossless`` is checked separately.
    No join is executed: each key's joined row count is the product of its left and right counts.
    """
    tables = dict(zip(SILVER_TABLES, open_shop(spark, source).tables(*SILVER_TABLES)))

    def build_metrics(key: str, left: str, right: str) -> dict[str, str]:
        per_key_exprs = {
            "left_rows": left,
            "right_rows": right,
            "joined_rows": f"IF({key} IS NULL, 0, {left} * {right})",
            "left_unmatched": f"IF({key} IS NULL OR {right} = 0, {left}, 0)",
            "right_unmatched": f"IF({key} IS NULL OR {left} = 0, {right}, 0)",
        }
        return {
            name: f"coalesce(sum({expr}), 0)" for name, expr in per_key_exprs.items()
        }

    reports = []
    for key, relations in _RELATIONS.items():
        join_inputs = {
            spec.name: tables[spec] for pair in relations.values() for spec in pair
        }
        metrics = {
            name: build_metrics(key, left.name, right.name)
            for name, (left, right) in relations.items()
        }
        reports.append(
            unpivot_metrics(
                count_rows_per_key(join_inputs, key), metrics, label="relation"
            )
        )
    return union_by_name(reports).selectExpr(
        "*",
        "left_rows = right_rows AND right_rows = joined_rows AS counts_equal",
        "left_unmatched = 0 AND right_unmatched = 0 AS lossless",
    )


def orphan_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row reconciling the sales mart's row count with the total number of orders.

    The per-table orphan counts sum to the gap only if no order is unmatched in more than one
    table, so the distinct orphan count and the overlap are also reported.
    """
    orders = build_order_facts(open_shop(spark, source)).selectExpr(
        "*",
        "int(NOT has_customer) + int(NOT has_items) + int(NOT has_payments) AS lacking",
    )
    gap_expr = f"count(*) - count_if({IS_COMPLETE})"
    return orders.agg(
        *alias_columns(
            total_orders="count(*)",
            mart_orders=f"count_if({IS_COMPLETE})",
            gap=gap_expr,
            without_customer="count_if(NOT has_customer)",
            without_item="count_if(NOT has_items)",
            without_payment="count_if(NOT has_payments)",
            summed_orphans="coalesce(sum(lacking), 0)",
            distinct_orphans="count_if(lacking > 0)",
            multiply_missing="count_if(lacking > 1)",
            sum_explains_gap=f"coalesce(sum(lacking), 0) = {gap_expr}",
        )
    )


def dropped_orders_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and value of orders excluded from the sales mart, by status and cause."""
    return (
        build_order_facts(open_shop(spark, source))
        .filter(f"NOT {IS_COMPLETE}")
        .groupBy(
            "status_pedido",
            *alias_columns(
                no_customer="NOT has_customer",
                no_item="NOT has_items",
                no_payment="NOT has_payments",
            ),
        )
        .agg(
            *alias_columns(
                orders="count(*)",
                goods_value="coalesce(sum(goods), 0)",
                paid_value="coalesce(sum(paid), 0)",
            )
        )
    )


def fan_out_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much item-payment join fan-out inflates the sales mart's totals, by month."""
    return (
        get_complete_orders(open_shop(spark, source))
        .groupBy(*alias_columns(ano_mes=month_label("data_compra")))
        .agg(
            *alias_columns(
                orders="count(*)",
                inflated_orders="count_if(item_rows > 1 OR payment_rows > 1)",
                true_revenue="coalesce(sum(goods), 0)",
                reported_revenue="coalesce(sum(goods * payment_rows), 0)",
                true_paid="coalesce(sum(paid), 0)",
                reported_paid="coalesce(sum(paid * item_rows), 0)",
            )
        )
    )
