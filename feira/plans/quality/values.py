"""Checks for schema-valid values that distort the marts: invalid timelines and misspelt labels."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, first

from feira.functions.columns import alias_columns
from feira.functions.text import folded
from feira.operators.frames import union_with_label, unpivot_metrics
from feira.plans.rules import DELIVERED
from feira.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from feira.sources.shop import Source, open_shop

# Order lifecycle events and their timestamp columns, in expected chronological order.
_TIMELINE_COLUMNS = {
    "bought": "data_compra",
    "approved": "data_aprovacao_pagamento",
    "shipped": "data_envio_transportadora",
    "delivered": "data_entrega_cliente",
}

# String columns that the marts use as grouping keys.
_CATEGORICAL_COLUMNS = {
    "status_pedido": ORDERS,
    "customer_city": CUSTOMERS,
    "customer_state": CUSTOMERS,
    "payment_type": PAYMENTS,
    "product_category_name": PRODUCTS,
}


def order_timeline_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders with inconsistent timestamps or status, with one example per check.

    The marts do not validate these values: a delivery before the purchase lowers the mean delivery
    time, and a delivered order without an estimated date is never late. All pairs of timestamps are
    compared, so a null between two events cannot mask a violation.
    """
    has_delivery_time = "data_entrega_cliente IS NOT NULL"
    has_delivered_status = f"lower(trim(status_pedido)) <=> '{DELIVERED}'"
    checks = {
        **{
            f"{b}_before_{a}": f"{_TIMELINE_COLUMNS[b]} < {_TIMELINE_COLUMNS[a]}"
            for a, b in combinations(_TIMELINE_COLUMNS, 2)
        },
        "promised_before_bought": "date(prazo_estimado_entrega) < date(data_compra)",
        "no_purchase_time": "data_compra IS NULL",
        "no_delivery_time": f"{has_delivered_status} AND NOT {has_delivery_time}",
        "no_promised_date": f"{has_delivery_time} AND prazo_estimado_entrega IS NULL",
        "status_not_delivered": f"{has_delivery_time} AND NOT {has_delivered_status}",
        "status_misspelt": f"{has_delivered_status} AND status_pedido <> '{DELIVERED}'",
    }
    metrics = {
        name: {
            "orders": f"count_if({condition})",
            "share": f"try_divide(count_if({condition}), count(*))",
            "example": f"min(order_id) FILTER (WHERE {condition})",
        }
        for name, condition in checks.items()
    }
    return unpivot_metrics(
        open_shop(spark, source).table(ORDERS), metrics, label="fault"
    )


def label_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """List variants of each status, location, payment type or category with its canonical spelling.

    The canonical spelling is the most frequent one. The marts group by the raw string, so variants
    in case, whitespace or accents split its rows into separate groups.
    """
    shop = open_shop(spark, source)
    spelling_counts = {
        column: shop.table(spec).groupBy(col(column).alias("spelling")).count()
        for column, spec in _CATEGORICAL_COLUMNS.items()
    }
    frequency_window = Window.partitionBy("column_name", "label").orderBy(
        desc("count"), "spelling"
    )
    return (
        union_with_label(spelling_counts, "column_name")
        .withColumn("label", folded("spelling"))
        .select(
            "column_name",
            "label",
            "spelling",
            *alias_columns(
                row_count="count",
                usual_spelling=first("spelling").over(frequency_window),
                usual_rows=first("count").over(frequency_window),
            ),
        )
        .filter("spelling <> usual_spelling")
    )
