"""Order-level reconciliation between sources that should match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from feira.functions.columns import alias_columns
from feira.functions.money import sum_cents, to_money, round_cents
from feira.functions.text import to_moment
from feira.operators.frames import get_latest_per_key, union_by_name
from feira.plans.orders import get_complete_orders
from feira.plans.rules import delay_days, delivery_days
from feira.sources.schemas import ITEMS, ORDER_CHANGES, ORDER_TIMESTAMPS, PAYMENTS
from feira.sources.shop import Source, open_shop


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose payments differ from price plus freight, or that lack items or payments.

    Amounts are compared in cents, so the finding holds even if a total overflows the output type.
    """
    items, payments = open_shop(spark, source).tables(ITEMS, PAYMENTS)
    # Treat null amounts as zero, so a total is null only when the order has no rows on that side.
    billed_amounts = items.selectExpr(
        "order_id", "zeroifnull(price) + zeroifnull(freight_value) AS billed"
    )
    paid_amounts = payments.selectExpr("order_id", "zeroifnull(payment_value) AS paid")
    finding_expr = """
        CASE WHEN billed IS NULL THEN 'no_items'
             WHEN paid IS NULL THEN 'no_payments'
             WHEN paid > billed THEN 'overpaid'
             ELSE 'underpaid'
        END"""
    return (
        union_by_name([billed_amounts, paid_amounts])
        .groupBy("order_id")
        .agg(*alias_columns(billed=sum_cents("billed"), paid=sum_cents("paid")))
        .withColumns({"billed": round_cents("billed"), "paid": round_cents("paid")})
        .filter("billed IS DISTINCT FROM paid")
        .select(
            "order_id",
            *alias_columns(
                billed=to_money("billed"),
                paid=to_money("paid"),
                difference=to_money("zeroifnull(paid) - zeroifnull(billed)"),
                finding=finding_expr,
            ),
        )
    )


def sales_mart_layer_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose status or delivery metrics differ between the raw feed and sales mart.

    The raw side is each order's latest change record, uncleaned, as a mart built on the raw layer
    would report it. The result shows which values change when such a mart is retired.
    """
    shop = open_shop(spark, source)
    comparison_columns = {
        "status": "status_pedido",
        "delivery_days": delivery_days(),
        "delay_days": delay_days(),
    }
    comparison_struct = struct(*alias_columns(**comparison_columns))
    raw_orders = (
        get_latest_per_key(
            shop.table(ORDER_CHANGES), ["order_id"], "changed_at", "change_id"
        )
        .withColumns({name: to_moment(col(name)) for name in ORDER_TIMESTAMPS})
        .select("order_id", comparison_struct.alias("raw"))
    )
    return (
        get_complete_orders(shop)
        .select("order_id", comparison_struct.alias("silver"))
        .join(raw_orders, "order_id")
        .filter("raw IS DISTINCT FROM silver")
        .selectExpr(
            "order_id AS id_pedido",
            *[
                f"{layer}.{name} AS {layer}_{name}"
                for name in comparison_columns
                for layer in ("raw", "silver")
            ],
        )
    )
