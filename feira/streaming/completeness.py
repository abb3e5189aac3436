"""Streaming completeness check for orders and their related records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.columns import alias_columns
from feira.operators.frames import union_by_name
from feira.operators.joins import left_join_salting_nulls
from feira.session import run_concurrently
from feira.sources.folders import WorkDir
from feira.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from feira.sources.shop import Source
from feira.sources.tables import TOMBSTONE_COLUMN, partition_by_bucket
from feira.streaming.runner import StreamJob
from feira.streaming.totals import Batch


def stream_incomplete_orders(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Track orders that are missing their order row, customer, items or payment.

    All four tables are streamed, and rows may arrive in any order. An order is removed once it is
    complete, however late. Rows with ``has_order`` are the orders that the sales mart drops.
    """
    job = StreamJob(spark, source, work_dir, "incomplete_orders")
    state_table = job.keyed_table("orders", ["order_id"])
    customers_table = job.table("customers", partition_by_bucket("customer_id"))
    orders, customers, items, payments = run_concurrently(
        spark,
        [
            lambda: job.stream(ORDERS, "order_id", "customer_id"),
            lambda: job.stream(CUSTOMERS, "customer_id"),
            lambda: job.stream(ITEMS, "order_id"),
            lambda: job.stream(PAYMENTS, "order_id", "payment_value"),
        ],
    )
    streams = [
        orders.selectExpr("*", "true AS has_order"),
        customers.selectExpr("*", "true AS is_customer"),
        items.selectExpr("*", "1 AS item_rows"),
        payments.selectExpr(
            "order_id", "1 AS payment_rows", "payment_value AS paid_value"
        ),
    ]
    completeness_aggs = alias_columns(
        customer_id="max(customer_id)",
        has_order="coalesce(any(has_order), false)",
        item_rows="coalesce(sum(item_rows), 0)",
        payment_rows="coalesce(sum(payment_rows), 0)",
        paid_value="coalesce(sum(paid_value), 0)",
    )

    # Orders already matched to a customer can skip the customer join.
    already_matched = (
        "coalesce(max(IF(has_customer, customer_id, NULL)) = max(customer_id), false)"
    )
    needs_lookup = "customer_id IS NOT NULL AND NOT has_customer"
    tombstone_expr = (
        f"has_customer AND item_rows > 0 AND payment_rows > 0 AS {TOMBSTONE_COLUMN}"
    )

    def process_batch(events: DataFrame, batch_id: str) -> None:
        new_customers = Batch(
            events.filter("is_customer").select("customer_id").distinct()
        )
        customers_table.append(new_customers.rows, batch_id, gather=False)
        order_rows = events.filter("is_customer IS NULL").selectExpr(
            "*", "false AS has_customer"
        )
        if state_table.exists():
            order_ids = order_rows.select("order_id")
            if new_customers.count:
                pending_orders = state_table.around(
                    new_customers.rows, new_customers.count
                ).filter(needs_lookup)
                order_ids = order_ids.union(
                    Batch(pending_orders.select("order_id")).rows
                )
            key_stats = order_ids.selectExpr(
                "count(*)", f"collect_set({state_table.partitioning})"
            ).first()
            order_rows = union_by_name(
                [order_rows, state_table.around(order_ids, *key_stats)]
            )
        affected_orders = Batch(
            order_rows.groupBy("order_id").agg(
                *completeness_aggs, *alias_columns(has_customer=already_matched)
            ),
            open=f"count_if({needs_lookup})",
        )
        unmatched_orders = affected_orders.rows.filter(needs_lookup).drop(
            "has_customer"
        )
        known_customers = customers_table.around(
            unmatched_orders.select("customer_id"), affected_orders.figures["open"]
        ).distinct()
        checked_orders = left_join_salting_nulls(
            unmatched_orders,
            known_customers.selectExpr("*", "true AS known"),
            "customer_id",
            "order_id",
        ).selectExpr(*unmatched_orders.columns, "known IS NOT NULL AS has_customer")
        updates = union_by_name(
            [affected_orders.rows.filter(f"NOT ({needs_lookup})"), checked_orders]
        )
        state_table.upsert(
            updates.selectExpr("*", tombstone_expr), batch_id, gather=False
        )

    job.run(union_by_name(streams), process_batch)
    return state_table.read().select(
        "order_id",
        "has_order",
        "has_customer",
        "item_rows",
        "payment_rows",
        "paid_value",
    )
