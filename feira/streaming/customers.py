"""Streaming jobs for customer reviews, RFM metrics and VIP inactivity alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lead,
    row_number,
)

from feira.functions.columns import as_int, alias_columns
from feira.functions.moments import day_interval, timestamp_literal
from feira.functions.money import sum_cents, to_money
from feira.operators.frames import union_by_name
from feira.operators.joins import narrowed, restrict
from feira.plans.rules import (
    VIP_MIN_ORDERS,
    is_customer_purchase,
    has_customer_unique_id,
    is_dated_sale,
)
from feira.sources.folders import WorkDir
from feira.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, REVIEWS
from feira.sources.shop import Source
from feira.sources.tables import TOMBSTONE_COLUMN, StoredTable, partition_by_month
from feira.streaming.runner import StreamJob
from feira.streaming.totals import Batch, looked_up

INACTIVITY_DAYS = 90

_CUSTOMER_KEY = "customer_unique_id"


def stream_reviews_upsert(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Upsert the latest version of each review, handling out-of-order updates.

    Ties on ``updated_at`` are broken by lowest score, then by message and title in ascending order,
    so the result does not depend on arrival order.
    """
    job = StreamJob(spark, source, work_dir, "reviews")
    key_columns = ["review_id", "order_id"]
    reviews_table = job.keyed_table("current", key_columns)
    sort_order = [
        desc_nulls_last("updated_at"),
        *map(
            asc_nulls_last,
            ["review_score", "review_comment_message", "review_comment_title"],
        ),
    ]
    rank = row_number().over(Window.partitionBy(*key_columns).orderBy(*sort_order))

    def process_batch(updates: DataFrame, batch_id: str) -> None:
        all_versions = Batch(updates, reviews_table).with_earlier(*key_columns)
        latest_updates = all_versions.withColumn("rank", rank).filter(
            "rank = 1 AND is_new"
        )
        reviews_table.upsert(latest_updates.select(*updates.columns), batch_id)

    value_columns = (
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "updated_at",
    )
    job.run(job.stream(REVIEWS, *key_columns, *value_columns), process_batch)
    return reviews_table.read()


def stream_customer_rfm(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Update each customer's last purchase, order count, spend and VIP flag as payments arrive.

    Every payment adds to the spend, but only an order's first payment counts as a purchase.
    """
    job = StreamJob(spark, source, work_dir, "customer_rfm")
    paid_orders_table = job.table("paid_orders", partition_by_month("last_purchase"))
    gold_table = job.keyed_table("gold", [_CUSTOMER_KEY])
    orders, customers = job.shop.tables(ORDERS, CUSTOMERS)
    customer_lookup = customers.filter(has_customer_unique_id()).select(
        "customer_id", _CUSTOMER_KEY
    )
    valid_orders = orders.filter(is_dated_sale()).selectExpr(
        "order_id", "customer_id", "data_compra AS last_purchase"
    )
    # The last two columns are unrounded running totals, carried forward to the next batch.
    rfm_aggs = alias_columns(
        last_purchase="max(last_purchase)",
        frequency=as_int("sum(_purchases)"),
        monetary=to_money("coalesce(sum(_cents), 0)"),
        is_vip=f"sum(_purchases) >= {VIP_MIN_ORDERS}",
        _purchases="sum(_purchases)",
        _cents="sum(_cents)",
    )

    def process_batch(payments: DataFrame, batch_id: str) -> None:
        order_totals = payments.groupBy("order_id").agg(
            *alias_columns(_cents=sum_cents("payment_value"))
        )
        order_ids = payments.select("order_id")
        payment_count = payments.count()
        previously_paid = (
            paid_orders_table.around(order_ids, payment_count)
            if paid_orders_table.exists()
            else order_ids.limit(0)
        )
        already_counted = previously_paid.selectExpr("order_id", "0 AS _purchases")
        valid_totals = order_totals.join(
            narrowed(valid_orders, order_ids, payment_count), "order_id"
        )
        order_increments = Batch(
            valid_totals.join(already_counted, "order_id", "left").fillna(
                {"_purchases": 1}
            )
        )
        customer_increments = looked_up(
            order_increments.rows,
            order_increments.count,
            customer_lookup,
            "customer_id",
        )
        batch = Batch(customer_increments.drop("order_id", "customer_id"), gold_table)
        rfm_inputs = batch.rows
        if gold_table.exists():
            existing_rfm = gold_table.around(
                rfm_inputs.select(_CUSTOMER_KEY),
                batch.count,
                batch.figures["partitions"],
            )
            rfm_inputs = union_by_name([rfm_inputs, existing_rfm])
        gold_table.upsert(
            rfm_inputs.groupBy(_CUSTOMER_KEY).agg(*rfm_aggs), batch_id, gather=False
        )
        newly_paid = order_increments.rows.filter("_purchases = 1").select(
            "order_id", "last_purchase"
        )
        paid_orders_table.append(newly_paid, batch_id, gather=False)

    job.run(job.stream(PAYMENTS, "order_id", "payment_value"), process_batch)
    return gold_table.read().drop("_purchases", "_cents")


def stream_vip_silence_alerts(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Maintain an alert for each period in which a VIP customer went 90 days without a purchase.

    Uses event time (the latest purchase seen), not processing time. A 90-day gap cannot fit within
    a month, so history is stored as monthly summaries per customer. Each batch recomputes alerts
    only for customers who purchased in it or just reached 90 days of inactivity, which also
    retracts alerts invalidated by late-arriving orders.
    """
    job = StreamJob(spark, source, work_dir, "vip_silence_alerts")
    activity_table = job.table("activity", partition_by_month("latest"))
    watermark_table = job.table("clock")
    alerts_table = job.keyed_table("alerts", [_CUSTOMER_KEY])
    customers, payments = job.shop.tables(CUSTOMERS, PAYMENTS)

    def process_batch(orders: DataFrame, batch_id: str) -> None:
        order_count = orders.count()
        paid_order_ids = restrict(
            payments.select("order_id"), orders.select("order_id"), order_count
        ).distinct()
        monthly_activity = (
            looked_up(orders, order_count, customers, "customer_id")
            .join(paid_order_ids, "order_id")
            .filter(is_customer_purchase())
            .groupBy(
                _CUSTOMER_KEY, *alias_columns(month="trunc(date(data_compra), 'month')")
            )
            .agg(
                *alias_columns(
                    bought="count(*)",
                    earliest="min(data_compra)",
                    latest="max(data_compra)",
                )
            )
        )
        batch = Batch(monthly_activity, latest="max(latest)")
        previous_watermark = (
            watermark_table.read().first().now if watermark_table.exists() else None
        )
        watermark = max(
            filter(None, [previous_watermark, batch.figures["latest"]]), default=None
        )
        if not alerts_table.holds(batch_id):
            history = batch.rows
            if previous_watermark:
                affected_activity = union_by_name(
                    [
                        batch.rows,
                        _find_newly_inactive(
                            activity_table, previous_watermark, watermark
                        ),
                    ]
                )
                affected_customers = Batch(
                    affected_activity.select(_CUSTOMER_KEY).distinct()
                )
                history = union_by_name(
                    [
                        history,
                        activity_table.matching(
                            affected_customers.rows, affected_customers.count
                        ),
                    ]
                )
            alerts_table.upsert(
                _build_inactivity_alerts(history, timestamp_literal(watermark)),
                batch_id,
            )
        activity_table.append(batch.rows, batch_id)
        watermark_table.replace(
            spark.range(1, numPartitions=1).select(
                timestamp_literal(watermark).alias("now")
            ),
            batch_id,
        )

    job.run(
        job.stream(ORDERS, "order_id", "customer_id", "status_pedido", "data_compra"),
        process_batch,
    )
    return alerts_table.read()


def _find_newly_inactive(
    activity_table: StoredTable, previous_watermark: datetime, watermark: datetime
) -> DataFrame:
    """Return summaries whose inactivity deadline falls in ``(previous_watermark, watermark]``.

    Only the month partitions that can contain them are read.
    """
    inactivity_period = timedelta(INACTIVITY_DAYS)
    start, end = (
        max(ts, datetime.min + inactivity_period) - inactivity_period
        for ts in (previous_watermark, watermark)
    )
    months = [
        m
        for m in activity_table.partitions
        if start.isoformat()[:7] <= m <= end.isoformat()[:7]
    ]
    alert_at = col("latest") + day_interval(INACTIVITY_DAYS)
    return activity_table.read(months).filter(
        (alert_at > timestamp_literal(previous_watermark))
        & (alert_at <= timestamp_literal(watermark))
    )


def _build_inactivity_alerts(history: DataFrame, watermark: Column) -> DataFrame:
    """Build inactivity alerts for the customers in ``history``.

    Every VIP gets at least one row, possibly a tombstone, so the upsert replaces their old alerts.
    """
    customer_window = Window.partitionBy(_CUSTOMER_KEY).orderBy("month")
    is_inactive = expr("returned_at IS NULL OR returned_at > alert_at")
    return (
        history.groupBy(_CUSTOMER_KEY, "month")
        .agg(
            *alias_columns(
                bought="sum(bought)", earliest="min(earliest)", latest="max(latest)"
            )
        )
        .select(
            _CUSTOMER_KEY,
            *alias_columns(
                last_purchase="latest",
                purchases_so_far=F.sum("bought").over(customer_window),
                alert_at=col("latest") + day_interval(INACTIVITY_DAYS),
                returned_at=lead("earliest").over(customer_window),
            ),
        )
        .filter((col("purchases_so_far") >= VIP_MIN_ORDERS) & is_inactive)
        .withColumn("purchases_so_far", as_int("purchases_so_far"))
        .withColumn(TOMBSTONE_COLUMN, col("alert_at") > watermark)
    )
