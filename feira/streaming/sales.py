"""Streaming sales metrics computed from incoming orders, items and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, struct, window

from feira.functions.columns import alias_columns
from feira.functions.moments import month_label
from feira.functions.text import split_csv_record, get_csv_field, to_amount
from feira.operators.frames import union_by_name
from feira.operators.joins import join_lookup, left_join_salting_nulls, restrict
from feira.plans.ingest.feeds import ITEM_EXPORT
from feira.plans.marts.outliers import ItemBounds
from feira.plans.orders import fanout_totals
from feira.plans.rules import is_delivered
from feira.session import run_concurrently
from feira.sources.folders import WorkDir
from feira.sources.parquet import materialize
from feira.sources.schemas import CUSTOMERS, ITEMS, LANDING, ORDERS, PAYMENTS, PRODUCTS
from feira.sources.shop import Source
from feira.sources.tables import TOMBSTONE_COLUMN, partition_by_month
from feira.streaming.runner import StreamJob
from feira.streaming.totals import Batch, apply_increments, looked_up


def stream_orders_by_hour_state(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Count incoming orders per hourly window and customer state, including late arrivals.

    The stored counts are the only streaming state, so its size is bounded by the time range.
    """
    job = StreamJob(spark, source, work_dir, "orders_by_hour_state")
    hour_window = window("data_compra", "1 hour")
    keys = {"hour_start": hour_window.start, "estado_cliente": "customer_state"}
    counts = job.keyed_table("counts", list(keys), partition_by_month("hour_start"))
    customers = job.shop.table(CUSTOMERS)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *alias_columns(quantidade_pedidos="sum(quantidade_pedidos)")
        )

    def process_batch(orders: DataFrame, batch_id: str) -> None:
        enriched = looked_up(orders, orders.count(), customers, "customer_id")
        increments = sum_counts(
            enriched.select(*alias_columns(**keys, quantidade_pedidos="1"))
        )
        counts.upsert(
            sum_counts(Batch(increments, counts).with_earlier(*keys)), batch_id
        )

    job.run(job.stream(ORDERS, "customer_id", "data_compra"), process_batch)
    return counts.read()


def stream_sales_mart(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Incrementally update the sales mart from separate order, item and payment streams.

    A stream-stream join would keep every row in state indefinitely. Instead, the streams are
    unioned and aggregated into running totals per order, stored in internal columns of the mart
    row. The row becomes visible to readers once the order has a customer, items and payments.
    """
    job = StreamJob(spark, source, work_dir, "sales_mart")
    mart = job.keyed_table("mart", ["id_pedido"])
    customers = job.shop.table(CUSTOMERS).selectExpr(
        "customer_id", "customer_unique_id", "1 AS known"
    )
    orders, items, payments = run_concurrently(
        spark,
        [
            lambda: job.stream(ORDERS, "order_id", "customer_id", "status_pedido"),
            lambda: job.stream(
                ITEMS, "order_id", "order_item_id", "price", "freight_value"
            ),
            lambda: job.stream(PAYMENTS, "order_id", "payment_value"),
        ],
    )
    items = items.select(
        "order_id",
        *alias_columns(item_rows="1", units="int(order_item_id IS NOT NULL)"),
        *alias_columns(goods="price", freight="freight_value"),
    )
    payments = payments.select(
        "order_id", *alias_columns(payment_rows="1", paid="payment_value")
    )
    agg_exprs = {
        **{name: f"max({name})" for name in ("customer_id", "status_pedido")},
        **{
            name: f"sum({name})" for name in (*items.columns[1:], *payments.columns[1:])
        },
    }
    columns = alias_columns(
        id_pedido="id_pedido",
        id_unico_cliente="customer_unique_id",
        status_pedido="status_pedido",
        **fanout_totals(),
        _running=struct(*agg_exprs),
        **{
            TOMBSTONE_COLUMN: "known IS NULL OR item_rows IS NULL OR payment_rows IS NULL"
        },
    )

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        return df.groupBy("id_pedido").agg(*alias_columns(**agg_exprs))

    def process_batch(events: DataFrame, batch_id: str) -> None:
        batch = Batch(
            aggregate_by_order(events.withColumnRenamed("order_id", "id_pedido")), mart
        )
        if mart.exists():
            previous_totals = batch.earlier("id_pedido").select(
                "id_pedido", "_running.*"
            )
            batch = Batch(
                aggregate_by_order(union_by_name([batch.rows, previous_totals]))
            )
        batch_customers = restrict(
            customers, batch.rows.select("customer_id"), batch.count
        )
        joined = left_join_salting_nulls(
            batch.rows, batch_customers, "customer_id", "id_pedido"
        )
        mart.upsert(joined.select(*columns), batch_id)

    job.run(union_by_name([orders, items, payments]), process_batch)
    return mart.read().drop("_running")


def stream_category_revenue(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Incrementally update delivered revenue per month and category, deduplicating item rows.

    Item rows are deduplicated against all previous batches, with no time limit. Likewise, an order
    is counted only once per category, even if its items arrive in different batches.
    """
    job = StreamJob(spark, source, work_dir, "category_revenue")
    seen = job.table("seen_items", "coalesce(ano_mes, 'undated')")
    revenue = job.table("revenue")
    keys = ["ano_mes", "categoria_produto"]
    orders, products = job.shop.tables(ORDERS, PRODUCTS)
    categories = products.selectExpr(
        "product_id", "product_category_name AS categoria_produto"
    )
    delivered = orders.filter(is_delivered()).select(
        "order_id", month_label("data_compra").alias("ano_mes")
    )

    def process_batch(items: DataFrame, batch_id: str) -> None:
        row_count = items.count()
        lookup = materialize(
            restrict(categories, items.select("product_id"), row_count)
        ).read()
        order_months = restrict(delivered, items.select("order_id"), row_count)
        sales = join_lookup(items, lookup, "product_id").join(order_months, "order_id")
        grouped = Batch(sales, seen).with_earlier("order_id").groupBy(*sales.columns)
        deduplicated = materialize(
            grouped.agg(*alias_columns(is_new="every(is_new)"))
        ).read()
        increments = (
            deduplicated.groupBy("order_id", *keys)
            .agg(
                *alias_columns(
                    items="count_if(is_new)",
                    quantidade_vendas="int(every(is_new))",
                    receita_total_produtos="sum(price) FILTER (WHERE is_new)",
                )
            )
            .drop("order_id")
        )
        revenue.replace(apply_increments(revenue, increments, keys), batch_id)
        seen.append(deduplicated.filter("is_new").drop("is_new"), batch_id)

    job.run(job.stream(ITEMS), process_batch)
    return revenue.read()


def stream_outlier_alerts(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Emit an alert for each landed item record with amounts outside the silver outlier bounds.

    The check runs before ingestion, so an error in another field does not mask an outlier price.
    """
    job = StreamJob(spark, source, work_dir, "outlier_alerts")
    alerts = job.table("alerts")
    reason = ItemBounds.of(job.shop.table(ITEMS)).reason()
    fields = {
        name: get_csv_field("fields", index) for index, name in enumerate(ITEMS.columns)
    }
    columns = alias_columns(
        order_id=lower(fields["order_id"]),
        price=to_amount(fields["price"]),
        freight_value=to_amount(fields["freight_value"]),
    )

    def process_batch(records: DataFrame, batch_id: str) -> None:
        items = records.filter(f"size(fields) = {len(fields)}").select(
            "record_id", *columns
        )
        alerts.append(
            items.withColumn("motivo_outlier", reason).filter(reason.isNotNull()),
            batch_id,
        )

    landed = job.stream(LANDING, "record_id", "dataset", "csv_text")
    exports = landed.filter(col("dataset") == ITEM_EXPORT.dataset)
    job.run(
        exports.select("record_id", split_csv_record(col("csv_text")).alias("fields")),
        process_batch,
    )
    return alerts.read()
