"""Purchase timing and delivery performance reports for the orders in the sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from feira.functions.columns import as_int, alias_columns
from feira.functions.moments import month_label
from feira.operators.frames import get_latest_per_key
from feira.plans.orders import ORDER_TABLES, get_complete_orders
from feira.plans.rules import CANCELED, delivery_days, is_late, punctuality_class
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.schemas import REVIEWS
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import StoredTable


def build_order_activity(shop: Shop) -> DataFrame:
    """Select the per-order columns used by the hourly, delay impact and seasonality reports."""
    return get_complete_orders(shop).select(
        "status_pedido",
        *alias_columns(
            ano_mes=month_label("data_compra"),
            hora_do_dia="hour(data_compra)",
            estado_cliente="customer_state",
            situacao_logistica=punctuality_class(),
            faturamento_produtos="goods * payment_rows",
        ),
    )


def orders_by_hour_state(
    spark: SparkSession, source: Source, *, wide_counts: bool = False
) -> DataFrame:
    """Count orders by hour of day and customer state to show when each region shops."""
    return (
        build_order_activity(open_shop(spark, source))
        .groupBy("hora_do_dia", "estado_cliente")
        .agg(*alias_columns(quantidade_pedidos=as_int("count(*)", wide_counts)))
    )


def delay_impact(
    spark: SparkSession, source: Source, *, wide_counts: bool = False
) -> DataFrame:
    """Count orders by status and punctuality to show if delays correlate with cancellations."""
    return (
        build_order_activity(open_shop(spark, source))
        .groupBy("status_pedido", "situacao_logistica")
        .agg(*alias_columns(total_pedidos=as_int("count(*)", wide_counts)))
    )


def monthly_seasonality(
    spark: SparkSession, source: Source, *, wide_counts: bool = False
) -> DataFrame:
    """Aggregate order counts and revenue by month, consistent with the sales mart.

    Revenue is an estimate because the mart counts an order's goods once per payment (join fan-out);
    ``fan_out_inflation`` measures the overcount.
    """
    by_month = build_order_activity(open_shop(spark, source)).groupBy("ano_mes")
    return by_month.agg(
        *alias_columns(
            total_pedidos=as_int("count(*)", wide_counts),
            faturamento_estimado="sum(faturamento_produtos)",
        )
    )


def delay_review_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate review scores and cancellations by punctuality to show the impact of delays.

    Each order uses its most recently updated valid review, with ties broken by the lower score.
    """
    shop = open_shop(spark, source)
    valid_reviews_df = shop.table(REVIEWS).filter("review_score BETWEEN 1 AND 5")
    scores_df = get_latest_per_key(
        valid_reviews_df, ["order_id"], "updated_at", "-review_score"
    )
    return (
        get_complete_orders(shop)
        .join(scores_df, "order_id", "left")
        .groupBy(*alias_columns(situacao_logistica=punctuality_class()))
        .agg(
            *alias_columns(
                orders="count(*)",
                canceled=count_if(col("status_pedido") == CANCELED),
                reviewed="count(review_score)",
                low_scores="count_if(review_score <= 2)",
                mean_score="avg(review_score)",
            )
        )
    )


def dashboard_summary(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Write sales and delivery metrics by month and state, with subtotals, for the dashboard.

    ``level`` distinguishes nulls in subtotal rows from a missing month or state.
    """
    shop = open_shop(spark, source)
    version = shop.version(*ORDER_TABLES)
    summary_df = (
        get_complete_orders(shop)
        .withColumn("ano_mes", month_label("data_compra"))
        .withColumnRenamed("customer_state", "uf_cliente")
        .cube("ano_mes", "uf_cliente")
        .agg(
            *alias_columns(
                level="array('month_state', 'month', 'state', 'all')[int(grouping_id())]",
                orders="count(*)",
                customers="count(DISTINCT customer_unique_id)",
                revenue="coalesce(sum(goods), 0)",
                late_orders=count_if(is_late()),
                mean_delivery_days=avg(delivery_days()),
            )
        )
        .selectExpr("level", "* EXCEPT (level)")
    )
    table = StoredTable(resolve_work_folder(spark, work_dir) / "dashboard/summary")
    return table.replace(summary_df, version)
