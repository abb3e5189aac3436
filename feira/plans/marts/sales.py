"""The wide sales mart, one row per order, and its variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from feira.errors import require
from feira.functions.columns import as_int, alias_columns
from feira.plans.orders import (
    IS_COMPLETE,
    ORDER_TABLES,
    build_order_facts,
    get_complete_orders,
    fanout_totals,
)
from feira.plans.rules import delay_days, delivery_days
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.schemas import ORDER_TIMESTAMPS, ORDERS
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable, partition_by_month

_PAYMENT_METHODS = "IF(size(payment_types) > 0, array_join(payment_types, ', '), NULL)"


def sales_mart_columns() -> list[Column]:
    """Return the expressions that derive the mart's twenty columns from the order facts."""
    totals = fanout_totals()
    return alias_columns(
        id_pedido="order_id",
        id_cliente_pedido="customer_id",
        id_unico_cliente="customer_unique_id",
        uf_cliente="customer_state",
        cidade_cliente="customer_city",
        status_pedido="status_pedido",
        **{name: name for name in ORDER_TIMESTAMPS},
        dias_entrega_real=delivery_days(),
        dias_atraso=delay_days(),
        total_itens_comprados=totals["total_itens_comprados"],
        faturamento_produtos=totals["faturamento_produtos"],
        custo_frete=totals["custo_frete"],
        valor_total_pedido_calculado=totals["faturamento_produtos"]
        + totals["custo_frete"],
        valor_efetivamente_pago=totals["valor_efetivamente_pago"],
        formas_pagamento=_PAYMENT_METHODS,
        numero_max_parcelas="try_cast(max_installments AS int)",
    )


def sales_analytics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales mart view: customer, delivery times, totals and payment methods per order.

    Orders missing a customer, items or payments are excluded. Totals include the fan-out from
    joining items to payments, as downstream reports expect, so a second payment doubles the
    item totals. See ``sales_mart_true_totals`` for totals without fan-out.
    """
    return get_complete_orders(open_shop(spark, source)).select(*sales_mart_columns())


def sales_mart_build(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Build the sales mart and publish it if incomplete orders account for all missing rows.

    The full mart is written, partitioned by purchase month. ``months`` (``yyyy-MM``) only selects
    the partitions to read back.
    """
    shop = open_shop(spark, source)
    mart = StoredTable(
        resolve_work_folder(spark, work_dir) / "marts/sales_mart",
        partition_by_month("data_compra"),
    )
    version = shop.version(*ORDER_TABLES)
    if not mart.holds(version):
        observation = Observation()
        facts = build_order_facts(shop).observe(
            observation, *alias_columns(orders=f"count_if(NOT {IS_COMPLETE})")
        )
        staged = mart.draft(
            facts.filter(IS_COMPLETE).select(*sales_mart_columns()), gather=False
        )
        missing_count = shop.table(ORDERS).count() - staged.rows
        incomplete_count = observation.get["orders"]
        require(
            missing_count == incomplete_count,
            f"the mart lacks {missing_count} orders, but {incomplete_count} are incomplete",
        )
        mart.publish(staged, version)
    return mart.read(months)


def sales_mart_true_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales mart's order totals with each item and payment counted exactly once."""
    return get_complete_orders(open_shop(spark, source)).select(
        *alias_columns(
            id_pedido="order_id",
            id_unico_cliente="customer_unique_id",
            status_pedido="status_pedido",
            data_compra="data_compra",
            total_itens_comprados=as_int("units"),
            total_pagamentos=as_int("payment_rows"),
            faturamento_produtos="goods",
            custo_frete="freight",
            valor_total_pedido_calculado="goods + freight",
            valor_efetivamente_pago="paid",
        )
    )


def sales_mart_all_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales mart totals for all orders, flagging missing customers, items and payments."""
    return build_order_facts(open_shop(spark, source)).select(
        col("order_id").alias("id_pedido"),
        "status_pedido",
        *alias_columns(
            id_unico_cliente="customer_unique_id", uf_cliente="customer_state"
        ),
        "has_customer",
        "has_items",
        "has_payments",
        *alias_columns(**fanout_totals(), formas_pagamento=_PAYMENT_METHODS),
    )
