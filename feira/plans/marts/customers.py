"""Customer marts: repeat customers, purchase recency and revenue concentration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feira.functions.columns import as_int, alias_columns, sql_double
from feira.functions.moments import timestamp_literal, full_days_between
from feira.functions.money import percent, to_money
from feira.operators.frames import unpivot_metrics
from feira.operators.quantiles import find_values_at_ranks
from feira.plans.orders import get_complete_orders, get_paid_orders, purchases
from feira.plans.rules import is_delivered, loyalty_class
from feira.sources.parquet import materialize
from feira.sources.shop import Shop, Source, open_shop


def recurring_customers(
    spark: SparkSession, source: Source, *, wide_counts: bool = False
) -> DataFrame:
    """Return repeat customers with their total spend, tenure and loyalty class.

    Customers are grouped by city and state, so one who moved is split across groups
    (see ``customers_split_by_place``). ``ticket_medio`` is the mean per payment, not per order.
    """
    return (
        _aggregate_delivered_by_location(open_shop(spark, source))
        .filter("orders > 1")
        .select(
            "customer_unique_id",
            "customer_city",
            "customer_state",
            *alias_columns(
                total_pedidos=as_int("orders", wide_counts),
                gasto_total=to_money("paid_cents"),
                ticket_medio=to_money("paid_cents", per="payments"),
                primeira_compra="date(earliest)",
                ultima_compra="date(latest)",
                dias_como_cliente=as_int(
                    full_days_between("earliest", "latest"), wide_counts
                ),
                classificacao=loyalty_class("orders"),
            ),
        )
    )


def customers_split_by_place(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers that ``recurring_customers`` splits across locations.

    ``understated`` flags those whose loyalty class is lower because of the split.
    """
    return (
        _aggregate_delivered_by_location(open_shop(spark, source))
        .filter("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id")
        .agg(
            *alias_columns(
                places=as_int("count(*)"),
                total_orders=as_int("sum(orders)"),
                best_place_orders=as_int("max(orders)"),
                class_as_person=loyalty_class("sum(orders)"),
                class_by_place=loyalty_class("max(orders)"),
            )
        )
        .filter("places > 1")
        .selectExpr(
            "*", "class_as_person IS DISTINCT FROM class_by_place AS understated"
        )
    )


def customer_recency(
    spark: SparkSession, source: Source, *, as_of: str | None = None
) -> DataFrame:
    """Return each customer's last purchase time in the sales mart and the days elapsed since.

    The reference time defaults to the mart's latest purchase, so the result does not depend on
    the run date. Pass ``as_of`` as an ISO 8601 timestamp to override it.
    """
    last_purchases = materialize(
        get_complete_orders(open_shop(spark, source))
        .groupBy(*alias_columns(id_unico_cliente="customer_unique_id"))
        .agg(*alias_columns(data_ultima_compra="max(data_compra)")),
        latest="max(data_ultima_compra)",
    )
    reference_ts = timestamp_literal(
        datetime.fromisoformat(as_of) if as_of else last_purchases.figures["latest"]
    )
    return last_purchases.read().withColumn(
        "dias_de_recencia", full_days_between("data_ultima_compra", reference_ts)
    )


def revenue_concentration(
    spark: SparkSession,
    source: Source,
    *,
    top_percentages: Sequence[int] = (10, 20, 50),
) -> DataFrame:
    """Compute the revenue share of the top N percent of customers (10, 20 and 50 by default).

    To avoid a global ranking, only each group's revenue threshold is looked up. The group's total
    is its size times the threshold, plus each customer's revenue in excess of the threshold.
    """
    customers = materialize(
        purchases(open_shop(spark, source))
        .groupBy("customer_unique_id")
        .agg(*alias_columns(revenue="coalesce(sum(paid_cents), 0)"))
        .select("revenue")
    )
    revenues = customers.read()
    customer_count = customers.rows
    group_sizes = {
        top_pct: (customer_count * top_pct + 99) // 100 for top_pct in top_percentages
    }
    thresholds = find_values_at_ranks(
        revenues,
        ["revenue"],
        lambda count: [count - size for size in group_sizes.values()],
    )["revenue"]
    group_metrics = {}
    for top_pct, size in group_sizes.items():
        threshold = sql_double(thresholds.at.get(customer_count - size, 0))
        group_revenue = (
            f"{size} * {threshold} + sum(greatest(revenue - {threshold}, 0))"
        )
        group_metrics[f"Top {top_pct}%"] = {
            "clientes": f"bigint({size})",
            "percentual_receita": percent(group_revenue, "sum(revenue)"),
        }
    return unpivot_metrics(revenues, group_metrics, label="grupo")


def _aggregate_delivered_by_location(shop: Shop) -> DataFrame:
    """Aggregate delivered, paid orders by customer, city and state."""
    return (
        get_paid_orders(shop)
        .filter(is_delivered())
        .groupBy("customer_unique_id", "customer_city", "customer_state")
        .agg(
            *alias_columns(
                orders="count(*)",
                paid_cents="sum(paid_cents)",
                payments="sum(payment_values)",
                earliest="min(data_compra)",
                latest="max(data_compra)",
            )
        )
    )
