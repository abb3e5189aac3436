"""Registry of published marts, with their builders, schemas and item column dependencies."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from feira.plans.marts import (
    activity,
    baskets,
    customers,
    freight,
    outliers,
    products,
    sales,
)
from feira.sources.shop import Shop, Source, open_shop


@dataclass(frozen=True)
class Mart:
    """A mart's definition.

    ``schema`` is DDL, in which ``{column}`` is a placeholder for that item column's current type.
    ``item_columns`` are the item columns it reads besides ``order_id``. ``counts`` are its count
    columns, with the order count first. ``report_order`` lists the sort columns for reports,
    prefixed with ``-`` for descending; the stored mart is not sorted. ``from_carts`` derives the
    mart from the per-order table that several marts share. ``live`` builds it as a lazy query when
    ``build`` would trigger Spark actions.
    """

    build: Callable[..., DataFrame]
    schema: str
    item_columns: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()
    report_order: tuple[str, ...] = ()
    from_carts: Callable[[DataFrame], DataFrame] | None = None
    live: Callable[[Shop], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The name under which the mart is stored."""
        return self.build.__name__

    @property
    def wide_schema(self) -> str:
        """The schema with count columns widened to ``bigint``."""
        return re.sub(rf"\b({'|'.join(self.counts)}) int\b", r"\1 bigint", self.schema)

    def view(self, shop: Shop) -> DataFrame:
        """Return the mart as a single lazy query with no precomputed values."""
        return self.live(shop) if self.live else self.build(shop.spark, shop)


ITEM_MARTS = (
    Mart(
        outliers.item_outliers,
        "order_id string, order_item_id {order_item_id}, product_id string, seller_id string,"
        " shipping_limit_date timestamp_ntz, price double, freight_value double,"
        " motivo_outlier string, teto_preco double, teto_frete double",
        item_columns=(
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
        ),
        live=outliers.live_item_outliers,
    ),
    Mart(
        baskets.cart_profile,
        "customer_unique_id string, total_pedidos bigint, total_itens_comprados bigint,"
        " total_categorias_exploradas bigint, media_itens_por_pedido decimal(18,2),"
        " ticket_medio_cliente double, padrao_comportamental_carrinho string",
        item_columns=("order_item_id", "product_id"),
        from_carts=baskets.cart_profile_of,
    ),
    Mart(
        baskets.cart_average,
        "customer_unique_id string, total_pedidos bigint, total_itens bigint,"
        " media_itens_por_pedido decimal(18,2), ticket_medio decimal(18,2)",
        item_columns=("order_item_id", "price"),
        from_carts=baskets.cart_average_of,
    ),
    Mart(
        baskets.order_multi_item,
        "order_id string, customer_id string, customer_unique_id string, status_pedido string,"
        " data_compra timestamp_ntz, total_items bigint, unique_products bigint,"
        " total_produtos double, total_frete double, valor_total_gasto double,"
        " has_multiple_items boolean",
        item_columns=("order_item_id", "product_id", "price", "freight_value"),
        from_carts=baskets.order_multi_item_of,
    ),
    Mart(
        freight.freight_share,
        "order_id string, total_itens_pedido bigint, total_produtos double, total_frete double,"
        " valor_total_pedido double, percentual_frete_proporcional decimal(18,2)",
        item_columns=("order_item_id", "price", "freight_value"),
        report_order=("-percentual_frete_proporcional",),
    ),
    Mart(
        products.category_revenue,
        "categoria_produto string, quantidade_vendas bigint, receita_total_produtos double,"
        " preco_medio_produto decimal(18,2)",
        item_columns=("product_id", "price"),
        report_order=("-receita_total_produtos",),
        from_carts=products.category_revenue_of,
    ),
    Mart(
        products.product_price_distribution,
        "media double, mediana double, q1 double, q3 double, minimo double, maximo double",
        item_columns=("product_id", "price"),
        live=products.live_price_distribution,
    ),
)

COUNT_MARTS = (
    Mart(
        activity.orders_by_hour_state,
        "hora_do_dia int, estado_cliente string, quantidade_pedidos int",
        counts=("quantidade_pedidos",),
        report_order=("-quantidade_pedidos",),
    ),
    Mart(
        activity.delay_impact,
        "status_pedido string, situacao_logistica string, total_pedidos int",
        counts=("total_pedidos",),
    ),
    Mart(
        activity.monthly_seasonality,
        "ano_mes string, total_pedidos int, faturamento_estimado double",
        item_columns=("price",),
        counts=("total_pedidos",),
        report_order=("ano_mes",),
    ),
    Mart(
        customers.recurring_customers,
        "customer_unique_id string, customer_city string, customer_state string,"
        " total_pedidos int, gasto_total decimal(18,2), ticket_medio decimal(18,2),"
        " primeira_compra date, ultima_compra date, dias_como_cliente int, classificacao string",
        counts=("total_pedidos", "dias_como_cliente"),
        report_order=("-total_pedidos", "-gasto_total"),
    ),
    Mart(
        baskets.basket_size_distribution,
        "quantidade_itens int, quantidade_pedidos int, percentual decimal(18,2)",
        counts=("quantidade_pedidos", "quantidade_itens"),
        report_order=("quantidade_itens",),
    ),
    Mart(
        baskets.basket_size_summary,
        "total_pedidos int, media_itens_por_pedido decimal(18,2), menor_carrinho int,"
        " maior_carrinho int, pedidos_multiplos_itens int,"
        " percentual_multiplos_itens decimal(18,2)",
        counts=(
            "total_pedidos",
            "menor_carrinho",
            "maior_carrinho",
            "pedidos_multiplos_itens",
        ),
    ),
)

MARTS = {mart.name: mart for mart in ITEM_MARTS + COUNT_MARTS}


def get_dependent_item_marts(columns: Collection[str]) -> list[Mart]:
    """Return the item marts that must be rebuilt when the given item columns change."""
    return [
        mart for mart in ITEM_MARTS if not set(mart.item_columns).isdisjoint(columns)
    ]


def sort_for_report(mart_name: str, df: DataFrame) -> DataFrame:
    """Sort a mart's rows for display or export. Nulls sort as greater than any value."""
    sort_cols = MARTS[mart_name].report_order if mart_name in MARTS else ()
    return df.orderBy(*map(_sort_key, sort_cols)) if sort_cols else df


def register_views(
    spark: SparkSession,
    source: Source,
    prefix: str = "",
    carts: DataFrame | None = None,
) -> dict[str, str]:
    """Register all marts, including the sales mart, as temp views; return view names by mart.

    The views contain no precomputed rows or values, not even outlier fences or quantiles, and all
    read the same tables, so they stay consistent. If ``carts`` (``build_order_carts`` for the same
    source) is given, marts derive from it where possible, which saves work when read together.
    """
    shop = open_shop(spark, source)
    views = {
        name: mart.from_carts(carts) if carts and mart.from_carts else mart.view(shop)
        for name, mart in MARTS.items()
    }
    views[sales.sales_analytics.__name__] = sales.sales_analytics(spark, shop)
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return {name: prefix + name for name in views}


def refresh_views(spark: SparkSession, views: Iterable[str]) -> None:
    """Refresh the views' cached file listings, as required after loading file-based tables."""
    for view in views:
        spark.catalog.refreshTable(view)


def _sort_key(column: str) -> Column:
    return (
        desc_nulls_first(column[1:])
        if column.startswith("-")
        else asc_nulls_last(column)
    )
