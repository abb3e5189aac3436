"""Freight cost as a share of each order's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from feira.functions.columns import alias_columns
from feira.functions.money import percent, sum_cents
from feira.operators.ranking import with_global_row_number
from feira.plans.orders import aggregate_items
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.schemas import ITEMS
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable


def freight_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's product, freight and overall totals, and its freight percentage.

    The overall total only includes item rows where both price and freight are non-null. The
    percentage is null when that total is 0.
    """
    totals = aggregate_items(
        open_shop(spark, source).table(ITEMS),
        billed="sum(price + freight_value)",
        billed_cents=sum_cents("price + freight_value"),
    )
    return totals.select(
        "order_id",
        *alias_columns(
            total_itens_pedido="units",
            total_produtos="goods",
            total_frete="freight",
            valor_total_pedido="billed",
            percentual_frete_proporcional=percent("freight_cents", "billed_cents"),
        ),
    )


def freight_share_ranking(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Rank all orders by descending freight share and export them as sorted files.

    Orders with a null percentage sort first because they need investigation.
    """
    shop = open_shop(spark, source)

    def build_ranking() -> DataFrame:
        shares = freight_share(spark, shop).select(
            "order_id", "percentual_frete_proporcional"
        )
        sort_keys = [desc_nulls_first("percentual_frete_proporcional"), "order_id"]
        return with_global_row_number(shares, sort_keys, "position")

    export_table = StoredTable(
        resolve_work_folder(spark, work_dir) / "exports/freight_share_ranking"
    )
    return export_table.refresh(build_ranking, shop.version(ITEMS))
