"""Rebuild groups of related marts and publish each group atomically."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feira.errors import require
from feira.operators.frames import create_small_dataframe, union_with_label
from feira.plans.marts.activity import build_order_activity
from feira.plans.marts.baskets import compute_basket_sizes
from feira.plans.marts.catalogue import COUNT_MARTS, ITEM_MARTS, Mart
from feira.plans.orders import ORDER_TABLES, build_order_carts
from feira.session import cached, run_concurrently
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.parquet import materialize
from feira.sources.releases import Release
from feira.sources.schemas import ITEMS, PRODUCTS, require_types
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import StoredTable

ITEM_MART_INPUTS = (*ORDER_TABLES, PRODUCTS)

# Marts in each group count the same orders, so their totals must match.
_RECONCILIATION_GROUPS = (
    ("orders_by_hour_state", "delay_impact", "monthly_seasonality"),
    ("basket_size_distribution", "basket_size_summary"),
)


def build_item_marts(
    shop: Shop, marts: Sequence[Mart], release: Release
) -> dict[str, StoredTable]:
    """Build and write the item marts that are missing from the release.

    Products and customers are joined once into a per-order table shared by four of the marts.
    """
    item_types = dict(shop.table(ITEMS).dtypes)
    missing_marts = [mart for mart in marts if not release.table(mart.name).exists()]

    def build_mart(mart: Mart, build_fn: Callable, source: Shop | DataFrame) -> None:
        _write_mart(
            release, mart.name, build_fn(source), mart.schema.format(**item_types)
        )

    def build_cart_marts() -> None:
        if cart_marts := [mart for mart in missing_marts if mart.from_carts]:
            carts = materialize(build_order_carts(shop)).read()
            run_concurrently(
                shop.spark,
                [partial(build_mart, m, m.from_carts, carts) for m in cart_marts],
            )

    direct_tasks = [
        partial(build_mart, mart, mart.view, shop)
        for mart in missing_marts
        if not mart.from_carts
    ]
    run_concurrently(shop.spark, [build_cart_marts, *direct_tasks])
    return {mart.name: release.table(mart.name) for mart in marts}


def item_marts_rebuild(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Rebuild and publish the seven marts that use numeric item columns; return row counts."""
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    release = Release(work / "marts/item_marts", shop.version(*ITEM_MART_INPUTS))
    tables = build_item_marts(shop, ITEM_MARTS, release)
    release.publish(tables)
    row_counts = [(name, table.rows) for name, table in tables.items()]
    return create_small_dataframe(spark, row_counts, "mart string, row_count bigint")


def count_marts_rebuild(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    wide_counts: bool = False,
) -> DataFrame:
    """Rebuild the six count marts and publish them if schemas are valid and totals reconcile.

    The job fails if a count overflows a 32-bit integer. Set ``wide_counts`` for data that large.
    """
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    version = shop.version(*ORDER_TABLES) + "-wide" * wide_counts
    release = Release(work / "marts/count_marts", version)

    def build_if_missing(mart: Mart) -> None:
        if not release.table(mart.name).exists():
            schema = mart.wide_schema if wide_counts else mart.schema
            _write_mart(
                release,
                mart.name,
                mart.build(spark, shop, wide_counts=wide_counts),
                schema,
            )

    # Five of the marts derive from one of these two DataFrames; Spark reuses the cached results.
    with cached(build_order_activity(shop)), cached(compute_basket_sizes(shop)):
        run_concurrently(
            spark, [partial(build_if_missing, mart) for mart in COUNT_MARTS]
        )

    tables = {mart.name: release.table(mart.name) for mart in COUNT_MARTS}
    mart_dfs = {mart: tables[mart.name].read() for mart in COUNT_MARTS}
    count_dfs = {
        mart.name: df.selectExpr(f"{mart.counts[0]} AS n")
        for mart, df in mart_dfs.items()
    }
    order_counts = dict.fromkeys(tables, 0)
    order_counts.update(
        union_with_label(count_dfs, "mart").groupBy("mart").sum("n").collect()
    )
    for names in _RECONCILIATION_GROUPS:
        totals = {name: order_counts[name] for name in names}
        require(
            len(set(totals.values())) == 1, f"marts disagree on their orders: {totals}"
        )

    report = []
    for mart, df in mart_dfs.items():
        counts_are_int = all(
            dtype == "int" for name, dtype in df.dtypes if name in mart.counts
        )
        report.append(
            (mart.name, tables[mart.name].rows, order_counts[mart.name], counts_are_int)
        )
    release.publish(tables)
    ddl = "mart string, row_count bigint, orders_counted bigint, counts_are_int boolean"
    return create_small_dataframe(spark, report, ddl)


def _write_mart(release: Release, name: str, rows: DataFrame, schema: str) -> None:
    """Stage a mart, validate the written files against ``schema`` and commit it to the release."""
    table = release.table(name)
    expected_schema = StructType.fromDDL(schema)
    staged = table.draft(rows)
    staged_df = staged.inspect()
    require_types(
        name,
        staged_df,
        {field.name: [field.dataType.simpleString()] for field in expected_schema},
    )
    require(
        staged_df.columns == expected_schema.names,
        f"{name} has columns {staged_df.columns}",
    )
    table.publish(staged, release.version)
