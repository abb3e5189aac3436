"""Publish silver tables to the session catalog and expose each mart as a live view over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from feira.operators.frames import create_small_dataframe
from feira.plans.marts.catalogue import refresh_views, register_views
from feira.plans.marts.releases import ITEM_MART_INPUTS
from feira.plans.orders import build_order_carts, join_orders_with_payments
from feira.plans.publishing.silver import merge_feeds, build_merged_shop
from feira.session import cached, run_concurrently
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.parquet import ZSTD_OPTIONS
from feira.sources.schemas import CUSTOMERS, ITEMS, PAYMENTS, TableSpec
from feira.sources.shop import CatalogShop, Source, open_shop

# Column summed as a control total to detect changes in each view; defaults to total_pedidos.
_CONTROL_TOTAL_COLUMNS = {
    "sales_analytics": "faturamento_produtos",
    "item_outliers": "teto_preco",
    "product_price_distribution": "media",
    "order_multi_item": "total_produtos",
    "freight_share": "total_produtos",
    "category_revenue": "receita_total_produtos",
    "orders_by_hour_state": "quantidade_pedidos",
    "basket_size_distribution": "quantidade_pedidos",
}

# The report names each view after the job that materializes the same rows.
_REPORT_ALIASES = {"sales_analytics": "sales_mart_build"}

# Bucket these tables by the views' grouping or join key to avoid a shuffle.
_BUCKET_KEYS = {ITEMS: "order_id", PAYMENTS: "order_id", CUSTOMERS: "customer_id"}
_BUCKET_ROWS = 500_000

# Each task writes one file per bucket. Above this many buckets, repartition before writing.
_FILES_PER_TASK = 200


def catalog_live_views(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Publish silver and fourteen views to the catalog, load the feeds, and report view changes.

    The tables are created in a new namespace, whose name also prefixes the views. The views are
    defined once and not materialized, so the before and after metrics come from the same views.
    """
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    location = (work / "catalog").new_child("silver")
    namespace = location.name.replace("-", "_").lower()
    source_tables = dict(zip(ITEM_MART_INPUTS, shop.tables(*ITEM_MART_INPUTS)))
    table_names = {spec: f"{namespace}.{spec.name}" for spec in source_tables}
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {location.path!r}")
    max_row_count = max(source_tables[spec].count() for spec in _BUCKET_KEYS)
    num_buckets = max(
        spark.sparkContext.defaultParallelism, max_row_count // _BUCKET_ROWS
    )

    def build_writer(spec: TableSpec, df: DataFrame) -> DataFrameWriter:
        if spec in _BUCKET_KEYS and num_buckets > _FILES_PER_TASK:
            df = df.repartition(num_buckets, _BUCKET_KEYS[spec])
        return df.write.options(**ZSTD_OPTIONS)

    def create_table(spec: TableSpec) -> None:
        writer = build_writer(spec, source_tables[spec])
        bucket_key = _BUCKET_KEYS.get(spec)
        (
            writer.bucketBy(num_buckets, bucket_key) if bucket_key else writer
        ).saveAsTable(table_names[spec])

    def overwrite_table(spec: TableSpec, df: DataFrame) -> None:
        build_writer(spec, df).insertInto(table_names[spec], overwrite=True)

    run_concurrently(spark, [partial(create_table, spec) for spec in source_tables])
    catalog_shop = CatalogShop(spark, namespace)
    carts = build_order_carts(catalog_shop)
    views = register_views(spark, catalog_shop, f"{namespace}_", carts)
    metrics = partial(
        _compute_control_totals,
        spark,
        views,
        [join_orders_with_payments(catalog_shop), carts],
    )

    before, merged = run_concurrently(
        spark, [metrics, partial(merge_feeds, shop, work, list(source_tables))]
    )
    merged_shop = build_merged_shop(spark, merged)
    run_concurrently(
        spark,
        [
            partial(overwrite_table, spec, merged_shop.table(spec))
            for spec in source_tables
        ],
    )
    refresh_views(spark, views.values())
    after = metrics()
    rows = [
        (
            _REPORT_ALIASES.get(mart, mart),
            row_count,
            after[mart][0],
            total,
            after[mart][1],
        )
        for mart, (row_count, total) in before.items()
    ]
    metrics = (
        "rows_before bigint, rows_after bigint, total_before double, total_after double"
    )
    return create_small_dataframe(spark, rows, f"view_name string, {metrics}")


def _compute_control_totals(
    spark: SparkSession, views: Mapping[str, str], shared: Sequence[DataFrame]
) -> dict[str, tuple]:
    """Return the row count and control total of each mart's view.

    The ``shared`` joins underlying the views are computed once and cached for this call only.
    """

    def query_totals(mart: str) -> tuple:
        column = _CONTROL_TOTAL_COLUMNS.get(mart, "total_pedidos")
        totals = spark.sql(f"SELECT count(*), sum(double({column})) FROM {views[mart]}")
        return tuple(totals.first())

    with ExitStack() as stack:
        # Spark only knows that a cache is partitioned by order once it has been materialized.
        for df in shared:
            stack.enter_context(cached(df)).count()
        return dict(
            zip(
                views,
                run_concurrently(
                    spark, [partial(query_totals, mart) for mart in views]
                ),
            )
        )
