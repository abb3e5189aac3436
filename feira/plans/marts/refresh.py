"""Incremental refresh of the stored sales mart from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from feira.operators.joins import restrict
from feira.plans.ingest.backlog import get_pending_batches
from feira.plans.ingest.feeds import (
    ORDER_FEED,
    VERSION_COLUMN,
    filter_newer_than_stored,
)
from feira.plans.marts.sales import sales_analytics, sales_mart_columns
from feira.plans.orders import IS_COMPLETE, ORDER_TABLES, build_order_facts
from feira.session import cached
from feira.sources.folders import Folder, WorkDir, resolve_work_folder
from feira.sources.parquet import WriteResult, materialize
from feira.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import TOMBSTONE_COLUMN, KeyedTable, partition_by_month


class IncrementalSalesMart:
    """A sales mart built from the silver tables and updated by upserting batches of order changes.

    Every stored row, including tombstones for removed orders, carries the version of the change
    that produced it. This lets a batch be applied in a single commit, and stale out-of-order
    changes be detected and ignored.
    """

    def __init__(self, shop: Shop, folder: Folder) -> None:
        """Open the mart, running a full build unless it was built from this silver version."""
        self._shop = shop
        self.table = KeyedTable(
            folder, ["id_pedido"], partition_by_month("data_compra")
        )
        initial_batch_id = f"silver {shop.version(*ORDER_TABLES)}"
        if not self.table.holds(initial_batch_id):
            metadata_columns = {
                VERSION_COLUMN: ORDER_FEED.silver_version(),
                TOMBSTONE_COLUMN: lit(False),
            }
            mart = sales_analytics(shop.spark, shop).withColumns(metadata_columns)
            self.table.replace(mart, initial_batch_id)

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Recompute and upsert the orders in the raw changes; skip an already applied batch."""
        if self.table.holds(batch_id):
            return
        with cached(ORDER_FEED.screen(changes)) as validated:
            latest_changes = materialize(ORDER_FEED.latest(validated))
        keys = latest_changes.read().selectExpr("order_id AS id_pedido")
        stored_rows = self.table.matching(keys, latest_changes.rows).withColumnRenamed(
            "id_pedido", "order_id"
        )
        stored_versions = materialize(
            stored_rows.select("order_id", "data_compra", VERSION_COLUMN)
        ).read()
        changed_orders = materialize(
            filter_newer_than_stored(
                latest_changes.read(), stored_versions, ORDER_FEED.key
            )
        )
        updates = (
            build_order_facts(self._narrowed_to(changed_orders))
            .join(changed_orders.read().select("order_id", VERSION_COLUMN), "order_id")
            .select(
                *sales_mart_columns(),
                VERSION_COLUMN,
                expr(f"NOT {IS_COMPLETE}").alias(TOMBSTONE_COLUMN),
            )
        )
        superseded = stored_versions.join(
            changed_orders.read(), "order_id", "left_semi"
        )
        self.table.upsert(
            updates, batch_id, superseded.withColumnRenamed("order_id", "id_pedido")
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the mart."""
        return self.table.read().drop(VERSION_COLUMN)

    def _narrowed_to(self, orders: WriteResult) -> Shop:
        """Return a ``Shop`` filtered to these orders and their customers, items and payments."""
        tables = {ORDERS.name: orders.read()}
        for spec, join_key in (
            (CUSTOMERS, "customer_id"),
            (ITEMS, "order_id"),
            (PAYMENTS, "order_id"),
        ):
            keys = tables[ORDERS.name].select(join_key)
            tables[spec.name] = restrict(self._shop.table(spec), keys, orders.rows)
        return Shop(self._shop.spark, tables)


def sales_mart_incremental_refresh(
    spark: SparkSession, source: Source, work_dir: WorkDir = None, *, batches: int = 2
) -> DataFrame:
    """Incrementally update the stored sales mart from the order feed.

    Changes since the last run are applied in ``batches`` equal time intervals. Orders are
    inserted, updated or deleted so that the result matches a full rebuild on the merged orders.
    """
    shop = open_shop(spark, source)
    mart = IncrementalSalesMart(
        shop, resolve_work_folder(spark, work_dir) / "marts/current_sales_mart"
    )
    pending_batches = get_pending_batches(
        ORDER_FEED.rows(shop), ORDER_FEED.sequence, mart.table.batches, batches
    )
    for batch_id, changes in pending_batches.items():
        mart.apply(changes, batch_id)
    return mart.read()
