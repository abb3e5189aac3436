"""Incremental refresh of all silver tables from their feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from feira.operators.frames import union_with_label, unpivot_metrics
from feira.plans.ingest.feeds import CSV_EXPORTS, ORDER_FEED
from feira.plans.ingest.intake import Intake
from feira.plans.ingest.merges import MergedOrders, MergedTable, count_lossy_casts
from feira.session import run_concurrently
from feira.sources.folders import Folder, WorkDir, resolve_work_folder
from feira.sources.schemas import ORDERS, RAW_TABLES, SILVER_TABLES, TableSpec
from feira.sources.shop import Shop, Source, open_shop

_FEEDS = {feed.target: feed for feed in (ORDER_FEED, *CSV_EXPORTS)}


def merge_feeds(
    shop: Shop,
    work: Folder,
    specs: Sequence[TableSpec],
    layer: str = "silver",
    *,
    typed: bool = False,
    intake: Intake | None = None,
) -> dict[str, MergedTable]:
    """Merge new records into the given tables in ``layer``, skipping the write for empty feeds.

    If ``typed`` is set, columns are cast to their policy types wherever the cast is lossless. If
    ``intake`` is provided, landed records are read from its bronze layer.
    """

    def merge_table(spec: TableSpec) -> MergedTable:
        feed = _FEEDS[spec]
        if spec is ORDERS:
            merged = MergedOrders(shop, work, layer)
        else:
            merged = MergedTable(shop, feed, work, layer)
        if intake and spec is not ORDERS:
            last_applied_run = (
                merged.table.high_water("intake run") if merged.applied else 0
            )
            batch_id = f"intake run: {intake.last_run_with(feed.dataset)}"
            merged.apply(intake.bronze(feed.dataset, last_applied_run), batch_id)
        else:
            merged.catch_up(feed.rows(shop))
        if typed:
            merged.conform()
        return merged

    shop.version(*specs)
    # Fail fast on a schema mismatch, before anything is merged.
    shop.tables(*RAW_TABLES, *specs)
    tables = run_concurrently(
        shop.spark, [partial(merge_table, spec) for spec in specs]
    )
    return {spec.name: merged for spec, merged in zip(specs, tables)}


def build_merged_shop(spark: SparkSession, tables: Mapping[str, MergedTable]) -> Shop:
    """Wrap merged tables in a ``Shop`` for downstream jobs, preserving each table's version."""
    dfs = {name: merged.read() for name, merged in tables.items()}
    return Shop(
        spark, dfs, {name: merged.table.version for name, merged in tables.items()}
    )


def silver_typed_refresh(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Merge all feeds into silver, cast to policy types where lossless, and profile the columns.

    A column keeps its original type if any value cannot be cast exactly (counted in ``misfits``).
    It is converted once a later load corrects those values, and reverts if a load adds another.
    """

    def profile_table(df: DataFrame) -> DataFrame:
        metrics = {}
        for (name, dtype), field in zip(df.dtypes, df.schema):
            is_numeric = isinstance(field.dataType, NumericType)
            metrics[name] = {
                "data_type": lit(dtype),
                "misfits": count_lossy_casts(name, dtype),
                "row_count": "count(*)",
                "nulls": f"count(*) - count({name})",
                "total": f"sum(double({name}))" if is_numeric else "double(NULL)",
            }
        return unpivot_metrics(df, metrics)

    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    silver = build_merged_shop(
        spark, merge_feeds(shop, work, SILVER_TABLES, typed=True)
    )
    return union_with_label(
        {spec.name: profile_table(silver.table(spec)) for spec in SILVER_TABLES},
        "table_name",
    )
