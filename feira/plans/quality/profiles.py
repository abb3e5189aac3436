"""Column profiles of the silver tables, for comparing data against a stored baseline."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import now

from feira.operators.frames import union_with_label
from feira.operators.profiles import compare_profiles, profile_columns
from feira.session import run_concurrently
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.schemas import (
    ITEMS,
    PAYMENT_COUNTS,
    PAYMENTS,
    PRODUCT_MEASURES,
    PRODUCTS,
    REVIEWS,
    TableSpec,
)
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable

_NUMERIC_COLUMNS = {
    ITEMS: ("order_item_id", "price", "freight_value"),
    PAYMENTS: (*PAYMENT_COUNTS, "payment_value"),
    REVIEWS: ("review_score",),
    PRODUCTS: PRODUCT_MEASURES,
}
_MONITORED_COLUMNS = {
    ITEMS: ("price", "freight_value"),
    PAYMENTS: ("payment_value",),
    REVIEWS: ("review_score",),
    PRODUCTS: ("product_weight_g",),
}


def numeric_profile(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Profile every numeric silver column and append the snapshot to the profile history."""
    shop = open_shop(spark, source)
    snapshot = _profile_tables(_NUMERIC_COLUMNS, shop.tables(*_NUMERIC_COLUMNS))
    history = StoredTable(
        resolve_work_folder(spark, work_dir) / "checks/numeric_profiles"
    )
    history.append(
        snapshot.withColumn("taken_at", now()), f"snapshot: {history.commits}"
    )
    return history.latest_part().drop("taken_at")


def dedup_profile_diff(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Write deduplicated copies of the tables and compare their profiles before and after."""
    shop = open_shop(spark, source)
    output_dir = resolve_work_folder(spark, work_dir) / "deduplicated"
    version = shop.version(*_MONITORED_COLUMNS)
    tables = shop.tables(*_MONITORED_COLUMNS)
    profile_before = StoredTable(output_dir / "profile_before").replace(
        _profile_tables(_MONITORED_COLUMNS, tables), version
    )
    deduplicated_tables = run_concurrently(
        spark,
        [
            partial(StoredTable(output_dir / spec.name).replace, df.distinct(), version)
            for spec, df in zip(_MONITORED_COLUMNS, tables)
        ],
    )
    profile_after = _profile_tables(_MONITORED_COLUMNS, deduplicated_tables)
    return compare_profiles(
        profile_before, profile_after, ["table_name", "column_name"]
    )


def _profile_tables(
    columns_by_table: Mapping[TableSpec, Iterable[str]], tables: list[DataFrame]
) -> DataFrame:
    profiles = {
        spec.name: profile_columns(df, columns_by_table[spec])
        for spec, df in zip(columns_by_table, tables)
    }
    return union_with_label(profiles, "table_name")
