"""Quality gate that blocks a silver load if the rate of orphan rows or null amounts increases."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feira.operators.frames import (
    count_rows_per_key,
    create_small_dataframe,
    union_by_name,
    unpivot_metrics,
)
from feira.operators.profiles import profile_columns
from feira.plans.ingest.merges import MergedTable
from feira.plans.marts.sales import sales_mart_build
from feira.plans.orders import ORDER_TABLES, build_order_facts
from feira.plans.publishing.silver import merge_feeds, build_merged_shop
from feira.session import run_concurrently
from feira.sources.folders import Folder, WorkDir, resolve_work_folder
from feira.sources.releases import Release, publish_tables, get_published_tables
from feira.sources.schemas import ITEMS, PAYMENTS, PRODUCTS
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import StoredTable

# Staging area where loads are merged before validation. ``silver/<table>`` serves the last to pass.
STAGED = "silver/staged"

_VALIDATED_TABLES = (*ORDER_TABLES, PRODUCTS)
_RELATION_FLAGS = {
    "orders_customers": "has_customer",
    "orders_items": "has_items",
    "orders_payments": "has_payments",
}


def silver_load_gate(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    tolerance: float = 0.005,
) -> DataFrame:
    """Merge the feeds, publish if all checks pass, and build the sales mart from published data.

    Each of the seven checks passes if its invalid row rate rose by at most ``tolerance``. A
    rejected load stays in ``silver/staged`` for inspection; later corrections are merged into it.
    """
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    check_results = validate_and_publish(
        shop, merge_feeds(shop, work, _VALIDATED_TABLES, STAGED), work, tolerance
    )
    mart = sales_mart_build(spark, _load_published_shop(shop, work), work)
    is_published = check_results.filter("NOT passed").isEmpty()
    return check_results.withColumns(
        {
            "published": lit(is_published),
            "mart_orders": lit(mart.count()).cast("bigint"),
        }
    )


def validate_and_publish(
    source_shop: Shop, staged: Mapping[str, MergedTable], work: Folder, tolerance: float
) -> DataFrame:
    """Validate staged tables against the published ones, and publish them together if they pass.

    Until a load has passed, ``source_shop`` is the baseline. The check results and the before and
    after profiles of the amount columns are stored under ``checks``.
    """
    staged_shop = build_merged_shop(source_shop.spark, staged)
    version = staged_shop.version(*_VALIDATED_TABLES)

    def collect_metrics(phase: str, shop: Shop) -> dict[str, tuple[int, int]]:
        amount_profile = StoredTable(work / f"checks/amounts_{phase}").replace(
            _profile_amounts(shop), version
        )
        null_counts = amount_profile.selectExpr(
            "column_name AS check_name", "row_count", "nulls AS faulty"
        )
        # Orphan counts are stored by version, so the next load can reuse them as its baseline.
        release = Release(work / "checks/orphans", shop.version(*_VALIDATED_TABLES))
        orphan_counts = release.table("counts").refresh(
            partial(_count_orphans, shop), release.version
        )
        return {
            name: counts
            for name, *counts in union_by_name([orphan_counts, null_counts]).collect()
        }

    def run_checks() -> DataFrame:
        tasks = [
            partial(collect_metrics, "before", _load_published_shop(source_shop, work)),
            partial(collect_metrics, "after", staged_shop),
        ]
        metrics_before, metrics_after = run_concurrently(source_shop.spark, tasks)
        rows = []
        for name, (rows_before, faulty_before) in sorted(metrics_before.items()):
            rows_after, faulty_after = metrics_after[name]
            threshold = Fraction(faulty_before, rows_before or 1) + Fraction(
                str(tolerance)
            )
            passed = Fraction(faulty_after, rows_after or 1) <= threshold
            rows.append(
                (name, rows_before, rows_after, faulty_before, faulty_after, passed)
            )
        metrics_ddl = "rows_before bigint, rows_after bigint, faulty_before bigint, faulty_after bigint"
        return create_small_dataframe(
            source_shop.spark, rows, f"check_name string, {metrics_ddl}, passed boolean"
        )

    check_results = StoredTable(work / "checks/load_gate").refresh(
        run_checks, f"{version} by {tolerance}"
    )
    if check_results.filter("NOT passed").isEmpty():
        tables = {name: merged.table for name, merged in staged.items()}
        publish_tables(work / "silver", get_published_tables(work / "silver") | tables)
    return check_results


def _load_published_shop(source_shop: Shop, work: Folder) -> Shop:
    tables = get_published_tables(work / "silver")
    if not tables:
        return source_shop
    dfs = {name: table.read() for name, table in tables.items()}
    return Shop(
        source_shop.spark, dfs, {name: table.version for name, table in tables.items()}
    )


def _profile_amounts(shop: Shop) -> DataFrame:
    items, payments = shop.tables(ITEMS, PAYMENTS)
    return union_by_name(
        [
            profile_columns(items, ["price", "freight_value"]),
            profile_columns(payments, ["payment_value"]),
        ]
    )


def _count_orphans(shop: Shop) -> DataFrame:
    order_metrics = {
        name: {"row_count": "count(*)", "faulty": f"count_if(NOT {flag})"}
        for name, flag in _RELATION_FLAGS.items()
    }
    product_counts = count_rows_per_key(
        {"items": shop.table(ITEMS), "listed": shop.table(PRODUCTS)}, "product_id"
    )
    item_metrics = {
        "row_count": "coalesce(sum(items), 0)",
        "faulty": "coalesce(sum(items) FILTER (WHERE listed = 0 OR product_id IS NULL), 0)",
    }
    return union_by_name(
        [
            unpivot_metrics(build_order_facts(shop), order_metrics, "check_name"),
            unpivot_metrics(
                product_counts, {"items_products": item_metrics}, "check_name"
            ),
        ]
    )
