"""The whole flow in one restartable run: raw, bronze, silver, checks, marts, gold, dashboard."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feira.errors import require
from feira.operators.frames import create_small_dataframe
from feira.plans import gold, marts, quality, segments
from feira.plans.ingest.intake import Intake
from feira.plans.orders import (
    PURCHASE_TABLES,
    aggregate_items,
    join_orders_with_payments,
)
from feira.plans.publishing.gate import STAGED, validate_and_publish
from feira.plans.publishing.silver import merge_feeds, build_merged_shop
from feira.plans.segments.segmentation import describe_segments
from feira.session import cached, run_concurrently
from feira.sources.folders import Folder, WorkDir, resolve_work_folder
from feira.sources.releases import resolve_table
from feira.sources.schemas import ITEMS, LANDING, RAW_TABLES, SILVER_TABLES
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import StoredTable

_QUALITY_CHECKS = (
    quality.orphan_reconciliation,
    quality.join_completeness,
    quality.key_hygiene,
    quality.repeated_keys_report,
)

# The relations whose right side must have one row per key, or every mart would count rows twice.
_LOOKUP_JOINS = ("orders_customers", "items_products")

# The tables that a run stores, by layer, beside the two families of marts.
_TABLES_BY_LAYER = {
    "intake": ["ledger"],
    "silver": [spec.name for spec in SILVER_TABLES],
    "quarantine": [spec.name for spec in SILVER_TABLES],
    "checks": [
        "load_gate",
        "amounts_before",
        "amounts_after",
        *(c.__name__ for c in _QUALITY_CHECKS),
    ],
    "marts": ["sales_mart"],
    "gold": ["rfm", "customer_features", "customer_segments"],
    "models": ["segment_count_trials", "best_segments"],
    "dashboard": ["summary", "segments", "vips_at_risk"],
}


def raw_to_gold_run(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    tolerance: float = 0.05,
    most_incomplete: float = 0.25,
    wide_counts: bool = False,
) -> DataFrame:
    """Merge the landed files and the order feed into silver, check it, and build all that follows.

    Gives the number of rows in each table, which lies at ``<work_dir>/<layer>/<table_name>``.
    Silver gets the policy's types wherever they lose nothing. Every stage records the versions of
    the tables it was made from, so a rerun in the same ``work_dir`` finishes a stopped run, and
    otherwise writes only what new input has reached.

    A load that raises a share of orphans or missing amounts by more than ``tolerance`` does not
    reach silver and stops the run. So does silver in which more than ``most_incomplete`` of the
    orders lack a customer, an item or a payment, or in which a customer or product is listed twice.
    The marts and models of the last good run then stay in force.
    """
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    version = shop.version(*RAW_TABLES, *SILVER_TABLES) + "-wide" * wide_counts
    report = StoredTable(work / "run_report")
    if report.holds(version):
        return report.read()

    # A table with a wrong schema stops the run before anything is written.
    shop.tables(*RAW_TABLES, *SILVER_TABLES)
    intake = Intake(work)
    intake.take_in(shop.table(LANDING))
    staged = merge_feeds(shop, work, SILVER_TABLES, STAGED, typed=True, intake=intake)
    silver = build_merged_shop(spark, staged)
    # Ten of the jobs start from these two, and Spark finds them in its cache, shuffled by order.
    with cached(join_orders_with_payments(silver)), cached(
        aggregate_items(silver.table(ITEMS))
    ):
        failed = (
            validate_and_publish(shop, staged, work, tolerance)
            .filter("NOT passed")
            .collect()
        )
        require(
            not failed,
            f"the load was refused for {', '.join(row[0] for row in failed)}",
        )
        _run_quality_checks(silver, work, most_incomplete)
        sizes = _build_downstream_tables(silver, work, wide_counts)

    def size(layer: str, name: str) -> tuple[str, str, int]:
        return layer, name, resolve_table(work / layer / name).rows

    steps = [
        partial(size, layer, name)
        for layer, names in _TABLES_BY_LAYER.items()
        for name in names
    ]
    sizes += run_concurrently(spark, steps)
    ddl = "layer string, table_name string, row_count bigint"
    return report.replace(create_small_dataframe(spark, sorted(sizes), ddl), version)


def _run_quality_checks(silver: Shop, work: Folder, most_incomplete: float) -> None:
    """Store the checks of the merged tables, and stop if the marts would mislead."""

    def store(check: Callable[..., DataFrame]) -> DataFrame:
        table = StoredTable(work / "checks" / check.__name__)
        return table.replace(
            check(silver.spark, silver), silver.version(*SILVER_TABLES)
        )

    results = dict(
        zip(
            _QUALITY_CHECKS,
            run_concurrently(
                silver.spark, [partial(store, c) for c in _QUALITY_CHECKS]
            ),
        )
    )
    orphans = results[quality.orphan_reconciliation].first()
    require(
        orphans.gap <= most_incomplete * orphans.total_orders,
        f"{orphans.gap} of {orphans.total_orders} orders lack a customer, an item or a payment",
    )
    for join in results[quality.join_completeness].collect():
        multiplied = join.joined_rows > join.left_rows - join.left_unmatched
        require(
            not (multiplied and join.relation in _LOOKUP_JOINS),
            f"{join.relation} repeats rows",
        )


def _build_downstream_tables(
    silver: Shop, work: Folder, wide_counts: bool
) -> list[tuple[str, str, int]]:
    """Build marts, gold, model and dashboard tables; give the sizes of the two families' marts."""
    jobs = [
        marts.item_marts_rebuild,
        partial(marts.count_marts_rebuild, wide_counts=wide_counts),
        marts.sales_mart_build,
        marts.dashboard_summary,
        gold.customer_gold_features,
        segments.vip_churn_segments,
    ]
    spark = silver.spark
    item_marts, count_marts, *_ = run_concurrently(
        spark, [partial(job, spark, silver, work) for job in jobs]
    )
    StoredTable(work / "dashboard/segments").refresh(
        lambda: describe_segments(
            StoredTable(work / "gold/customer_segments").read(), "segment"
        ),
        silver.version(*PURCHASE_TABLES),
    )
    families = {"marts/item_marts": item_marts, "marts/count_marts": count_marts}
    return [
        (layer, *row[:2])
        for layer, sizes in families.items()
        for row in sizes.collect()
    ]
