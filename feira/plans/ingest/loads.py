"""Full loads that build a silver table from the complete history of one feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.errors import require
from feira.plans.ingest import feeds
from feira.plans.ingest.feeds import Feed
from feira.session import cached, run_concurrently
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable


def load_feed(
    spark: SparkSession, source: Source, work_dir: WorkDir, feed: Feed
) -> DataFrame:
    """Write the latest valid row per key to ``loads/<table>/silver`` and quarantine invalid rows.

    Neither table is published unless the counts of headers, valid rows and written rejects
    reconcile with the input row count. A run on unchanged input writes nothing.
    """
    shop = open_shop(spark, source)
    folder = resolve_work_folder(spark, work_dir) / "loads" / feed.target.name
    silver = StoredTable(folder / "silver")
    quarantine = StoredTable(folder / "quarantine")
    version = shop.version(feed.source)
    if silver.holds(version):
        return silver.read()

    raw_df = feed.rows(shop)
    with cached(feed.screen(raw_df)) as validated_df:
        status_counts, input_count = run_concurrently(
            spark,
            [validated_df.groupBy(feeds.STATUS_COLUMN).count().collect, raw_df.count],
        )
        silver_draft, quarantine_draft = run_concurrently(
            spark,
            [
                lambda: silver.draft(
                    feed.latest(validated_df).drop(feeds.VERSION_COLUMN)
                ),
                lambda: quarantine.draft(feed.rejects(validated_df)),
            ],
        )
    counts = {**dict(status_counts), feeds.BAD: quarantine_draft.rows}
    require(
        sum(counts.values()) == input_count,
        f"{feed.target.name}: read {input_count} rows, found {counts}",
    )
    quarantine.publish(quarantine_draft, version)
    silver.publish(silver_draft, version)
    return silver.read()


def orders_raw_to_silver(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Load each order's current state from the change feed; invalid rows never replace it."""
    return load_feed(spark, source, work_dir, feeds.ORDER_FEED)


def items_csv_to_silver(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Load the landed item exports, keeping the latest valid record for each order line."""
    return load_feed(spark, source, work_dir, feeds.ITEM_EXPORT)


def payments_csv_to_silver(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Load the landed payment exports, parsing counts as integers and rejecting decimal commas."""
    return load_feed(spark, source, work_dir, feeds.PAYMENT_EXPORT)


def customers_csv_to_silver(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Load the landed customer exports as strings to preserve leading zeros in zip codes."""
    return load_feed(spark, source, work_dir, feeds.CUSTOMER_EXPORT)


def products_csv_to_silver(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Load the landed product exports, converting float-formatted measures back to integers."""
    return load_feed(spark, source, work_dir, feeds.PRODUCT_EXPORT)


def reviews_csv_to_silver(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Load the latest version of each review, with comments intact and audit timestamps in UTC."""
    return load_feed(spark, source, work_dir, feeds.REVIEW_EXPORT)
