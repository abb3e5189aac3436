"""Customer retention and repeat purchase metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_agg, lag

from feira.functions.columns import alias_columns
from feira.functions.moments import month_label, full_days_between
from feira.plans.orders import PURCHASE_TABLES, purchases
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable

# Purchases with this number or higher are reported in a single bucket.
_MAX_PURCHASE_NUMBER = 5

# 2^14 registers: about 8 kB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first purchase month."""
    # The set of months is bounded by the date range, regardless of purchase frequency.
    customer_months = (
        purchases(open_shop(spark, source))
        .groupBy("customer_unique_id")
        .agg(*alias_columns(months="collect_set(trunc(date(data_compra), 'month'))"))
    )
    return (
        customer_months.selectExpr(
            "array_min(months) AS first", "explode(months) AS month"
        )
        .groupBy("first", "month")
        .agg(*alias_columns(active_customers="count(*)"))
        .select(
            *alias_columns(
                cohort=month_label("first"),
                months_since="12 * (year(month) - year(first)) + month(month) - month(first)",
                active_customers="active_customers",
                # The whole cohort is active in its first month, so the maximum is the cohort size.
                cohort_size="max(active_customers) OVER (PARTITION BY first)",
            )
        )
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def repurchase_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days since the previous purchase by purchase number, as a baseline for inactivity.

    A customer's purchases are never sorted in a single task. Same-day purchases have a gap of 0, so
    the daily count and first and last timestamps are enough, and the window runs over days only.
    """
    customer_window = Window.partitionBy("customer_unique_id").orderBy("day")
    daily_purchases = (
        purchases(open_shop(spark, source))
        .groupBy("customer_unique_id", *alias_columns(day="date(data_compra)"))
        .agg(
            *alias_columns(
                bought="count(*)",
                earliest="min(data_compra)",
                latest="max(data_compra)",
            )
        )
        .select(
            "bought",
            (F.sum("bought").over(customer_window) - col("bought")).alias(
                "bought_before"
            ),
            full_days_between(lag("latest").over(customer_window), "earliest").alias(
                "days_away"
            ),
        )
    )
    # Explode each day's first few purchases into one row each. A single weighted row represents
    # the rest, which all fall in the last bucket with a gap of 0.
    weighted_gaps = daily_purchases.selectExpr(
        "*", f"explode(sequence(1, least(bought, {_MAX_PURCHASE_NUMBER + 1}))) AS place"
    ).selectExpr(
        "bought_before + place AS number",
        "IF(place = 1, days_away, 0) AS days",
        f"IF(place > {_MAX_PURCHASE_NUMBER}, bought - {_MAX_PURCHASE_NUMBER}, 1) AS weight",
    )
    # An exact percentile keeps one counter per distinct gap, so its state is bounded by the date range.
    quantiles = "percentile(days, array(0.5, 0.9), weight)"
    return (
        weighted_gaps.filter("number > 1")
        .groupBy(
            *alias_columns(
                purchase_number=f"int(least(number, {_MAX_PURCHASE_NUMBER}))"
            )
        )
        .agg(
            *alias_columns(
                gaps="sum(weight)",
                # Each customer in a bucket has exactly one purchase with that bucket's number.
                customers=f"count_if(number <= {_MAX_PURCHASE_NUMBER})",
                mean_days="sum(days * weight) / sum(weight)",
                median_days=f"{quantiles}[0]",
                p90_days=f"{quantiles}[1]",
            )
        )
    )


def approx_active_customers(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Count purchases and estimate distinct buyers per month, per year and overall.

    A HyperLogLog sketch is stored for each month; ``buyers_between`` merges them for any other
    range without rescanning the orders.
    """
    shop = open_shop(spark, source)
    version = shop.version(*PURCHASE_TABLES)
    sketches = (
        purchases(shop)
        .groupBy(*alias_columns(month=month_label("data_compra")))
        .agg(
            *alias_columns(
                orders="count(*)",
                buyers=hll_sketch_agg("customer_unique_id", _HLL_LG_CONFIG_K),
            )
        )
    )
    return (
        _monthly_buyers_table(spark, work_dir)
        .replace(sketches, version)
        .selectExpr("*", "explode(array(month, left(month, 4), 'all')) AS period")
        .groupBy("period")
        .agg(*_period_aggregates())
    )


def buyers_between(
    spark: SparkSession, work_dir: WorkDir, start_month: str, end_month: str
) -> DataFrame:
    """Count purchases and estimate distinct buyers over an inclusive range of ``yyyy-MM`` months."""
    sketches = _monthly_buyers_table(spark, work_dir).read()
    return sketches.filter(col("month").between(start_month, end_month)).agg(
        *_period_aggregates()
    )


def _monthly_buyers_table(spark: SparkSession, work_dir: WorkDir) -> StoredTable:
    return StoredTable(resolve_work_folder(spark, work_dir) / "gold/monthly_buyers")


def _period_aggregates() -> list[Column]:
    return alias_columns(
        orders="coalesce(sum(orders), 0)",
        customers="hll_sketch_estimate(hll_union_agg(buyers))",
    )
