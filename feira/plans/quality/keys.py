"""Join key quality checks: whitespace padding, uppercase, truncation and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from feira.functions.columns import alias_columns
from feira.operators.frames import create_small_dataframe, union_with_label
from feira.operators.joins import split_by_bloom_filter
from feira.sources.parquet import materialize
from feira.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SILVER_TABLES,
)
from feira.sources.shop import Source, open_shop

_JOIN_KEYS = (
    (ORDERS, "order_id"),
    (ITEMS, "order_id"),
    (PAYMENTS, "order_id"),
    (REVIEWS, "order_id"),
    (ORDERS, "customer_id"),
    (CUSTOMERS, "customer_id"),
    (ITEMS, "product_id"),
    (PRODUCTS, "product_id"),
)

# The expected unique key of each table.
_ROW_KEYS = {
    ITEMS: ("order_id", "order_item_id"),
    PAYMENTS: ("order_id", "payment_sequential"),
    REVIEWS: ("review_id", "order_id"),
    CUSTOMERS: ("lower(trim(customer_id))",),
}


def key_hygiene(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, padded, uppercase and unusually short values of each join key."""
    tables = dict(zip(SILVER_TABLES, open_shop(spark, source).tables(*SILVER_TABLES)))
    indexed_keys = dict(enumerate(_JOIN_KEYS))
    key_dfs = {
        i: tables[spec].selectExpr(f"{key} AS key")
        for i, (spec, key) in indexed_keys.items()
    }
    counts_by_length = (
        union_with_label(key_dfs, "number")
        .groupBy("number", *alias_columns(length="length(trim(key))"))
        .agg(
            *alias_columns(
                rows="count(*)",
                padded="count_if(startswith(key, ' ') OR endswith(key, ' '))",
                upper_case="count_if(key RLIKE '[A-Z]')",
            )
        )
    )
    key_metadata = create_small_dataframe(
        spark,
        [(i, spec.name, key) for i, (spec, key) in indexed_keys.items()],
        "number int, table_name string, column_name string",
    )
    most_frequent_length = (
        "max_by(length, IF(length IS NULL, NULL, struct(rows, length)))"
    )
    return (
        key_metadata.join(counts_by_length, "number", "left")
        .fillna(0, ["rows", "padded", "upper_case"])
        .selectExpr(
            "*",
            f"{most_frequent_length} OVER (PARTITION BY table_name, column_name) AS usual",
        )
        .groupBy("table_name", "column_name")
        .agg(
            *alias_columns(
                row_count="sum(rows)",
                nulls="sum(IF(length IS NULL, rows, 0))",
                padded="sum(padded)",
                upper_case="sum(upper_case)",
                usual_length="max(usual)",
                min_length="min(length)",
                max_length="max(length)",
                too_short="sum(IF(length < usual, rows, 0))",
            )
        )
    )


def repeated_keys_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each table's duplicate rows and keys with conflicting rows, which fan out joins."""
    tables = dict(zip(_ROW_KEYS, open_shop(spark, source).tables(*_ROW_KEYS)))
    reports = {
        spec.name: _profile_duplicate_keys(tables[spec], key_exprs)
        for spec, key_exprs in _ROW_KEYS.items()
    }
    return union_with_label(reports, "table_name")


def _profile_duplicate_keys(df: DataFrame, key_exprs: tuple[str, ...]) -> DataFrame:
    """Count duplicate keys, shuffling only rows with a repeated key hash; the rest are unique."""
    hashed = df.withColumn("_key_hash", xxhash64(*map(expr, key_exprs)))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    duplicate_candidates, unique_key_rows = split_by_bloom_filter(
        hashed, duplicate_hashes.read(), duplicate_hashes.rows
    )
    distinct_rows = duplicate_candidates.groupBy(*df.columns).agg(
        *alias_columns(copies="count(*)")
    )
    candidate_counts = distinct_rows.groupBy(*map(expr, key_exprs)).agg(
        *alias_columns(rows="sum(copies)", variants="count(*)")
    )
    key_counts = candidate_counts.select("rows", "variants").union(
        unique_key_rows.selectExpr("1L", "1L")
    )
    return key_counts.agg(
        *alias_columns(
            row_count="coalesce(sum(rows), 0)",
            distinct_rows="coalesce(sum(variants), 0)",
            distinct_keys="count(*)",
            repeated_keys="count_if(rows > 1)",
            conflicting_keys="count_if(variants > 1)",
            most_rows_per_key="coalesce(max(rows), 0)",
        )
    )
