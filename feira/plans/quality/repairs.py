"""Repair malformed join keys and measure their impact on the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feira.functions.columns import alias_columns
from feira.functions.money import sum_cents, to_money
from feira.functions.text import normalize_key
from feira.operators.frames import count_rows_per_key, union_with_label
from feira.operators.joins import join_lookup
from feira.plans.orders import (
    IS_COMPLETE,
    ORDER_TABLES,
    PURCHASE_TABLES,
    build_order_facts,
)
from feira.sources.parquet import materialize
from feira.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, TableSpec
from feira.sources.shop import Shop, Source, open_shop

# Maps each key column of the orders table to the tables that reference it.
_REFERENCING_TABLES = {"order_id": (ITEMS, PAYMENTS), "customer_id": (CUSTOMERS,)}

# Truncated keys shorter than this are too ambiguous to match by prefix.
_MIN_PREFIX_LENGTH = 16


def orphan_key_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return each key that matches no order, its likely cause and, if unambiguous, its repair.

    Match tests, in priority order: 0, equal after trimming; 1, equal after also lowercasing; 2, the
    normalized orphan is a prefix of the normalized candidate. Pairing orphans with candidates would
    be quadratic for keys that share a prefix. Instead, candidates are counted per key variant that
    passes a test, and each orphan joins to those counts on its own three variants.
    """
    shop = open_shop(spark, source)
    orphans = materialize(_find_orphan_keys(shop)).read()
    variants = orphans.selectExpr(
        "*", "posexplode(array(trim(key), clean, clean)) AS (test, form)"
    )
    return (
        variants.join(
            _find_match_candidates(shop, orphans), ["kind", "form", "test"], "left"
        )
        .groupBy("table_name", "key", "row_count")
        .agg(
            *alias_columns(
                first="min(IF(candidates > 0, struct(test, candidates, candidate), NULL))"
            )
        )
        .selectExpr(
            "table_name",
            "key AS orphan_key",
            "row_count",
            "decode(first.test, 0, 'spaces', 1, 'case', 2, 'truncated', 'unknown') AS cause",
            "coalesce(first.candidates, 0) AS candidates",
            "IF(first.candidates = 1, first.candidate, NULL) AS repaired_key",
        )
    )


def recovered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders the sales mart would gain if all unambiguous key repairs were applied.

    Each row shows which data was missing and the amounts involved, to assess the repair's value.
    """
    shop = open_shop(spark, source)
    repairs = materialize(
        orphan_key_repair(spark, shop).filter("repaired_key IS NOT NULL")
    ).read()

    def aggregate_repaired_rows(
        spec: TableSpec, key: str, **aggregations: Column | str
    ) -> DataFrame:
        """Aggregate the table's orphan rows by their repaired key."""
        key_mapping = repairs.filter(col("table_name") == spec.name).withColumnRenamed(
            "orphan_key", key
        )
        orphans = join_lookup(shop.table(spec), key_mapping, key)
        return orphans.groupBy(col("repaired_key").alias(key)).agg(
            *alias_columns(**aggregations)
        )

    items = aggregate_repaired_rows(
        ITEMS, "order_id", new_items="true", new_goods=sum_cents("price")
    )
    payments = aggregate_repaired_rows(
        PAYMENTS, "order_id", new_payments="true", new_paid=sum_cents("payment_value")
    )
    customers = repairs.filter(col("table_name") == CUSTOMERS.name)
    customers = customers.selectExpr(
        "repaired_key AS customer_id", "true AS new_customer"
    ).distinct()
    flagged_orders = join_lookup(shop.table(ORDERS), customers, "customer_id")
    return (
        build_order_facts(shop)
        .filter(f"NOT {IS_COMPLETE}")
        .join(flagged_orders.select("order_id", "new_customer"), "order_id", "left")
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .filter("has_customer OR new_customer")
        .filter("(has_items OR new_items) AND (has_payments OR new_payments)")
        .select(
            "order_id",
            "status_pedido",
            *alias_columns(
                lacked_customer="NOT has_customer",
                lacked_items="NOT has_items",
                lacked_payments="NOT has_payments",
                goods=to_money(
                    "coalesce(goods_cents + new_goods, goods_cents, new_goods)"
                ),
                paid=to_money("coalesce(paid_cents + new_paid, paid_cents, new_paid)"),
            ),
        )
    )


def customer_history_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose order count or spend would increase with normalized join keys.

    The raw-key and normalized-key joins run in a single pass, since nearly all rows are the same
    in both. Normalized keys may not be unique, so each side is pre-aggregated by key.
    """
    orders, customers, payments = open_shop(spark, source).tables(*PURCHASE_TABLES)
    # A sum is null if and only if that variant of the key has no payments.
    payment_totals = (
        _expand_key_variants(payments, "order_id")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                cents_exact=sum_cents("IF(exact, coalesce(payment_value, 0), NULL)"),
                cents_clean=sum_cents("IF(clean, coalesce(payment_value, 0), NULL)"),
            )
        )
    )
    customer_totals = (
        _expand_key_variants(orders, "order_id", "customer_id")
        .join(payment_totals, "order_id")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                orders_exact="count(cents_exact) FILTER (WHERE exact)",
                orders_clean="count(cents_clean) FILTER (WHERE clean)",
                cents_exact="sum(cents_exact) FILTER (WHERE exact)",
                cents_clean="sum(cents_clean) FILTER (WHERE clean)",
            )
        )
    )
    return (
        _expand_key_variants(
            customers.filter("customer_unique_id IS NOT NULL"), "customer_id"
        )
        .join(customer_totals, "customer_id")
        # Deduplicate a customer's rows that share a normalized key, so its orders count only once.
        .groupBy("customer_unique_id", *customer_totals.columns)
        .agg(*alias_columns(exact="bool_or(exact)", clean="bool_or(clean)"))
        .groupBy("customer_unique_id")
        .agg(
            *alias_columns(
                orders_exact="sum(IF(exact, orders_exact, 0))",
                orders_clean="sum(IF(clean, orders_clean, 0))",
                paid_exact=to_money("sum(IF(exact, coalesce(cents_exact, 0), 0))"),
                paid_clean=to_money("sum(IF(clean, coalesce(cents_clean, 0), 0))"),
            )
        )
        .filter("orders_exact <> orders_clean OR paid_exact <> paid_clean")
        .selectExpr("*", "orders_exact = 0 AS vanished")
    )


def _expand_key_variants(df: DataFrame, *keys: str) -> DataFrame:
    """Emit each row with raw (``exact``) and normalized (``clean``) keys, or once if they match."""
    normalized_keys = {f"_clean_{key}": normalize_key(key) for key in keys}
    is_normalized = " AND ".join(f"{key} <=> _clean_{key}" for key in keys)
    return (
        df.withColumns(normalized_keys)
        .selectExpr(
            "*",
            f"explode(IF({is_normalized}, array(true), array(true, false))) AS exact",
        )
        .selectExpr("*", f"NOT exact OR {is_normalized} AS clean")
        .withColumns({key: expr(f"IF(exact, {key}, _clean_{key})") for key in keys})
        .drop(*normalized_keys)
    )


def _find_orphan_keys(shop: Shop) -> DataFrame:
    """Return each referencing table's keys that match no order, with ``kind`` and row count."""
    tables = dict(zip(ORDER_TABLES, shop.tables(*ORDER_TABLES)))
    orphans = {
        key_column: count_rows_per_key(
            {spec.name: tables[spec] for spec in (ORDERS, *referencing_specs)},
            key_column,
        )
        .filter(f"{ORDERS.name} = 0")
        .withColumnRenamed(key_column, "key")
        .unpivot(
            "key", [spec.name for spec in referencing_specs], "table_name", "row_count"
        )
        for key_column, referencing_specs in _REFERENCING_TABLES.items()
    }
    return _with_key_prefix(union_with_label(orphans, "kind").filter("row_count > 0"))


def _find_match_candidates(shop: Shop, orphans: DataFrame) -> DataFrame:
    """Count matching keys in the orders table per ``test`` and ``form``, keeping one candidate.

    Only keys that share an orphan's prefix (``stem``) can match, and they are truncated only to
    the lengths of those orphans.
    """
    known_keys = {
        key_column: shop.table(ORDERS).selectExpr(f"{key_column} AS key")
        for key_column in _REFERENCING_TABLES
    }
    orphan_prefixes = orphans.groupBy("stem").agg(
        *alias_columns(lengths="sort_array(collect_set(length(clean)))")
    )
    truncations_sql = f"""transform(
        filter(lengths, n -> n BETWEEN {_MIN_PREFIX_LENGTH} AND length(clean)), n -> left(clean, n))"""
    return (
        join_lookup(
            _with_key_prefix(union_with_label(known_keys, "kind")),
            orphan_prefixes,
            "stem",
        )
        .distinct()
        .selectExpr(
            "*",
            f"posexplode(array(trim(key), clean) || {truncations_sql}) AS (place, form)",
        )
        .groupBy("kind", "form", *alias_columns(test="least(place, 2)"))
        .agg(*alias_columns(candidates="count(*)", candidate="min(key)"))
    )


def _with_key_prefix(df: DataFrame) -> DataFrame:
    normalized = df.withColumn("clean", normalize_key("key"))
    return normalized.selectExpr("*", f"left(clean, {_MIN_PREFIX_LENGTH}) AS stem")
