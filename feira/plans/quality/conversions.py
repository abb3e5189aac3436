"""Checks on column data types and the effect of casts on their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from feira.functions.columns import safe_cast
from feira.functions.text import trim_to_null, to_moment
from feira.operators.frames import union_with_label, unpivot_metrics
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.schemas import (
    ITEMS,
    ORDER_CHANGES,
    ORDER_TIMESTAMPS,
    PAYMENTS,
    SILVER_TABLES,
    get_policy_type,
)
from feira.sources.shop import Source, open_shop

_AMOUNTS = {ITEMS: ("price", "freight_value"), PAYMENTS: ("payment_value",)}


def type_inventory_export(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Export each silver column's stored and policy types to CSV, and return the exported rows.

    Schema validation is skipped on purpose, since this job exists to report type mismatches.
    """

    def describe_columns(df: DataFrame) -> DataFrame:
        metrics = {
            name: {
                "position": f"{position}",
                "data_type": lit(dtype),
                "target_type": f"'{get_policy_type(name, dtype)}'",
                "conforms": f"{dtype == get_policy_type(name, dtype)}",
                "nulls": f"count(*) - count(`{name}`)",
            }
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        }
        return unpivot_metrics(df, metrics)

    tables = open_shop(spark, source).as_stored(*SILVER_TABLES)
    inventory = union_with_label(
        {spec.name: describe_columns(df) for spec, df in zip(SILVER_TABLES, tables)},
        "table_name",
    )
    export_dir = (
        resolve_work_folder(spark, work_dir) / "exports/type_inventory"
    ).new_child("export")
    # The inventory has one row per column, so a single file is enough at any data volume.
    sorted_inventory = inventory.coalesce(1).sortWithinPartitions(
        "table_name", "column_name"
    )
    sorted_inventory.write.csv(export_dir.path, header=True)
    return spark.read.csv(export_dir.path, inventory.schema, header=True)


def silver_type_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in each silver column that a cast to its policy type would lose or alter.

    A value is ``lost`` if it would become null and ``altered`` if a round-trip cast would not
    return the original. A ``safe`` column has neither, so its migration will succeed.
    """

    def build_metrics(name: str, dtype: str) -> dict[str, Column | str]:
        target_type = get_policy_type(name, dtype)
        column = col(f"`{name}`")
        lost = altered = lit(0).cast("bigint")
        if target_type != dtype:
            converted = safe_cast(column, dtype, target_type)
            lost = count(column) - count(converted)
            round_trip_matches = safe_cast(converted, target_type, dtype).eqNullSafe(
                column
            )
            altered = count_if(converted.isNotNull() & ~round_trip_matches)
        return {
            "data_type": lit(dtype),
            "target_type": f"'{target_type}'",
            "row_count": "count(*)",
            "lost": lost,
            "altered": altered,
        }

    tables = open_shop(spark, source).as_stored(*SILVER_TABLES)
    reports = {
        spec.name: unpivot_metrics(
            df, {name: build_metrics(name, dtype) for name, dtype in df.dtypes}
        )
        for spec, df in zip(SILVER_TABLES, tables)
    }
    return union_with_label(reports, "table_name").selectExpr(
        "*", "lost + altered = 0 AS safe"
    )


def rounding_cast_check(spark: SparkSession, source: Source) -> DataFrame:
    """Test casting the amounts to integers, distinguishing expected rounding from lost values."""

    def build_metrics(name: str) -> dict[str, Column | str]:
        int_value = safe_cast(name, "double", "int")
        return {
            "row_count": "count(*)",
            "nulls_before": f"count(*) - count({name})",
            "nulls_after": count_if(int_value.isNull()),
            "sum_before": f"sum({name})",
            "sum_after": F.sum(int_value),
            "values_rounded": count_if(int_value != col(name)),
        }

    tables = open_shop(spark, source).tables(*_AMOUNTS)
    reports = {
        spec.name: unpivot_metrics(
            df, {name: build_metrics(name) for name in _AMOUNTS[spec]}
        )
        for spec, df in zip(_AMOUNTS, tables)
    }
    return union_with_label(reports, "table_name").selectExpr(
        "*",
        """CASE WHEN nulls_after > nulls_before THEN 'lost'
                WHEN values_rounded > 0 THEN 'rounded'
                ELSE 'identical'
           END AS verdict""",
    )


def raw_type_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the unparseable values in each timestamp column of the order feed."""
    changes = open_shop(spark, source).table(ORDER_CHANGES)
    timestamps = changes.select(
        *[trim_to_null(name).alias(name) for name in ORDER_TIMESTAMPS]
    ).withColumns({f"{name}_value": to_moment(col(name)) for name in ORDER_TIMESTAMPS})

    def build_metrics(raw_col: str, parsed_col: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "missing": f"count(*) - count({raw_col})",
            "convertible": f"count({parsed_col})",
            "unconvertible": f"count({raw_col}) - count({parsed_col})",
            "earliest": f"min({parsed_col})",
            "latest": f"max({parsed_col})",
            "bad_example": f"min(IF({parsed_col} IS NULL, {raw_col}, NULL))",
            "conforms": f"count({raw_col}) = count({parsed_col})",
        }

    return unpivot_metrics(
        timestamps,
        {name: build_metrics(name, f"{name}_value") for name in ORDER_TIMESTAMPS},
    )
