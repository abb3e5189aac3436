"""Helpers for creating, combining, aggregating and deduplicating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feira.functions.columns import alias_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in dfs.items()
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def unpivot_metrics(
    df: DataFrame,
    metrics: Mapping[str, Mapping[str, Column | str]],
    label: str = "column_name",
) -> DataFrame:
    """Compute named aggregates in a single pass over ``df`` and return one row per label.

    Every label gets a row, even if ``df`` is empty.
    """
    structs = [
        struct(lit(name).alias(label), *alias_columns(**exprs))
        for name, exprs in metrics.items()
    ]
    return df.agg(array(*structs).alias("report")).selectExpr("inline(report)")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values (nulls lowest).

    Spark reduces each partition to one row per key before the shuffle (``WindowGroupLimit`` in
    the plan), so a key with many versions or duplicates does not cause skew.
    """
    window = Window.partitionBy(*key_cols).orderBy(
        *[F.expr(expr).desc() for expr in order_by]
    )
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.where("_rank = 1").drop("_rank")


def count_rows_per_key(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per ``key``, with one count column per input DataFrame.

    This shows where joins would drop or fan out rows, using one shuffle and no actual join.
    """
    key_dfs = {i: df.select(key) for i, df in enumerate(dfs.values())}
    count_exprs = {name: f"count_if(_frame = {i})" for i, name in enumerate(dfs)}
    return (
        union_with_label(key_dfs, "_frame")
        .groupBy(key)
        .agg(*alias_columns(**count_exprs))
    )
