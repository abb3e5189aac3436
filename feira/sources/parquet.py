"""Write DataFrames to new Parquet folders and collect metrics during the write."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from feira.functions.columns import alias_columns
from feira.session import shuffles_released
from feira.sources.folders import Folder, create_scratch_folder, scratch_scope

# Output is partitioned by this column when it is present.
PARTITION_COLUMN = "_partition"

# Write options for data dominated by hexadecimal IDs, which the default codec cannot compress.
ZSTD_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class WriteResult:
    """The location, schema and observed metrics of a Parquet write."""

    folder: Folder
    schema: StructType
    figures: dict[str, Any]

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.figures["rows"]

    def read(self) -> DataFrame:
        """Read the data back with its original schema."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def rows_by_partition(self) -> dict[str, int]:
        """Return the row count per partition, reading only the Parquet footers."""
        return (
            dict(self.read().groupBy(PARTITION_COLUMN).count().collect())
            if self.rows
            else {}
        )

    def inspect(self) -> DataFrame:
        """Read the data back with the schema inferred from the Parquet files."""
        return self.folder.spark.read.parquet(self.folder.path)


def write_parquet(
    df: DataFrame,
    folder: Folder,
    options: Mapping | None = None,
    /,
    **metrics: Column | str,
) -> WriteResult:
    """Write to a new folder, observing the row count and the aggregate ``metrics``.

    Metrics are collected by the write tasks, and Spark counts only one attempt per task.
    """
    observation = Observation()
    partition_columns = [name for name in df.columns if name == PARTITION_COLUMN]
    observed = df.observe(observation, *alias_columns(rows="count(*)", **metrics))
    observed.write.options(**(options or {})).parquet(
        folder.path, partitionBy=partition_columns or None
    )
    return WriteResult(folder, df.schema, observation.get)


def materialize(
    df: DataFrame, options: Mapping | None = None, /, **metrics: Column | str
) -> WriteResult:
    """Write an intermediate result to shared storage so that it survives executor loss."""
    return write_parquet(
        df, create_scratch_folder(df.sparkSession) / "rows", options, **metrics
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate files.

    Shuffle files are deleted after each step, and scratch tables after the result is written.
    """
    folder = create_scratch_folder(spark) / "rows"
    with scratch_scope(), shuffles_released(spark):
        return write_parquet(build(), folder).read()
