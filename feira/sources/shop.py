"""Access to a job's input tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feira.functions.columns import alias_columns
from feira.operators.frames import union_with_label
from feira.session import run_concurrently
from feira.sources.folders import Folder
from feira.sources.schemas import TableSpec

# Catalog table formats that support streaming reads.
_STREAMING_FORMATS = {"parquet", "orc", "json", "csv", "delta", "iceberg"}


class Shop:
    """The shop's tables as DataFrames, keyed by table name, from any source that Spark can read.

    ``version`` identifies the data snapshot, either for all tables or per table name. A restartable
    job reuses stored results only if they were built from the same version of its input tables, so
    without a version nothing is reused across ``Shop`` instances.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataframes: Mapping[str, DataFrame],
        version: str | Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._frames = dict(dataframes)
        self._version = version or uuid.uuid4().hex

    def as_stored(self, *specs: TableSpec) -> list[DataFrame]:
        """Return the tables without schema validation, opening each only once."""
        unopened_specs = [spec for spec in specs if spec.name not in self._frames]
        loaders = [partial(self._open, spec) for spec in unopened_specs]
        for spec, df in zip(unopened_specs, run_concurrently(self.spark, loaders)):
            self._frames.setdefault(spec.name, df)
        return [self._frames[spec.name] for spec in specs]

    def tables(self, *specs: TableSpec) -> list[DataFrame]:
        """Return the tables, each validated against its declared schema."""
        return [spec.checked(df) for spec, df in zip(specs, self.as_stored(*specs))]

    def table(self, spec: TableSpec) -> DataFrame:
        """Return one table, validated against its declared schema."""
        return self.tables(spec)[0]

    def version(self, *specs: TableSpec) -> str:
        """Return a version string that changes whenever any of these tables changes."""
        if isinstance(self._version, str):
            return self._version
        return _digest(f"{spec.name} {self._version[spec.name]}" for spec in specs)

    def follow(self, spec: TableSpec, reader: DataStreamReader) -> DataFrame | None:
        """Return the table as a stream that picks up new rows, or None if unsupported."""
        return None

    def _open(self, spec: TableSpec) -> DataFrame:
        raise LookupError(
            f"the job needs the table {spec.name}, which the shop was not given"
        )


class CatalogShop(Shop):
    """Tables in a namespace of any Spark catalog, such as a metastore or a JDBC database.

    ``name_overrides`` maps declared table names to catalog names where they differ. Unless
    ``version`` is given, a file-based table is versioned by a hash of its file paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name_overrides: Mapping[str, str] | None = None,
        version: str | None = None,
    ) -> None:
        super().__init__(spark, {}, version)
        self._namespace = namespace
        self._names = dict(name_overrides or {})
        self._is_named = version is not None
        self._digests: dict[str, str] = {}

    def version(self, *specs: TableSpec) -> str:
        if self._is_named:
            return super().version(*specs)
        for spec, df in zip(specs, self.as_stored(*specs)):
            if spec.name not in self._digests:
                files = [] if self._is_view(spec) else df.inputFiles()
                self._digests[spec.name] = (
                    _digest(files) if files else super().version(spec)
                )
        return _digest(self._digests[spec.name] for spec in specs)

    def follow(self, spec: TableSpec, reader: DataStreamReader) -> DataFrame | None:
        details = self.spark.sql(f"DESCRIBE EXTENDED {self._name(spec)}").collect()
        providers = {
            row.data_type.lower() for row in details if row.col_name == "Provider"
        }
        return (
            reader.table(self._name(spec)) if providers & _STREAMING_FORMATS else None
        )

    def _open(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self._name(spec))

    def _name(self, spec: TableSpec) -> str:
        return f"{self._namespace}.{self._names.get(spec.name, spec.name)}"

    def _is_view(self, spec: TableSpec) -> bool:
        return self.spark.catalog.getTable(self._name(spec)).tableType in (
            "VIEW",
            "TEMPORARY",
        )


class ParquetShop(Shop):
    """Tables stored in one directory as ``<table>.parquet``, each a file or a directory of files.

    Each table's files are listed once, so all reads through one instance see the same snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: str | os.PathLike) -> None:
        super().__init__(spark, {})
        self._data_dir = os.fspath(data_dir).rstrip("/")
        self._digests: dict[str, int] = {}

    def version(self, *specs: TableSpec) -> str:
        """Return a hash of file paths, sizes and modification times, without reading contents.

        Each table's hash is computed once. Call this before reading the table, so that the version
        never includes a file that arrived too late to be read.
        """
        file_listings = {
            spec.name: self._files(spec)
            for spec in specs
            if spec.name not in self._digests
        }
        if file_listings:
            digest_agg = alias_columns(
                digest="bit_xor(xxhash64(path, length, modificationTime))"
            )
            digests_df = (
                union_with_label(file_listings, "name").groupBy("name").agg(*digest_agg)
            )
            # The files are already listed, so it is safe to open the tables concurrently.
            digest_rows, _ = run_concurrently(
                self.spark, [digests_df.collect, partial(self.as_stored, *specs)]
            )
            for name in file_listings:
                self._digests.setdefault(name, dict(digest_rows).get(name, 0))
        return f"{sum(self._digests[spec.name] for spec in specs) % 2**64:016x}"

    def follow(self, spec: TableSpec, reader: DataStreamReader) -> DataFrame | None:
        if not Folder(self.spark, self.path(spec)).exists():
            return None
        return reader.schema(self.table(spec).schema).parquet(self.path(spec))

    def path(self, spec: TableSpec) -> str:
        """Return the path to the table's Parquet file or directory."""
        return f"{self._data_dir}/{spec.name}.parquet"

    def _open(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.parquet(self.path(spec))

    def _files(self, spec: TableSpec) -> DataFrame:
        files_df = self.spark.read.load(
            self.path(spec), "binaryFile", recursiveFileLookup=True
        )
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)


Source = str | os.PathLike | Shop


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Resolve a job's ``source`` argument to a ``Shop``."""
    return source if isinstance(source, Shop) else ParquetShop(spark, source)


def _digest(values: Iterable[str]) -> str:
    return sha256("\n".join(sorted(values)).encode()).hexdigest()[:16]
