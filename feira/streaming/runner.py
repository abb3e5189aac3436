"""Run streaming jobs that process all available data, stop, and later resume from a checkpoint."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feira.errors import require
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.schemas import TableSpec
from feira.sources.shop import Source, open_shop
from feira.sources.tables import KeyedTable, StoredTable, partition_by_bucket

# Target number of micro-batches for a backlog; more are used if the file limit is reached.
_BATCHES = 3
_MAX_FILES_PER_BATCH = 2000

# Small row groups let many tasks read a replayed batch in parallel even if it has few files.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

BatchHandler = Callable[[DataFrame, str], None]


class StreamJob:
    """A streaming job's inputs, with its checkpoint and tables stored under ``streams/<name>``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Stored tables
    skip batches they have already committed, which gives exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, source: Source, work_dir: WorkDir, name: str
    ) -> None:
        self.shop = open_shop(spark, source)
        self._folder = resolve_work_folder(spark, work_dir) / "streams" / name

    def table(self, name: str, partition_expr: str | None = None) -> StoredTable:
        """Return a table stored in the job's directory."""
        return StoredTable(self._folder / name, partition_expr)

    def keyed_table(
        self, name: str, key_columns: Sequence[str], partition_expr: str | None = None
    ) -> KeyedTable:
        """Return a job table for upserts on ``key_columns``, bucketed on the first by default."""
        return KeyedTable(
            self._folder / name,
            key_columns,
            partition_expr or partition_by_bucket(key_columns[0]),
        )

    def stream(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Read an input table, or the given ``columns``, as a stream with the declared schema.

        Directories and streamable catalog tables are read directly, so the next run picks up new
        rows. Other sources are treated as static snapshots and replayed from a multi-file copy.
        """
        columns = columns or tuple(spec.columns)
        stream_df = self.shop.follow(spec, _create_stream_reader(self.shop.table(spec)))
        if stream_df is not None:
            return stream_df.select(*columns)
        snapshot = self._replayable_copy(spec, columns)
        (part,), df = snapshot.parts, snapshot.read()
        return (
            _create_stream_reader(df)
            .schema(df.schema)
            .parquet((snapshot.folder / part).path)
        )

    def run(self, stream_df: DataFrame, process_batch: BatchHandler) -> None:
        """Call ``process_batch`` with each available micro-batch and its batch ID."""
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, epoch_id: process_batch(batch_df, f"batch: {epoch_id}")
            )
            .option("checkpointLocation", (self._folder / "checkpoint").path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _replayable_copy(self, spec: TableSpec, columns: Sequence[str]) -> StoredTable:
        snapshot = self.table(f"arrivals/{spec.name}")
        version = self.shop.version(spec)
        if not snapshot.exists():
            df = self.shop.table(spec).select(*columns)
            write_options = {
                "maxRecordsPerFile": math.ceil(df.count() / _BATCHES),
                "parquet.block.size": _ROW_GROUP_BYTES,
            }
            snapshot.publish(snapshot.draft(df, write_options), version)
        require(
            snapshot.holds(version),
            f"{spec.name} has changed since this stream replayed it; deliver new rows as files"
            " in a folder, or start over in another work folder",
        )
        return snapshot


def _create_stream_reader(df: DataFrame) -> DataStreamReader:
    files_per_batch = min(
        max(round(len(df.inputFiles()) / _BATCHES), 1), _MAX_FILES_PER_BATCH
    )
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest file.
    return df.sparkSession.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
