"""Exactly-once ingestion of landed files into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, trim, when

from feira.functions.columns import alias_columns
from feira.functions.text import split_csv_record
from feira.operators.frames import create_small_dataframe
from feira.plans.ingest.feeds import CSV_EXPORTS
from feira.sources.folders import Folder, WorkDir, resolve_work_folder
from feira.sources.schemas import LANDING
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable

_FILE = ["dataset", "file_name"]
_RECORD_CLASSES = ("blank", "headers", "malformed", "wellformed")
_QUARANTINE = "set_aside"


class Intake:
    """Tracks landed files in a ledger and writes their well-formed records to ``bronze/<dataset>``.

    A run stages its records in a pending folder, commits the ledger, and only then moves them into
    bronze. A failure before the commit changes nothing; after the commit, the next run completes
    the move. Records that are not well-formed are quarantined in ``intake/set_aside``.
    """

    def __init__(self, work: Folder) -> None:
        self.ledger = StoredTable(work / "intake/ledger")
        self._work = work
        self._pending = work / "intake/pending"

    @property
    def runs(self) -> int:
        """The number of runs that have ingested files."""
        return int(self._last_run().partition("-")[0]) if self.ledger.exists() else 0

    def take_in(self, records_df: DataFrame) -> None:
        """Ingest the files in ``records_df`` that are not yet in the ledger."""
        self._finish_last_run()
        if self.ledger.exists():
            records_df = records_df.join(self.ledger.read(), _FILE, "left_anti")
            if records_df.isEmpty():
                return
        run_dir = self._pending.new_child(str(self.runs + 1))
        classified_df = _classify_records(records_df)
        classified_df.write.partitionBy("target").parquet(run_dir.path)
        staged_df = run_dir.spark.read.schema(classified_df.schema).parquet(
            run_dir.path
        )
        file_stats_df = staged_df.groupBy(*_FILE).agg(
            *alias_columns(loaded_at="max(loaded_at)", records="count(*)"),
            *alias_columns(
                **{name: f"count_if(class = '{name}')" for name in _RECORD_CLASSES}
            ),
        )
        self.ledger.append(file_stats_df, f"intake: {run_dir.name}")
        self._finish_last_run()

    def bronze(self, dataset: str, after_run: int = 0) -> DataFrame:
        """Read a dataset's raw, well-formed records from the runs after ``after_run``."""
        folder = self._work / "bronze" / dataset
        if not folder.exists():
            return create_small_dataframe(folder.spark, [], LANDING.ddl)
        records_df = folder.spark.read.schema(f"{LANDING.ddl}, run int").parquet(
            folder.path
        )
        return records_df.filter(col("run") > after_run).drop("run")

    def last_run_with(self, dataset: str) -> int:
        """Return the number of the last run with well-formed records for a dataset, or 0."""
        partitions = (self._work / "bronze" / dataset).names()
        return max((int(name.removeprefix("run=")) for name in partitions), default=0)

    def _last_run(self) -> str:
        return self.ledger.batches[-1].removeprefix("intake: ")

    def _finish_last_run(self) -> None:
        if not self.ledger.exists():
            return
        run_dir = self._pending / self._last_run()
        for name in run_dir.names():
            if (target := name.removeprefix("target=")) != name:
                layer = "intake" if target == _QUARANTINE else "bronze"
                (run_dir / name).move_into(
                    self._work / layer / target, f"run={self.runs}"
                )


def landing_file_audit(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Ingest newly landed files and return the ledger of record counts per file and class."""
    ingestion = Intake(resolve_work_folder(spark, work_dir))
    ingestion.take_in(open_shop(spark, source).table(LANDING))
    return ingestion.ledger.read()


def _classify_records(records_df: DataFrame) -> DataFrame:
    """Add each record's ``class``, based only on its structure, and its ``target`` folder."""
    text = col("csv_text")
    first_columns = sorted(
        {next(iter(export.target.columns)) for export in CSV_EXPORTS}
    )
    field_counts = " ".join(
        f"WHEN '{e.dataset}' THEN {len(e.target.columns)}" for e in CSV_EXPORTS
    )
    return records_df.withColumn(
        "class",
        when(text.isNull() | (trim(text) == ""), "blank")
        .when(text.rlike(rf"\A({'|'.join(first_columns)}),"), "headers")
        .when(
            size(split_csv_record(text)) == expr(f"CASE dataset {field_counts} END"),
            "wellformed",
        )
        .otherwise("malformed"),
    ).selectExpr("*", f"IF(class = 'wellformed', dataset, '{_QUARANTINE}') AS target")
