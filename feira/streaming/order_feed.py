"""Streaming metrics from the raw order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, struct

from feira.functions.columns import alias_columns
from feira.functions.text import trim_to_null, to_moment
from feira.plans.ingest.feeds import ORDER_FEED, VERSION_COLUMN
from feira.plans.rules import punctuality_class
from feira.sources.folders import WorkDir
from feira.sources.parquet import materialize
from feira.sources.schemas import ORDER_CHANGES, ORDER_TIMESTAMPS
from feira.sources.shop import Source
from feira.sources.tables import partition_by_month
from feira.streaming.runner import StreamJob
from feira.streaming.totals import Batch, apply_increments

LATE_HOURS = 48


def stream_delay_impact(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Maintain order counts by current status and delivery punctuality.

    Each change decrements the order's previous group and increments its new one, avoiding a full
    recount. Changes older than the order's latest known state are ignored.
    """
    job = StreamJob(spark, source, work_dir, "delay_impact")
    state_table = job.keyed_table("order_states", ["order_id"])
    counts_table = job.table("counts")
    dimensions = {
        "status_pedido": "status_pedido",
        "situacao_logistica": punctuality_class(),
    }

    def process_batch(validated_changes: DataFrame, batch_id: str) -> None:
        latest_changes = ORDER_FEED.latest(validated_changes).withColumn(
            "cell", struct(*alias_columns(**dimensions))
        )
        batch = Batch(
            latest_changes.select("order_id", VERSION_COLUMN, "cell"), state_table
        )
        previous_states = batch.earlier("order_id").select(
            "order_id", *alias_columns(was=VERSION_COLUMN, left="cell")
        )
        newer_changes = batch.rows.join(previous_states, "order_id", "left").filter(
            f"was IS NULL OR {VERSION_COLUMN} > was"
        )
        changes = materialize(newer_changes).read()
        count_deltas = (
            changes.selectExpr("stack(2, cell, 1, left, -1) AS (cell, total_pedidos)")
            .filter("cell IS NOT NULL")
            .select("cell.*", "total_pedidos")
        )
        counts_table.replace(
            apply_increments(counts_table, count_deltas, list(dimensions)).filter(
                "total_pedidos > 0"
            ),
            batch_id,
        )
        state_table.upsert(changes.select(*batch.rows.columns), batch_id)

    job.run(ORDER_FEED.screen(job.stream(ORDER_CHANGES)), process_batch)
    return counts_table.read()


def stream_feed_quality(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Maintain daily counts of the feed's duplicates, late changes, and invalid keys and dates."""
    job = StreamJob(spark, source, work_dir, "feed_quality")
    seen_changes_table = job.table("seen_changes", partition_by_month("load_day"))
    metrics_table = job.table("figures")
    parse_failures = [
        trim_to_null(name).isNotNull() & to_moment(trim_to_null(name)).isNull()
        for name in ORDER_TIMESTAMPS
    ]
    quality_checks = {
        "late": f"loaded_at - changed_at > INTERVAL {LATE_HOURS} HOURS",
        "missing_key": trim_to_null("order_id").isNull(),
        "untidy_key": trim_to_null("order_id").isNotNull()
        & col("order_id").rlike(r"\A | \z|[A-Z]"),
        "bad_date": greatest(*parse_failures),
    }

    def process_batch(changes: DataFrame, batch_id: str) -> None:
        change_counts = Batch(
            changes.groupBy(*changes.columns).agg(*alias_columns(row_count="count(*)")),
            seen_changes_table,
        )
        duplicates = change_counts.earlier("change_id").selectExpr(
            "change_id", "0 AS changes"
        )
        classified_changes = materialize(
            change_counts.rows.join(duplicates, "change_id", "left").fillna(
                {"changes": 1}
            )
        )
        increments = classified_changes.read().selectExpr(
            "date(load_day) AS load_day",
            "row_count",
            "changes",
            *[f"IF({name}, changes, 0) AS {name}" for name in quality_checks],
        )
        metrics_table.replace(
            apply_increments(metrics_table, increments, ["load_day"]), batch_id
        )
        seen_changes_table.append(
            classified_changes.read()
            .filter("changes = 1")
            .select("change_id", "load_day"),
            batch_id,
        )

    flagged_changes = job.stream(ORDER_CHANGES).select(
        "change_id",
        *alias_columns(load_day="string(date(loaded_at))", **quality_checks),
    )
    job.run(flagged_changes, process_batch)
    return metrics_table.read()
