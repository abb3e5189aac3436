"""Micro-batch helpers for lookup joins, history reads and running totals.

Streaming jobs keep their state in stored tables, with each fact stored once. Spark's state store
is unsuitable: ``dropDuplicates`` shuffles all duplicates of a row to one task, a streaming
aggregation does not expose a group's previous value, and both would duplicate the published table.

When a batch writes to several tables, the table that marks it as processed is committed last. A
batch replayed after a restart then reads the same history as on its first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from feira.operators.frames import union_by_name, union_with_label
from feira.operators.joins import narrowed
from feira.sources.parquet import ZSTD_OPTIONS, materialize
from feira.sources.tables import StoredTable


class Batch:
    """A materialized micro-batch with a known row count, used to prune large tables to its keys.

    ``history`` is the optional table that stores rows from previous batches.
    """

    def __init__(
        self,
        rows: DataFrame,
        history: StoredTable | None = None,
        **metrics: Column | str,
    ) -> None:
        if history:
            metrics["partitions"] = f"collect_set({history.partitioning})"
        written = materialize(rows, ZSTD_OPTIONS, **metrics)
        self.rows = written.read()
        self.count = written.rows
        self.figures = written.figures
        self._history = history

    def earlier(self, *keys: str) -> DataFrame:
        """Return history rows matching the batch's keys, scanning only the batch's partitions."""
        if not self._history.exists():
            return self.rows.limit(0)
        keys_df = self.rows.select(*keys)
        return self._history.matching(keys_df, self.count, self.figures["partitions"])

    def with_earlier(self, *keys: str) -> DataFrame:
        """Union the batch with matching history rows, flagging the batch's rows as ``is_new``."""
        return union_with_label({True: self.rows, False: self.earlier(*keys)}, "is_new")


def looked_up(
    df: DataFrame, max_rows: int, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Join ``df`` (at most ``max_rows`` rows) to a lookup, pruning most other keys at scan time."""
    return df.join(narrowed(lookup, df.select(join_key), max_rows), join_key)


def apply_increments(
    table: StoredTable, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the totals in ``table`` plus a batch's increments, grouped by ``keys``."""
    combined = (
        union_by_name([table.read(), increments]) if table.exists() else increments
    )
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in increments.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)
