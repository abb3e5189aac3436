"""Incremental loading: find the rows added to a feed since it was last applied."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feira.functions.columns import alias_columns
from feira.functions.moments import timestamp_literal

# The name of a backlog's final batch serves as the bookmark for the next run.
_BOOKMARK_PATTERN = re.compile(
    r"feed: arrived by (?P<until>\S+) with checksum (?P<checksum>-?\d+)"
)


def get_pending_batches(
    df: DataFrame, row_id_expr: str, applied_batches: Sequence[str], count: int = 1
) -> dict[str, DataFrame]:
    """Split the rows not covered by ``applied_batches`` into ``count`` named ``loaded_at`` ranges.

    Pending rows are those that arrived after the last bookmark. If the checksum of the earlier ids
    has changed, late rows were delivered with a backdated arrival time, and the whole feed is
    returned for reprocessing. Applying a row must therefore be idempotent.
    """
    bookmark = next(
        filter(None, map(_BOOKMARK_PATTERN.fullmatch, reversed(applied_batches))), None
    )
    watermark = datetime.fromisoformat(bookmark["until"]) if bookmark else datetime.min
    is_new = col("loaded_at") > timestamp_literal(watermark)
    aggregates = alias_columns(
        checksum=f"coalesce(sum(hash({row_id_expr})), 0)",
        old_checksum=f"coalesce(sum(hash({row_id_expr})) FILTER (WHERE NOT is_new), 0)",
        first="min(loaded_at) FILTER (WHERE is_new)",
        last="max(loaded_at) FILTER (WHERE is_new)",
    )
    feed_stats = df.withColumn("is_new", is_new).agg(*aggregates).first()
    if bookmark and int(bookmark["checksum"]) == feed_stats.old_checksum:
        if feed_stats.last is None:
            return {}
        df = df.filter(is_new)

    start = feed_stats.first or watermark
    end = feed_stats.last or watermark
    batch_name = f"arrived by {end.isoformat()} with checksum {feed_stats.checksum}"
    batches = {}
    for batch_number in range(1, count):
        in_batch = col("loaded_at") <= timestamp_literal(
            start + (end - start) * batch_number / count
        )
        batches[f"feed part {batch_number} of {count}: {batch_name}"] = df.filter(
            in_batch
        )
        df = df.filter(~in_batch)
    return {**batches, f"feed: {batch_name}": df}
