"""Exact quantiles without a global sort or collecting all values in one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module uses a
histogram to locate the target ranks, then refines only the buckets that contain them.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, spark_partition_id

from feira.functions.columns import alias_columns, sql_double
from feira.operators.joins import join_null_safe

# Bounds the relative rank error of an approximate quantile at 1 / APPROXIMATE_ACCURACY.
APPROXIMATE_ACCURACY = 4000

_FINE_BUCKETS = 1024
_SKETCH_SIZE = 16_384
_SKETCH_MERGE_GROUPS = 512


@dataclass(frozen=True)
class RankedValues:
    """A column's non-null count and its values at selected zero-based ranks."""

    count: int
    at: dict[int, float]


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of ``size`` consecutive sorted values, starting at rank ``start``."""

    column: str
    start: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket bounds determine it, otherwise None."""
        if self.low == self.high or rank == self.start:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


def find_values_at_ranks(
    df: DataFrame, columns: Sequence[str], get_ranks: Callable[[int], Iterable[int]]
) -> dict[str, RankedValues]:
    """Find the values at ascending ranks ``get_ranks(n)`` in each numeric column with n > 0 values.

    Each pass scans all columns once and shuffles only bucket counts. Typical monetary amounts
    in cents take two passes; each additional pass narrows the search by a factor of 1024.
    ``df`` must return the same rows on every pass, so materialize derived DataFrames first.
    """
    histograms = _compute_histograms(
        df, [(name, 0, _coarse_bucket(f"CAST({name} AS double)")) for name in columns]
    )
    results = {}
    searches = []
    for name, buckets in zip(columns, histograms):
        results[name] = RankedValues(sum(bucket.size for bucket in buckets), {})
        if buckets:
            searches.append((buckets, set(get_ranks(results[name].count))))
    while searches:
        unresolved: dict[_Bucket, set[int]] = {}
        for buckets, target_ranks in searches:
            for rank in target_ranks:
                bucket = buckets[bisect_right(buckets, rank, key=lambda b: b.start) - 1]
                if (value := bucket.value_at(rank)) is None:
                    unresolved.setdefault(bucket, set()).add(rank)
                else:
                    results[bucket.column].at[rank] = value
        fine_histograms = _compute_histograms(
            df, [(b.column, b.start, _fine_bucket(b)) for b in unresolved]
        )
        searches = list(zip(fine_histograms, unresolved.values()))
    return results


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles of each column's non-null values; None if empty."""

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(values: RankedValues, probability: float) -> float | None:
        if not values.count:
            return None
        position = probability * (values.count - 1)
        lower = values.at[math.floor(position)]
        upper = values.at[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    ranked_values = find_values_at_ranks(df, columns, get_adjacent_ranks)
    return {
        name: [interpolate(ranked_values[name], p) for p in probabilities]
        for name in columns
    }


def exact_quantiles_by_key(
    df: DataFrame, key: str, column: str, **probabilities: float
) -> DataFrame:
    """Compute exact quantiles of ``column`` per ``key``, dropping null values but not null keys.

    No task processes a whole group: one window runs over a group's bucket counts, the other over
    the distinct values of the few buckets that contain a quantile. The result is evaluated lazily.
    """
    positions = {
        name: f"{sql_double(p)} * (total - 1)" for name, p in probabilities.items()
    }
    rank_filters = {
        name: f"start <= ceil({pos}) AND start + size > floor({pos})"
        for name, pos in positions.items()
    }

    def build_interpolation_sql(name: str) -> str:
        lower, upper = (
            f"{agg}(value) FILTER (WHERE {rank_filters[name]})"
            for agg in ("min", "max")
        )
        return f"{lower} + ({upper} - {lower}) * max({positions[name]} % 1)"

    value_counts_df = (
        df.filter(isnotnull(column))
        .groupBy(key, *alias_columns(value=column))
        .agg(*alias_columns(size="count(*)"))
        .withColumn("bucket", expr(_coarse_bucket("value")))
    )
    key_window = Window.partitionBy(key)
    target_buckets_df = (
        value_counts_df.groupBy(key, "bucket")
        .agg(*alias_columns(size="sum(size)"))
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn(
            "start", F.sum("size").over(key_window.orderBy("bucket")) - col("size")
        )
        .filter(" OR ".join(rank_filters.values()))
        .drop("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(key, "bucket").orderBy("value")
    )
    return (
        join_null_safe(value_counts_df, target_buckets_df, [key, "bucket"])
        .withColumn("start", expr("start - size") + running_count)
        .filter(" OR ".join(rank_filters.values()))
        .groupBy(key)
        .agg(
            *alias_columns(
                **{name: build_interpolation_sql(name) for name in probabilities}
            )
        )
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Estimate quantiles in one scan, with a rank error of about 1/5,000; None for empty columns.

    Each task builds a KLL sketch. Sketches are merged in two stages so no task receives them all.
    """

    def build_column_exprs(template: str) -> list[Column]:
        return alias_columns(**{name: template.format(name) for name in columns})

    ranks_sql = f"array({', '.join(map(sql_double, probabilities))})"
    quantiles_sql = f"kll_sketch_get_quantile_double({{0}}, {ranks_sql})"
    quantiles_df = (
        df.withColumn("_team", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_team")
        .agg(
            *build_column_exprs(f"kll_sketch_agg_double(double({{0}}), {_SKETCH_SIZE})")
        )
        .agg(*build_column_exprs(f"kll_merge_agg_double({{0}}, {_SKETCH_SIZE})"))
        .select(
            *build_column_exprs(
                f"IF(kll_sketch_get_n_double({{0}}) > 0, {quantiles_sql}, NULL)"
            )
        )
    )
    return {
        name: values or [None] * len(probabilities)
        for name, values in zip(columns, quantiles_df.first())
    }


def _coarse_bucket(value_sql: str) -> str:
    """Build SQL for 0.4%-wide log-scale buckets, covering all doubles with a bounded bucket count."""
    return f"floor(signum({value_sql}) * log1p(abs({value_sql})) * 256)"


def _fine_bucket(parent: _Bucket) -> str:
    """Build SQL that splits ``parent`` into equal-width buckets; values outside it map to null."""
    value_sql = f"CAST({parent.column} AS double)"
    low = sql_double(parent.low)
    high = sql_double(parent.high)
    bucket_sql = f"floor(({value_sql} - {low}) / ({high} - {low}) * {_FINE_BUCKETS})"
    return f"IF({value_sql} BETWEEN {low} AND {high}, {bucket_sql}, NULL)"


def _compute_histograms(
    df: DataFrame, requests: list[tuple[str, int, str]]
) -> list[list[_Bucket]]:
    """Compute sorted buckets for each (column, start rank, bucket SQL) request in a single scan."""
    if not requests:
        return []
    stack_args = ", ".join(
        f"{request_idx}, {bucket_sql}, CAST({column} AS double)"
        for request_idx, (column, _, bucket_sql) in enumerate(requests)
    )
    counts_df = (
        df.selectExpr(
            f"stack({len(requests)}, {stack_args}) AS (request, bucket, value)"
        )
        .filter("bucket IS NOT NULL")
        .groupBy("request", "bucket")
        .agg(*alias_columns(size="count(*)", low="min(value)", high="max(value)"))
    )
    histograms: list[list[_Bucket]] = [[] for _ in requests]
    for request_idx, _, size, low, high in sorted(counts_df.collect()):
        column, start, _ = requests[request_idx]
        if not (math.isfinite(low) and math.isfinite(high)):
            raise ValueError(f"{column} holds values that are not finite")
        if buckets := histograms[request_idx]:
            start = buckets[-1].start + buckets[-1].size
        buckets.append(_Bucket(column, start, size, low, high))
    return histograms
