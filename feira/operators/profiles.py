"""Numeric column profiling and before/after reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from feira.operators.frames import unpivot_metrics

# Relative tolerance, since floating-point sums vary slightly with summation order.
_SUM_TOLERANCE = 1e-9

# Maps each metric's name in the comparison output to its profile column.
_COMPARED_METRICS = {
    "rows": "row_count",
    "nulls": "nulls",
    "sum": "total",
    "mean": "mean",
}


def profile_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute row count, null count, sum, mean, min and max in one pass, one row per column."""

    def build_metric_exprs(column: str) -> dict[str, str]:
        value_sql = f"CAST({column} AS double)"
        return {
            "row_count": "count(*)",
            "nulls": f"count(*) - count({column})",
            "total": f"sum({value_sql})",
            "mean": f"try_divide(sum({value_sql}), count({column}))",
            "minimum": f"min({value_sql})",
            "maximum": f"max({value_sql})",
        }

    return unpivot_metrics(
        df, {column: build_metric_exprs(column) for column in columns}
    )


def compare_profiles(
    before_df: DataFrame,
    after_df: DataFrame,
    key_cols: Sequence[str] = ("column_name",),
) -> DataFrame:
    """Compare two profiles side by side; ``passed`` means row count, null count and sum match."""

    def suffix_metrics(df: DataFrame, suffix: str) -> DataFrame:
        exprs = [
            f"{column} AS {name}_{suffix}" for name, column in _COMPARED_METRICS.items()
        ]
        return df.selectExpr(*key_cols, *exprs)

    sums_match = f"""
        sum_before <=> sum_after OR abs(sum_before - sum_after)
            <= {_SUM_TOLERANCE} * greatest(abs(sum_before), abs(sum_after))"""
    passed = f"(rows_before = rows_after AND nulls_before = nulls_after AND ({sums_match})) IS TRUE"
    metric_cols = [
        f"{name}_{suffix}"
        for name in _COMPARED_METRICS
        for suffix in ("before", "after")
    ]
    return (
        suffix_metrics(before_df, "before")
        .join(suffix_metrics(after_df, "after"), list(key_cols), "full")
        .selectExpr(*key_cols, *metric_cols, f"{passed} AS passed")
    )
