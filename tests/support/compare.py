"""Helpers for comparing job results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from feira.plain_sql import load_sql

# Map DuckDB type names to their Spark equivalents where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "integer[]": "array<int>",
    "bigint[]": "array<bigint>",
}


@dataclass(frozen=True)
class Result:
    """A small in-memory query result: column names, data types and rows."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame | Result) -> Result:
        return df if isinstance(df, Result) else cls(df.dtypes, df.collect())


def run_sql(statement: str, data_dir: Path) -> Result:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        relation = connection.sql(statement)
        dtypes = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in relation.types)
        ]
        row = Row(*relation.columns)
        return Result(
            list(zip(relation.columns, dtypes)), [row(*v) for v in relation.fetchall()]
        )


def run_reference_query(name: str, data_dir: Path) -> Result:
    """Run the named reference query in DuckDB."""
    return run_sql(load_sql(name), data_dir)


def assert_results_equal(
    actual: DataFrame | Result, expected: DataFrame | Result
) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = Result.of(actual)
    expected = Result.of(expected)
    assert actual.dtypes == expected.dtypes
    for actual_row, expected_row in zip(
        sorted(actual.rows, key=_row_sort_key), sorted(expected.rows, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual.rows) == len(expected.rows)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _row_sort_key(row: Row) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]
