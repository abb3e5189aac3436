"""Helpers for aliasing and casting columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, rint, when


def to_column(value: Column | str) -> Column:
    """Convert a SQL expression or column name to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def alias_columns(**exprs: Column | str) -> list[Column]:
    """Alias columns or SQL expressions by keyword: ``agg(*alias_columns(goods="sum(price)"))``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def as_int(count: Column | str, wide: bool = False) -> Column:
    """Cast a count to int, or to bigint if ``wide``. Overflow fails the job."""
    count = to_column(count)
    if wide:
        return count.cast("bigint")
    message = concat(lit("a count does not fit 32 bits: "), count.cast("string"))
    return when(count >= 2**31, raise_error(message)).otherwise(count.cast("int"))


def is_lossy_cast(col_name: str, source_type: str, target_type: str) -> Column:
    """Flag values in a column that the target type cannot represent exactly."""
    if source_type == target_type:
        return lit(False)
    converted = safe_cast(col_name, source_type, target_type)
    # The largest bigints round to 2^63 as doubles, and casting back would silently hide the loss.
    overflows = lit(target_type == "double") & (converted >= 2.0**63)
    return (
        ~safe_cast(converted, target_type, source_type).eqNullSafe(col(col_name))
        | overflows
    )


def safe_cast(value: Column | str, source_type: str, target_type: str) -> Column:
    """Cast a value to the target type, returning null if it does not fit.

    Floating-point values cast to an integer type are rounded half to even, whereas a plain cast
    would truncate them.
    """
    value = to_column(value)
    if source_type in ("float", "double") and target_type in (
        "smallint",
        "int",
        "bigint",
    ):
        value = rint(value)
    return value.try_cast(target_type)
