"""Arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, extract, lit

from feira.functions.columns import to_column


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return expr(f"INTERVAL {days:d} DAYS")


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``, truncating toward zero.

    ``datediff`` counts date boundaries instead, so 23 hours spanning midnight would be one day.
    """
    return extract(lit("DAY"), to_column(end) - to_column(start))


def month_label(value: Column | str) -> Column:
    """Format a timestamp or date as its calendar month, ``yyyy-MM``."""
    return date_format(to_column(value).cast("date"), "yyyy-MM")
