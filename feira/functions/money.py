"""Exact arithmetic for monetary amounts stored as doubles.

Floating-point sums depend on summation order, so a mean that falls on half a cent could round up
in one run and down in the next. Every metric published to the cent is therefore summed in cents.
Doubles add whole numbers exactly and in any order up to 9e15, and are much faster than
high-precision decimals. Dividing two such sums yields a rounding tie only if it is an exact tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(18,2)"


def sum_cents(amount: str) -> Column:
    """Return an aggregate that sums an amount in cents, preserving fractional cents."""
    return expr(f"sum({_remove_float_error(f'({amount}) * 1e2')})")


def round_cents(
    cents: str, per: str | None = None, *, half_even: bool = False
) -> Column:
    """Divide ``cents`` by ``per``, if given, and round to whole cents.

    Ties round away from zero by default. This is the only rounding step. The result is a double,
    so it can be used to compare sums of any size.
    """
    doubled = _remove_float_error(f"({cents}) * 2D")
    quotient = f"try_divide({doubled}, ({per}) * 2D)" if per else f"{doubled} / 2"
    return expr(f"rint({quotient})" if half_even else f"round({quotient})")


def to_money(cents: str, per: str | None = None, *, half_even: bool = False) -> Column:
    """Return ``round_cents`` as a decimal amount, for reporting only and not for business logic.

    The result is null if ``per`` is 0 or the amount overflows ``MONEY_TYPE``, so a single outlier
    cannot fail a report.
    """
    rounded_cents = round_cents(cents, per, half_even=half_even).try_cast("bigint")
    return (rounded_cents * expr("0.01BD")).try_cast(MONEY_TYPE)


def ratio(dividend: str, divisor: str) -> Column:
    """Divide two counts or sums of cents, to two decimal places; null if the divisor is 0."""
    return to_money(f"({dividend}) * 1e2", divisor)


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places; null for a zero total."""
    return ratio(f"({part}) * 1e2", total)


def _remove_float_error(value: str) -> str:
    """Build SQL that rounds a value only if it is within floating-point error of an integer."""
    return f"IF(abs({value} - rint({value})) < 1e-9 + abs({value}) * 2e-15, rint({value}), {value})"
