"""Exact arithmetic that keeps results independent of row order and floating-point rounding."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38, 0)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Spark's ``/`` uses doubles and loses precision on large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_hundredths(value: Column) -> Column:
    """Convert a double to integer hundredths for exact summation. Non-finite values become null."""
    return F.rint(value * 100).try_cast("long")


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Round the exact quotient of two integers to two decimal places, with ties away from zero.

    Return a double, or null if the divisor is zero. Decimal arithmetic is slow, so it is used
    only as a fallback when an intermediate value overflows 64 bits.
    """
    divisor = F.nullif(divisor, F.lit(0))
    half_hundredths = integer_divide(
        F.try_multiply(dividend.try_cast("long"), F.lit(200)), divisor
    )
    away_from_zero = half_hundredths + F.signum(half_hundredths).cast("long")
    decimal_fallback = F.round(dividend.cast(WIDE_INTEGER) / divisor, 2).cast("double")
    return F.coalesce(integer_divide(away_from_zero, 2) / 100, decimal_fallback)


def isin_integers(column: str, values: Collection[int]) -> Column:
    """Build an ``isin`` predicate for integers. Using SQL text takes one JVM call instead of several per value."""
    return (
        F.expr(f"`{column}` IN ({', '.join(f'{value:d}L' for value in values)})")
        if values
        else F.lit(False)
    )


def sum_as_decimal(value: Column) -> Column:
    """Sum an integer column as a decimal so that a few corrupt values cannot cause an overflow."""
    return F.sum(value.cast(WIDE_INTEGER))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
