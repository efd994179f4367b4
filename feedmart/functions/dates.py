"""Date and timestamp expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import integer_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if it is invalid or outside the years 1 to 9999."""
    month_start = F.make_date(
        _null_if_out_of_range(year, 1, 9999),
        _null_if_out_of_range(month, 1, 12),
        F.lit(1),
    )
    return F.date_add(
        month_start,
        _null_if_out_of_range(day, 1, F.dayofmonth(F.last_day(month_start))) - 1,
    )


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = period_seconds * MICROS_PER_SECOND
    return integer_divide(
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)), period_micros
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def _null_if_out_of_range(
    value: Column, min_value: int, max_value: Column | int
) -> Column:
    return F.when(value.between(min_value, max_value), value).cast("int")
