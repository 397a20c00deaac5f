"""Calendar parts and arithmetic on wall-clock (TIMESTAMP_NTZ) times.

All of these work on the local date and time fields directly, so no
session time zone or daylight-saving gap can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_second(ts: Column) -> Column:
    """The time with its fraction of a second dropped."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall-clock time, fraction kept (decimal)."""
    day = F.unix_date(F.to_date(ts)).cast("decimal(20,0)")
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60
    return day * F.lit(86400) + clock + F.date_part(F.lit("SECOND"), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as DOUBLE, fractions kept; null when either is null."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double")


def weekday(ts: Column) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(ts)


def hour_start(ts: Column) -> Column:
    """The time truncated to the whole hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant (TIMESTAMP) read in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
