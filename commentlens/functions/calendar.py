"""Calendar parts of a timestamp, always in UTC.

The parts are computed from epoch microseconds and a date, so they do not
depend on the session time zone of the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(_utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(_utc_date(ts))


def utc_day_of_week(ts: Column) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_utc_date(ts))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def calendar_columns(ts: str | Column = "created_utc") -> list[Column]:
    c = F.col(ts) if isinstance(ts, str) else ts
    return [utc_year(c).alias("year"), utc_month(c).alias("month"),
            utc_day_of_week(c).alias("day_of_week"), utc_hour(c).alias("hour")]
