"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def parse_iso_date(c: Column | str) -> Column:
    """ISO 'yyyy-MM-dd' text to DATE; anything else gives NULL."""
    return F.try_to_date(F.trim(_col(c)), "yyyy-MM-dd")


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Integer count of calendar days between the dates of two values."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def elapsed_days(end: Column | str, start: Column | str) -> Column:
    """Whole 24-hour periods between two timestamps, floored."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_col(c)).isin(1, 7)


def midpoint_time(start: Column | str, end: Column | str) -> Column:
    """The instant halfway between two times, to the microsecond; NULL when either is missing.

    Dates count from midnight, so two dates an odd number of days apart meet at noon.
    """
    s = F.unix_micros(F.to_timestamp(_col(start)))
    e = F.unix_micros(F.to_timestamp(_col(end)))
    return F.timestamp_micros(s + F.floor((e - s) / F.lit(2)).cast("long"))


def impute_midpoint(c: Column | str, start: Column | str, end: Column | str) -> Column:
    """``c`` where present, else the midpoint of ``start`` and ``end`` when both are known."""
    return F.coalesce(F.to_timestamp(_col(c)), midpoint_time(start, end))
