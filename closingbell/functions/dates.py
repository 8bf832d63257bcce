"""Date expressions.

The exchange stamps each bar with India midnight written as 18:30 of the day
before (UTC+5:30 shown as UTC). Adding 5 h 30 min and truncating to the day
recovers the trade date; a plain midnight stamp keeps its own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of India Standard Time from UTC, in minutes.
IST_OFFSET_MINUTES = 330


def trade_date_from_stamp(stamp: Column | str) -> Column:
    """Trade date of an exchange stamp read as a ``timestamp_ntz`` wall clock.

    Arithmetic on ``timestamp_ntz`` ignores the session time zone, so the
    result never depends on it.
    """
    col = F.col(stamp) if isinstance(stamp, str) else stamp
    shifted = col.cast("timestamp_ntz") + F.expr(f"INTERVAL {IST_OFFSET_MINUTES} MINUTES")
    return shifted.cast("date")


def wall_clock(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock value.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(day: Column | str) -> Column:
    """The warehouse date key: ``yyyymmdd`` as a long."""
    col = F.col(day) if isinstance(day, str) else day
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("long")


def as_date(value: dt.date | str) -> dt.date:
    """A Python date from a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    """A Python datetime from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def window_start(as_of: dt.date | str, days: int) -> dt.date:
    """First date of a trailing ``days``-day window ending on ``as_of``.

    Both ends are inclusive, so a 30-day window spans 31 dates.
    """
    return as_date(as_of) - dt.timedelta(days=days)


def key_of(day: dt.date) -> int:
    """Python twin of :func:`date_key`, used to turn date bounds into key bounds."""
    return day.year * 10000 + day.month * 100 + day.day
