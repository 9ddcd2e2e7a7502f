"""Date and time helpers for UTC ``timestamp_ntz`` columns, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_start(date_str: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date as a midnight timestamp. Raises ``ValueError`` for invalid input."""
    return F.lit(datetime.datetime.strptime(date_str, "%Y-%m-%d").isoformat()).cast(
        "timestamp_ntz"
    )


def day_of(timestamp: Column) -> Column:
    """Return the date of ``timestamp``."""
    return timestamp.cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(day_of(timestamp), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def to_interval(duration: datetime.timedelta) -> Column:
    """Convert ``duration`` to an interval that can be added to a timestamp."""
    return F.expr(
        f"INTERVAL {duration // datetime.timedelta(microseconds=1)} MICROSECONDS"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
