"""Date and time arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``timestamp_diff`` and ``unix_*`` functions convert naive timestamps through
the session time zone, which shifts them around DST transitions. These expressions avoid that
conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(day_of(timestamp), "week")


def floor_to_interval(timestamp: Column | str, minutes: int) -> Column:
    """Floor a timestamp to an interval of ``minutes``, with intervals aligned to each midnight."""
    minute = F.hour(timestamp) * 60 + F.minute(timestamp)
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        mins=minute - minute % minutes
    )


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end`` as a long."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")
