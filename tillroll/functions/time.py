"""Time expressions. Jobs run with the session time zone pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(c: Column | str) -> Column:
    """Read a zone-less invoice time as a UTC instant."""
    c = F.col(c) if isinstance(c, str) else c
    return F.from_utc_timestamp(c.cast("timestamp"), F.current_timezone())


def week_start(c: Column | str) -> Column:
    """The Monday on or before the calendar date of ``c``."""
    d = F.to_date(F.col(c) if isinstance(c, str) else c)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
