"""Calendar helpers that stay in TIMESTAMP_NTZ / DATE arithmetic (no session time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_of_day(c: Column) -> Column:
    """60 * hour + minute of a timestamp."""
    return F.hour(c) * 60 + F.minute(c)


def week_start(c: Column) -> Column:
    """Monday of the timestamp's week, as a DATE."""
    return F.date_sub(F.to_date(c), F.weekday(c))


def iso_weekday(c: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return F.weekday(c) + 1
