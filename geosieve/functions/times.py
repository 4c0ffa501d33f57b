"""Time arithmetic on timestamps without a zone, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_minute(time: Column) -> Column:
    return time - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), time))


def whole_minutes(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` without their fraction, ``bigint``."""
    return (end - start).cast("interval minute").cast("bigint")


def whole_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` without their fraction, ``bigint``."""
    return (end - start).cast("interval second").cast("bigint")
