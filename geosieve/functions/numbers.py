"""Decimal digits of coordinates, counted and truncated exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double converts to decimal through its shortest round-trip text, rounded half up at the
# target scale. 38 digits with 15 decimals hold every double below 1e23 exactly; any larger
# double is a whole number anyway.
_DECIMAL = "decimal(38,15)"


def _as_decimal(c: Column) -> Column:
    return c.try_cast(_DECIMAL)


def decimal_places(c: Column) -> Column:
    """Digits after the decimal point of a double written in plain notation.

    40.123 gives 3, 40.12 gives 2, 40.0 gives 0, 1e-7 gives 7. Trailing zeros do not count,
    so a true 40.120 counts as 2. Null gives null.
    """
    text = F.regexp_replace(_as_decimal(c).cast("string"), r"\.?0+$", "")
    digits = F.when(F.instr(text, ".") > 0, F.length(F.substring_index(text, ".", -1))).otherwise(F.lit(0))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(_as_decimal(c).isNull(), F.lit(0))  # beyond 1e23: a whole number
        .otherwise(digits)
        .cast("int")
    )


def truncate_decimals(c: Column, places: int) -> Column:
    """``c`` scaled by 10^places and truncated toward zero, as an exact BIGINT.

    Multiplying the double would be wrong for many values (0.0003 * 10000 is 2.9999...);
    the exact decimal route is not.
    """
    return (_as_decimal(c) * F.lit(10**places)).cast("bigint")
