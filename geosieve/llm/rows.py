"""Keeping an input's columns out of the way of an operator's own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrapped(df: DataFrame, **needed: Column | str) -> DataFrame:
    """All columns of ``df`` in the struct ``row``, and copies of the needed ones beside it."""
    columns = [(F.col(value) if isinstance(value, str) else value).alias(name) for name, value in needed.items()]
    return df.select(F.struct("*").alias("row"), *columns)


def unwrapped(df: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """The columns in ``row`` followed by ``added``, which replace columns of the same name."""
    taken = {name.lower() for name in added}
    kept = [F.col("row").getField(name).alias(name) for name in df.schema["row"].dataType.names if name.lower() not in taken]
    return df.select(*kept, *added)


def kept(df: DataFrame, condition: Column | str) -> DataFrame:
    """The rows of ``df`` that meet a condition which took many steps to compute.

    A plain filter would be pushed below those steps, with a copy of each for every use of it. The
    row number, never negative, makes the optimizer leave the condition where it is.
    """
    condition = F.col(condition) if isinstance(condition, str) else condition
    return df.withColumn("kept", condition & (F.monotonically_increasing_id() >= 0)).where("kept")
