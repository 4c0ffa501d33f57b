"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosieve.config import SCALE


def broadcast_if_small(df: DataFrame, max_rows: int = SCALE.broadcast_max_rows) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is an action on the (small, dimension-like) side only. Above the limit the
    side is left unmarked, so the join falls back to a shuffle join, where adaptive
    execution can still split skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
