"""Identical reports as weighted rows.

A feed can repeat one report many times; a group of identical rows can be a large share of a
table. Collapsing the group into one row with a ``copies`` weight is a partial aggregation
(combined on the map side before the shuffle), so no task ever holds the whole group. Rows
are re-expanded only for row-level outputs, in bounded chunks spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosieve.config import SCALE


def collapse_copies(df: DataFrame, weight: str = "copies") -> DataFrame:
    """One row per distinct row of ``df`` with the number of identical rows as ``weight``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight))


def spread_copies(df: DataFrame, weight: str = "copies", chunk: int = SCALE.copies_chunk, by: Sequence[str] = ()) -> DataFrame:
    """Expand every weighted row of ``df`` into ``weight`` rows, spreading heavy rows over tasks.

    Rows are cut into pieces of at most ``chunk`` rows, the pieces are hash-distributed over
    the shuffle partitions, and only then exploded. They are dealt by the columns ``by`` (all by
    default), so that columns nobody asks for need not travel.
    """
    w = F.col(weight)
    cols = [c for c in df.columns if c != weight]
    pieces = df.where(w > 0).select(
        *cols, w.alias("_w"), F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(w / F.lit(chunk)) - 1)).alias("_piece")
    )
    pieces = pieces.withColumn("_n", F.least(F.lit(chunk).cast("long"), F.col("_w") - F.col("_piece") * chunk))
    spread = pieces.repartition(*(by or cols), "_piece")
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_i")).select(*cols)


def expand_copies(df: DataFrame, weight: str = "copies", chunk: int = SCALE.copies_chunk,
                  in_place: bool = False) -> DataFrame:
    """Turn weighted rows back into ``weight`` identical rows each (weights < 1 vanish).

    By default rows of weight 1 pass straight through and heavier rows go through
    :func:`spread_copies`. With ``in_place`` every row is expanded where it is, in nested
    chunks of at most ``chunk`` rows (bounded memory, no shuffle, no second pass over
    ``df``), for outputs where repeated rows are rare.
    """
    w = F.col(weight)
    cols = [c for c in df.columns if c != weight]
    if in_place:
        pieces = df.where(w > 0).select(
            *cols, w.alias("_w"), F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(w / F.lit(chunk)) - 1)).alias("_piece")
        )
        n = F.least(F.lit(chunk).cast("long"), F.col("_w") - F.col("_piece") * chunk)
        return pieces.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("_i")).select(*cols)
    single = df.where(w == 1).select(*cols)
    return single.unionByName(spread_copies(df.where(w > 1), weight, chunk))
