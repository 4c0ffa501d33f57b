"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosieve.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the nodes of ``links`` (a, b).

    Alternates two steps until nothing changes: each node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Both only compute minimums and joins, so a
    node with millions of links is pre-aggregated and its partition can be split. Links that are
    null on a side or lead back to their node are ignored. Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.where("a <> b").distinct().checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.union(least).distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").unionByName(roots)
