"""What the clean track would be under other inputs: without a supplier, or before a date.

Every cleaning rule is keyed by the device. So several versions of a device's reports can be
cleaned in one job by making the version part of the device's key. Only the first report of a
dated minute can be clean, since the others repeat it, so versions are cleaned minute by minute
and reports never travel once per version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosieve.config import FLAGS, GATE, FlagConfig, GateConfig
from geosieve.operators.broadcast import broadcast_if_small
from geosieve.operators.copies import collapse_copies
from geosieve.operators.gate import normalize_pings
from geosieve.operators.minutes import MINUTE_ORDER, box_km, deal_by_device, device_timeline, minute_summary, nulls_last_struct

VERSIONED = ("id", "version")


def clean_minutes(minutes: DataFrame, cells: DataFrame, cfg: FlagConfig = FLAGS) -> DataFrame:
    """The dated minutes of every version of every device whose first report is clean.

    ``minutes`` are summaries keyed by ``VERSIONED`` and ``datetime``; their columns are kept.
    """
    t = device_timeline(minutes, cfg, VERSIONED)
    # Other minutes neither stay nor taint any, so they needn't be sorted again.
    fit = "datetime is not null and is_conflicted = 0 and is_teleporting = 0"
    t = t.where(f"({fit}) or minute_replay = 1")
    region = F.substring("head.geo", 1, cfg.infection_region_chars)
    tainted = F.max("minute_replay").over(Window.partitionBy(*VERSIONED, "week_start", F.col("head.supply_id"), region))
    t = t.withColumn("is_infected", tainted).where(f"{fit} and is_infected = 0")
    listed = broadcast_if_small(cells.select(F.col("specific_geo").alias("_cell")).distinct())
    return t.join(listed, F.col("head.geo") == F.col("_cell"), "left_anti").select(*minutes.columns)


def supplier_removal_effect(pings: DataFrame, cells: DataFrame, gate: GateConfig = GATE, cfg: FlagConfig = FLAGS) -> DataFrame:
    """What cancelling each supplier would do to the clean track, one supplier at a time.

    Per supplier of ``pings``: ``clean_minutes`` it delivers now, ``lost_minutes`` that nobody else
    would deliver clean, and ``gained_minutes`` that its reports spoil now. Devices are cleaned
    again only without suppliers that reported them.

    Reports are summed up per device, minute and supplier and then dealt by device; the versions
    are made and cleaned where their device is.
    """
    spans = {"min_lat": (F.min, "latitude"), "max_lat": (F.max, "latitude"), "min_lon": (F.min, "longitude"), "max_lon": (F.max, "longitude")}
    parts = normalize_pings(pings, gate).groupBy("id", "datetime", "supply_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(nulls_last_struct(MINUTE_ORDER)).alias("head"), *[f(c).alias(name) for name, (f, c) in spans.items()]
    )
    parts = deal_by_device(parts)
    suppliers = F.collect_set("supply_id")
    parts = parts.withColumns({"present": suppliers.over(Window.partitionBy("id", "datetime")), "suppliers": suppliers.over(Window.partitionBy("id"))})

    # A minute is summed up as it is (null) and without each supplier present in it.
    parts = parts.withColumn("without", F.explode(F.concat(F.array(F.lit(None).cast("long")), "present")))
    parts = parts.where(F.col("without").isNull() | ~F.col("without").eqNullSafe(F.col("supply_id")))
    m = parts.groupBy("id", "datetime", "without").agg(
        F.first("present").alias("present"), F.first("suppliers").alias("suppliers"), F.sum("rows").alias("rows"), F.min("head").alias("head"),
        *[f(name).alias(name) for name, (f, _) in spans.items()],
    )
    # As it is, it belongs to the full track and to those without a supplier that is absent from it.
    absent = F.concat(F.array(F.lit(None).cast("long")), F.array_except("suppliers", "present"))
    versions = m.select(
        "id", "datetime", "suppliers", "rows", F.struct("head.supply_id", "head.geo").alias("head"),
        F.col("head.latitude").alias("main_latitude"), F.col("head.longitude").alias("main_longitude"),
        F.when(box_km(cfg) > cfg.conflict_km, 1).otherwise(0).alias("is_conflicted"),
        F.explode(F.when(F.col("without").isNull(), absent).otherwise(F.array("without"))).alias("version"),
    )
    full = F.col("version").isNull()
    # Only the full track keeps the device's suppliers: they would widen every row that is sorted.
    versions = versions.withColumn("suppliers", F.when(full, F.col("suppliers")))
    minutes = clean_minutes(versions, cells, cfg).groupBy("id", "datetime").agg(
        F.first("suppliers", ignorenulls=True).alias("suppliers"),
        F.max(full).alias("now"),
        F.max(F.when(full, F.col("head.supply_id"))).alias("supply_id"),
        F.collect_set("version").alias("still"),  # suppliers without whom it is clean
    )
    # A minute that isn't clean now can only be gained, by the removal of those in "still".
    each = minutes.select("now", "still", F.col("supply_id").alias("source"), F.explode(F.coalesce("suppliers", "still")).alias("supply_id"))
    kept = F.array_contains("still", F.col("supply_id"))
    effect = each.groupBy("supply_id").agg(
        F.count_if(F.col("now") & F.col("source").eqNullSafe(F.col("supply_id"))).alias("clean_minutes"),
        F.count_if(F.col("now") & ~kept).alias("lost_minutes"),
        F.count_if(~F.col("now") & kept).alias("gained_minutes"),
    )
    every = pings.where("supply_id is not null").select("supply_id").distinct()
    return every.join(effect, "supply_id", "left").na.fill(0, ["clean_minutes", "lost_minutes", "gained_minutes"])


def clean_track_changes(pings: DataFrame, cells: DataFrame, since: dt.datetime, gate: GateConfig = GATE, cfg: FlagConfig = FLAGS) -> DataFrame:
    """Points to add to and withdraw from a clean track released at ``since``, now that more reports are in.

    One row per device and minute that only one of the two releases has, with the point as that
    release has it. Only devices with reports ingested from ``since`` on are cleaned again.
    """
    reports = normalize_pings(pings, gate)
    fresh = F.col("created_at") >= F.lit(since).cast("timestamp_ntz")
    changed = broadcast_if_small(reports.where(fresh).select("id").distinct())
    versions = collapse_copies(reports.join(changed, "id", "left_semi")).withColumn("version", F.explode(F.array(F.lit("added"), F.lit("withdrawn"))))
    versions = versions.where((F.col("version") == "added") | ~fresh)  # the point is in the new or in the old release

    minutes = deal_by_device(minute_summary(versions, cfg, device=VERSIONED))
    point = F.struct("version", "head.supply_id", "head.created_at", "main_latitude", "main_longitude")
    releases = clean_minutes(minutes, cells, cfg).groupBy("id", "datetime").agg(F.count("*").alias("releases"), F.max(point).alias("point"))
    return releases.where("releases = 1").select("id", "datetime", F.col("point.version").alias("change"), *[f"point.{name}" for name in ("supply_id", "created_at", "main_latitude", "main_longitude")])
