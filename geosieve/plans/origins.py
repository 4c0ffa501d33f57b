"""Where suspicious reports come from: the suppliers that are replayed, and places where reports pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosieve.config import FLAGS, GATE, FlagConfig, GateConfig
from geosieve.operators.broadcast import broadcast_if_small
from geosieve.operators.copies import collapse_copies
from geosieve.operators.gate import normalize_pings
from geosieve.operators.minutes import MINUTE_ORDER, deal_by_device, device_timeline, minute_summary, nulls_last_struct


def replay_sources(pings: DataFrame, gate: GateConfig = GATE, cfg: FlagConfig = FLAGS) -> DataFrame:
    """Whose earlier reports each supplier replays: replays and devices per pair of suppliers.

    A replay is the first report of its minute, and its source the last report of the minute
    before in its recurrence group. So each minute also carries who sent its last report.
    """
    last = F.max(nulls_last_struct(MINUTE_ORDER)).getField("supply_id").alias("last_supply_id")
    reports = collapse_copies(normalize_pings(pings, gate))
    timeline = device_timeline(deal_by_device(minute_summary(reports, cfg, last)), cfg)
    group = Window.partitionBy("id", "weekday", "minute_mod15", "lat4", "lon4").orderBy(F.col("datetime").asc_nulls_last())
    replays = timeline.withColumn("source_supply_id", F.lag("last_supply_id").over(group)).where("minute_replay = 1")
    per_device = replays.groupBy(F.col("head.supply_id").alias("supply_id"), "source_supply_id", "id").agg(F.count("*").alias("replays"))
    return per_device.groupBy("supply_id", "source_supply_id").agg(F.sum("replays").alias("replays"), F.count("*").alias("devices"))


def cluster_cell_candidates(pings: DataFrame, cells: DataFrame, min_devices: int = 5, gate: GateConfig = GATE, cfg: FlagConfig = FLAGS) -> DataFrame:
    """Cells with a point that at least ``min_devices`` devices report exactly, and whether they are listed.

    Reports are first counted per point and device, then devices per point, so that a busy
    point is spread over tasks by its devices.
    """
    place = ["geo", "latitude", "longitude"]
    reports = normalize_pings(pings, gate).where(F.length("geo") == cfg.stacked_cell_chars)
    at_point = reports.groupBy(*place, "id").agg(F.count("*").alias("reports"))
    crowded = at_point.groupBy(*place).agg(F.count("*").alias("devices")).where(F.col("devices") >= min_devices).select(*place)
    per_device = at_point.join(broadcast_if_small(crowded), place, "left_semi").groupBy("geo", "id").agg(F.sum("reports").alias("reports"))
    found = per_device.groupBy("geo").agg(F.count("*").alias("devices"), F.sum("reports").alias("reports"))
    points = crowded.groupBy("geo").agg(F.count("*").alias("points"))
    listed = cells.select(F.col("specific_geo").alias("geo")).distinct().withColumn("is_listed", F.lit(True))
    return found.join(points, "geo").join(listed, "geo", "left").select(
        "geo", "points", "devices", "reports", F.coalesce("is_listed", F.lit(False)).alias("is_listed")
    )


def supplier_overlap_devices(pings: DataFrame) -> DataFrame:
    """Devices that two or more suppliers deliver on one day, a softer sign of resold data than equal minutes.

    Reports are counted per supplier first, so that a busy device sends a few rows to the second step.
    """
    dated = normalize_pings(pings).where(F.col("datetime").isNotNull() & F.col("supply_id").isNotNull())
    each = dated.groupBy("id", F.to_date("datetime").alias("day"), "supply_id").agg(F.count(F.lit(1)).alias("reports"))
    days = each.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("suppliers"), F.array_sort(F.collect_list("supply_id")).alias("supply_ids"), F.sum("reports").alias("reports")
    )
    return days.where("suppliers > 1")
