"""Device-minute summary and the per-device timeline built on it.

Every rule of the cleaning is keyed by device, and every rule that looks at neighbours only
crosses device-minute boundaries: within a minute all reports share the canonical position,
so a hop inside a minute is 0 km and a report after the minute's first is a same-minute
repeat. The rules can therefore run on one row per device-minute:

* the summary is a ``groupBy(id, datetime)`` with partial aggregation, so a hot device or a
  burst of reports in one minute is pre-aggregated before the shuffle;
* the ordered rules (hops, travel segments, replays, infection) are windows over the
  summary, partitioned by device. A device's summary has at most one row per minute of its
  history, so its size is bounded by the time span, not by how many reports it sent.

Reports are ordered within a device by ``ORD``: datetime, created_at, latitude, longitude,
supply_id, ping_id, ascending with nulls last. All null-datetime reports of a device form one
device-minute that sorts after every other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosieve.functions.times import whole_minutes
from geosieve.config import FLAGS, SCALE, FlagConfig
from geosieve.functions import haversine_km, minute_of_day, truncate_decimals, week_start
from geosieve.functions.time import iso_weekday

# Order of reports inside a device-minute, after datetime; geo and country only make the
# choice among otherwise tied reports deterministic.
MINUTE_ORDER = ("created_at", "latitude", "longitude", "supply_id", "ping_id", "geo", "country")
INGEST_ORDER = ("created_at", "latitude", "longitude")

#: The columns that tell device-minutes apart, once :func:`minute_key` has added the last two.
MINUTE_KEY = ("id", "_minute", "_no_minute")

# Key of the null-datetime minute in joins (equality on a null datetime would never match).
def _null_minute() -> Column:
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def nulls_last_struct(cols) -> Column:
    """A struct whose natural ordering is the ascending, nulls-last order of ``cols``."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*fields)


def minute_key(df: DataFrame) -> DataFrame:
    """Add ``_minute`` and ``_no_minute``, a null-safe join key for (id, datetime)."""
    return df.withColumns(
        {"_minute": F.coalesce(F.col("datetime"), _null_minute()), "_no_minute": F.col("datetime").isNull()}
    )


def box_km(cfg: FlagConfig = FLAGS) -> Column:
    """The diagonal of a device-minute's bounding box."""
    return haversine_km(F.col("min_lat"), F.col("min_lon"), F.col("max_lat"), F.col("max_lon"), cfg.earth_radius_km)


def minute_summary(distinct_rows: DataFrame, cfg: FlagConfig = FLAGS, *more: Column, device: Sequence[str] = ("id",),
                   minute: Sequence[str] = ()) -> DataFrame:
    """One row per device-minute of weighted normalized reports.

    Columns: id, datetime, rows (reports, copies counted), the raw bounding box, the first
    report in ``MINUTE_ORDER`` (struct ``head``), the canonical position and cell taken from
    it, the ingest-time range, ``box_km`` and ``is_conflicted``. Aggregates in ``more`` are added.
    The columns ``device`` tell devices apart. Columns that ``minute`` derives from the datetime are
    kept, so that reports dealt by them are summed up where they are.
    """
    m = distinct_rows.groupBy(*device, *minute, "datetime").agg(
        F.sum("copies").alias("rows"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.min(nulls_last_struct(MINUTE_ORDER)).alias("head"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        *more,
    )
    added = m.columns[len(m.columns) - len(more) :]
    box = box_km(cfg)
    return m.select(
        *device,
        *minute,
        "datetime",
        "rows",
        "head",
        F.col("head.latitude").alias("main_latitude"),
        F.col("head.longitude").alias("main_longitude"),
        F.col("head.geo").alias("main_geo"),
        "first_created_at",
        "last_created_at",
        box.alias("box_km"),
        F.when(box > cfg.conflict_km, 1).otherwise(0).alias("is_conflicted"),
        *added,
    )


def replay_rule(day_diff: Column, min_diff: Column, cfg: FlagConfig = FLAGS) -> Column:
    """1 when the gap to the previous report of the recurrence group looks like a replay."""
    week = day_diff % cfg.replay_week_days == 0
    rule = (week & (min_diff % cfg.replay_shift_minutes == 0) & (day_diff != 0)) | (week & (min_diff == 1))
    rule = rule | ((day_diff == 1) & (min_diff % cfg.replay_next_day_minutes == 0))
    return F.when(F.coalesce(rule, F.lit(False)), 1).otherwise(0)


def region_key(supply: Column, geo: Column, cfg: FlagConfig = FLAGS) -> Column:
    """Null-safe struct of (supplier, region); region is the geo's first characters."""
    region = F.substring(geo, 1, cfg.infection_region_chars)
    return F.struct(
        supply.isNull().alias("s_null"),
        F.coalesce(supply, F.lit(0).cast("long")).alias("s"),
        region.isNull().alias("r_null"),
        F.coalesce(region, F.lit("")).alias("r"),
    )


def deal_by_device(minutes: DataFrame) -> DataFrame:
    """``minutes`` with each device in one task, in enough tasks that their sorts stay small.

    The number is given, so small neighbours aren't merged into tasks of the usual shuffle size: a
    timeline sorts its rows several times, which takes many times the memory of what was shuffled.
    """
    tasks = SCALE.device_tasks * int(minutes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return minutes.repartition(tasks, "id")


def device_timeline(minutes: DataFrame, cfg: FlagConfig = FLAGS, device: Sequence[str] = ("id",)) -> DataFrame:
    """Minute-level rules over each device's summary rows.

    Adds, for the first report of each minute: the hop from the previous minute
    (``head_dist``, ``head_min_dif``, ``head_kpm``), the travel segment and its statistics
    and verdict, the recurrence-group key and gap (``prev_replay_datetime``, ``day_diff``,
    ``min_diff``, ``minute_replay``, ``rows_before``), and the set of (supplier, region) pairs
    replayed in the device-week (``infected_regions``).

    The columns ``device`` tell devices apart. One hash exchange on them serves all windows, since
    each is partitioned by them plus further keys; minutes dealt by some of them stay where they are.
    """
    dt = F.col("datetime")
    by_device = Window.partitionBy(*device).orderBy(dt.asc_nulls_last())
    t = minutes

    prev_lat = F.lag("main_latitude").over(by_device)
    prev_lon = F.lag("main_longitude").over(by_device)
    prev_dt = F.lag("datetime").over(by_device)
    t = t.withColumns(
        {
            "head_dist": haversine_km(prev_lat, prev_lon, F.col("main_latitude"), F.col("main_longitude"), cfg.earth_radius_km),
            "head_min_dif": whole_minutes(prev_dt, dt),
        }
    )
    t = t.withColumn(
        "head_kpm",
        F.col("head_dist") / F.when(F.col("head_min_dif") == 0, F.lit(1)).otherwise(F.col("head_min_dif")),
    )
    t = t.withColumn("travel_flag", F.when(F.col("head_dist") > cfg.segment_jump_km, 1).otherwise(0))
    t = t.withColumn(
        "travel_segment",
        F.sum("travel_flag").over(by_device.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    # Reports after the first of a minute hop 0 km in 0 minutes (no minutes when undated).
    t = t.withColumns(
        {
            "minute_max_speed": F.greatest(F.col("head_kpm"), F.when((F.col("rows") > 1) & dt.isNotNull(), F.lit(0.0))),
            "minute_max_dist": F.greatest(F.col("head_dist"), F.when(F.col("rows") > 1, F.lit(0.0))),
        }
    )
    by_segment = Window.partitionBy(*device, "travel_segment")
    t = t.withColumns(
        {
            "total_seg_locs": F.sum("rows").over(by_segment),
            "seg_min": F.min("datetime").over(by_segment),
            "seg_max": F.max("datetime").over(by_segment),
            "max_speed": F.max("minute_max_speed").over(by_segment),
            "max_dist": F.max("minute_max_dist").over(by_segment),
        }
    )
    t = t.withColumn("min_range", whole_minutes(F.col("seg_min"), F.col("seg_max")))
    plausible = (F.col("max_speed") < cfg.plausible_speed_km_per_min) | (F.col("min_range") > cfg.plausible_span_min)
    plausible = plausible & (F.col("total_seg_locs") > cfg.plausible_min_reports)
    t = t.withColumn("is_teleporting", F.when(F.coalesce(plausible, F.lit(False)), 0).otherwise(1))

    # Recurrence groups: device, weekday, minute mod 15 and canonical position at 4 decimals.
    t = t.withColumns(
        {
            "weekday": iso_weekday(dt),
            "minute_mod15": F.minute(dt) % cfg.replay_minute_modulus,
            "lat4": truncate_decimals(F.col("main_latitude"), cfg.replay_decimals),
            "lon4": truncate_decimals(F.col("main_longitude"), cfg.replay_decimals),
        }
    )
    by_group = Window.partitionBy(*device, "weekday", "minute_mod15", "lat4", "lon4").orderBy(dt.asc_nulls_last())
    t = t.withColumns(
        {
            "prev_replay_datetime": F.lag("datetime").over(by_group),
            "rows_before": F.coalesce(
                F.sum("rows").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")
            ),
        }
    )
    t = t.withColumns(
        {
            "day_diff": F.datediff(dt, F.col("prev_replay_datetime")),
            "min_diff": minute_of_day(dt) - minute_of_day(F.col("prev_replay_datetime")),
        }
    )
    t = t.withColumn("minute_replay", replay_rule(F.col("day_diff"), F.col("min_diff"), cfg))

    # Infection: a replay taints its device, supplier, week and region. The replayed report is
    # the minute's first, so its supplier and region come from the head.
    t = t.withColumn("week_start", week_start(dt))
    replayed = F.when(F.col("minute_replay") == 1, region_key(F.col("head.supply_id"), F.col("head.geo"), cfg))
    t = t.withColumn("infected_regions", F.collect_set(replayed).over(Window.partitionBy(*device, "week_start")))
    return t
