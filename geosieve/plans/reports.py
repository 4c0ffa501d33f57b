"""Summaries of flagged and clean reports for monitoring feeds and devices.

All of them aggregate the copy-weighted rows of :class:`~geosieve.plans.flagging.FlagPlan`
(``sum(copies)`` counts reports), so identical reports are never re-expanded, and every
aggregation is partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosieve import schemas
from geosieve.functions import decimal_places, haversine_km
from geosieve.functions.times import whole_seconds
from geosieve.operators.broadcast import broadcast_if_small
from geosieve.operators.gate import normalize_pings
from geosieve.plans.flagging import FlagPlan

FLAG_COUNTS = {
    "conflicted_rows": "is_conflicted",
    "late_rows": "is_late",
    "stacked_rows": "is_stacked",
    "dupe_rows": "is_dupe",
    "replay_rows": "is_replay",
    "infected_rows": "is_infected",
    "teleporting_rows": "is_teleporting",
}


def _weighted_count(test: Column) -> Column:
    return F.coalesce(F.sum(F.when(test, F.col("copies"))), F.lit(0).cast("long"))


def _clean_test() -> Column:
    test = None
    for flag in schemas.FLAG_COLUMNS:
        t = F.col(flag) == 0
        test = t if test is None else test & t
    return test


def _flag_count_columns() -> list[Column]:
    cols = [_weighted_count(F.col(f) == 1).alias(name) for name, f in FLAG_COUNTS.items()]
    return cols + [_weighted_count(_clean_test()).alias("clean_rows")]


def device_flag_summary(plan: FlagPlan) -> DataFrame:
    """Per device: reports, reports per flag, clean reports and the active period."""
    return plan.flagged_weighted.groupBy("id").agg(
        F.sum("copies").alias("rows"),
        *_flag_count_columns(),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def daily_flag_counts(plan: FlagPlan) -> DataFrame:
    """Per day and supplier: reports, reports per flag and clean reports."""
    return plan.flagged_weighted.groupBy(F.to_date("datetime").alias("day"), "supply_id").agg(
        F.sum("copies").alias("rows"), *_flag_count_columns()
    )


def supplier_flag_scorecard(plan: FlagPlan) -> DataFrame:
    """Per supplier: input, gated, flagged and clean reports, and the clean share."""
    zero = F.lit(0).cast("long")
    names = ["input_rows", "gated_rows", *FLAG_COUNTS, "clean_rows"]

    def row(values: dict[str, Column]) -> list[Column]:
        return [values.get(n, zero).alias(n) for n in names]

    inputs = plan.pings.groupBy("supply_id").agg(*row({"input_rows": F.count(F.lit(1))}))
    flagged = plan.flagged_weighted.groupBy("supply_id").agg(
        *row({"gated_rows": F.sum("copies"), **{n: c for n, c in zip([*FLAG_COUNTS, "clean_rows"], _flag_count_columns())}})
    )
    merged = inputs.unionByName(flagged).groupBy("supply_id").agg(*[F.sum(n).alias(n) for n in names])
    share = F.when(F.col("gated_rows") > 0, F.col("clean_rows") / F.col("gated_rows"))
    return merged.withColumn("clean_share", share.cast("double"))


def top_replaying_devices(plan: FlagPlan, k: int = 100) -> DataFrame:
    """The ``k`` devices with the most replayed reports (ties by id), ranked 1..k."""
    per_device = plan.flagged_weighted.groupBy("id").agg(
        _weighted_count(F.col("is_replay") == 1).alias("replays"),
        F.sum("copies").alias("rows"),
        F.count_distinct(F.when(F.col("is_replay") == 1, F.col("supply_id"))).alias("suppliers"),
    )
    top = per_device.where(F.col("replays") > 0).orderBy(F.desc("replays"), F.asc("id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("replays"), F.asc("id"))))
    return ranked.select("id", F.col("rank").cast("int"), "replays", "rows", "suppliers")


def infection_groups(plan: FlagPlan) -> DataFrame:
    """Device-supplier-week-region groups holding at least one replay, with their size."""
    d = plan.detail_weighted
    groups = d.groupBy(
        "id", "supply_id", F.col("week_start"), F.substring("geo", 1, plan.cfg.infection_region_chars).alias("region")
    ).agg(
        F.sum("copies").alias("rows"),
        _weighted_count(F.col("is_replay") == 1).alias("replays"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )
    return groups.where(F.col("replays") > 0)


def conflicted_minutes(plan: FlagPlan) -> DataFrame:
    """Device-minutes whose reports disagree by more than the conflict distance."""
    conflicted = plan.minutes.where(F.col("is_conflicted") == 1)
    suppliers = (
        plan.weighted.where(F.col("supply_id").isNotNull())
        .select("id", "datetime", "supply_id")
        .distinct()
        .groupBy("id", "datetime")
        .agg(F.count(F.lit(1)).alias("suppliers"))
    )
    joined = conflicted.join(
        suppliers,
        (conflicted["id"] == suppliers["id"]) & conflicted["datetime"].eqNullSafe(suppliers["datetime"]),
        "left",
    )
    return joined.select(
        conflicted["id"],
        conflicted["datetime"],
        F.col("rows").alias("reports"),
        F.coalesce(F.col("suppliers"), F.lit(0).cast("long")).alias("suppliers"),
        "box_km",
    )


def device_minute_canonical(plan: FlagPlan) -> DataFrame:
    """One canonical position per device and minute, with its report count and ingest range."""
    return plan.minutes.select(
        "id", "datetime", "main_latitude", "main_longitude", F.col("rows").alias("reports"),
        "first_created_at", "last_created_at",
    )


def segment_table(plan: FlagPlan) -> DataFrame:
    """One row per travel segment with its statistics and teleporting verdict."""
    stats = ["total_seg_locs", "seg_min", "seg_max", "min_range", "max_speed", "max_dist", "is_teleporting"]
    return plan.timeline.groupBy("id", "travel_segment").agg(*[F.max(c).alias(c) for c in stats])


def stacked_cell_hits(plan: FlagPlan) -> DataFrame:
    """Cluster cells that collect reports, with how many devices and suppliers they hold."""
    cells = broadcast_if_small(plan.cells.select(F.col("specific_geo").alias("geo")).distinct())
    hits = plan.weighted.join(cells, "geo", "left_semi")
    return hits.groupBy("geo").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("id").alias("devices"),
        F.count_distinct("supply_id").alias("suppliers"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def device_clean_track_summary(plan: FlagPlan) -> DataFrame:
    """Per device: clean points, time span and distance travelled along the clean track."""
    c = plan.clean_weighted
    hop = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("main_latitude"), F.col("main_longitude"))
    return c.groupBy("id").agg(
        F.sum("copies").alias("points"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.coalesce(F.sum(hop * F.col("copies")), F.lit(0.0)).alias("track_km"),
    )


def country_daily_clean(plan: FlagPlan) -> DataFrame:
    """Clean reports and devices per country and day."""
    return plan.clean_weighted.groupBy("country", F.to_date("datetime").alias("day")).agg(
        F.sum("copies").alias("points"), F.count_distinct("id").alias("devices")
    )


def cross_supplier_dupes(plan: FlagPlan) -> DataFrame:
    """Supplier pairs delivering reports of the same device in the same minute.

    Each dated device-minute contributes its set of suppliers, which is bounded by the number
    of suppliers, not by the number of reports. Identical (device, supplier set) combinations
    are counted before their supplier pairs are formed, so pairs are produced once per
    distinct combination.
    """
    sets = (
        plan.weighted.where(F.col("datetime").isNotNull() & F.col("supply_id").isNotNull())
        .groupBy("id", "datetime")
        .agg(F.array_sort(F.collect_set("supply_id")).alias("suppliers"))
        .where(F.size("suppliers") > 1)
        .groupBy("id", "suppliers")
        .agg(F.count(F.lit(1)).alias("minutes"))
    )
    pairs = sets.select(
        "id",
        "minutes",
        F.explode(
            F.flatten(
                F.transform(
                    "suppliers",
                    lambda a, i: F.transform(
                        F.slice("suppliers", i + 2, F.size("suppliers")), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.a").alias("supply_a"), F.col("pair.b").alias("supply_b")).agg(
        F.sum("minutes").alias("shared_minutes"), F.count_distinct("id").alias("shared_devices")
    )


def supplier_precision_profile(pings: DataFrame) -> DataFrame:
    """Reports per supplier by the smaller decimal count of their two coordinates."""
    lat = decimal_places(F.col("latitude"))
    lon = decimal_places(F.col("longitude"))
    decimals = F.when(lat.isNotNull() & lon.isNotNull(), F.least(lat, lon))
    return pings.groupBy("supply_id", decimals.alias("decimals")).agg(F.count(F.lit(1)).alias("rows"))


def _smallest_at_least(fraction: float) -> Column:
    """Smallest lag whose cumulative share of the supplier's reports reaches ``fraction``."""
    return F.min(F.when(F.col("_cum") >= F.col("_n") * F.lit(fraction), F.col("lag")))


def ingest_delay_by_supplier(pings: DataFrame) -> DataFrame:
    """Per supplier: how many seconds reports take from event to ingest.

    Exact quantiles without sorting a supplier's reports in one task: reports are first
    counted per (supplier, lag in seconds), then the cumulative share runs over the distinct
    lag values of each supplier, whose number is bounded by the range of delays.
    """
    lags = pings.where(F.col("timestamp").isNotNull() & F.col("created_at").isNotNull()).select(
        "supply_id", whole_seconds(F.col("timestamp"), F.col("created_at")).alias("lag")
    )
    counts = lags.groupBy("supply_id", "lag").agg(F.count(F.lit(1)).alias("_k"))
    by_supplier = Window.partitionBy("supply_id")
    ordered = by_supplier.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"_cum": F.sum("_k").over(ordered), "_n": F.sum("_k").over(by_supplier)})
    return counts.groupBy("supply_id").agg(
        F.sum("_k").alias("rows"),
        _smallest_at_least(0.5).alias("median_lag"),
        _smallest_at_least(0.95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
        F.coalesce(F.sum(F.when(F.col("lag") > 3600, F.col("_k"))), F.lit(0).cast("long")).alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("lag") < 0, F.col("_k"))), F.lit(0).cast("long")).alias("negative_rows"),
    )


def approx_daily_devices(pings: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct devices per day and supplier, from one theta sketch per group.

    A sketch keeps up to about two to the power of ``log_entries`` hashes, so it is exact for
    smaller groups and within about one percent for larger ones.
    """
    dated = normalize_pings(pings).where(F.col("datetime").isNotNull()).select(F.to_date("datetime").alias("day"), "supply_id", "id")
    hashed = F.when(F.col("id").isNotNull(), F.xxhash64("id"))  # a sketch passes over empty text
    sketches = dated.groupBy("day", "supply_id").agg(F.theta_sketch_agg(hashed, log_entries).alias("sketch"))
    return sketches.select("day", "supply_id", F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("devices"))


def approx_accuracy_quantiles(pings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per supplier: exact row count and approximate 50th, 90th and 99th accuracy percentiles."""
    q = F.percentile_approx("horizontal_accuracy", [0.5, 0.9, 0.99], accuracy)
    out = pings.where(F.col("horizontal_accuracy").isNotNull()).groupBy("supply_id").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return out.select(
        "supply_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )

