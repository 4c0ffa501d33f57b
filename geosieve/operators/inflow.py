"""Daily inflow monitoring: attribute listed objects to vendor-days, build the ledger, judge it.

The registry of vendors is a small dimension (a handful of buckets); it is broadcast after a
size check. Everything keyed by object or by vendor-day is a partial aggregation, so a
bucket holding most of the objects does not concentrate work in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosieve.config import INFLOW, InflowConfig
from geosieve.functions import readable_size
from geosieve.operators.broadcast import broadcast_if_small

_KEY_DATE = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def distinct_objects(listing: DataFrame, *keep: str) -> DataFrame:
    """One row per (bucket, key) and values of ``keep``; a row listed twice is one object."""
    return listing.groupBy("bucket", "key", *keep).agg(
        F.max("size_bytes").alias("size_bytes"), F.max("last_modified").alias("last_modified")
    )


def _registered(objects: DataFrame, registry: DataFrame) -> DataFrame:
    reg = broadcast_if_small(registry.select("bucket", "vendor_id", "prefix"))
    return objects.join(reg, "bucket", "inner")


def list_deliveries(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Objects of registered buckets whose key starts with the bucket's prefix (exact case)."""
    objs = _registered(listing, registry).where(F.col("key").startswith(F.col("prefix")))
    # A bucket registered more than once gives its objects once for every registration.
    return distinct_objects(objs, "vendor_id", "prefix").select("bucket", "key", "size_bytes")


def _key_date_text() -> Column:
    return F.substring(F.col("key"), F.length("prefix") + 1, 10)


def _key_date() -> Column:
    text = _key_date_text()
    return F.when(text.rlike(_KEY_DATE), F.try_to_date(text, "yyyy/MM/dd"))


def _in_window(c: Column, cfg: InflowConfig) -> Column:
    return c.between(F.lit(cfg.first_day), F.lit(cfg.last_day))


def attribute_deliveries(listing: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW,
                         with_upload: bool = False) -> DataFrame:
    """Objects assigned to a vendor and a calendar day from ``prefix + YYYY/MM/DD`` in the key."""
    attributed = attribute_objects(listing, registry, cfg, with_upload=True)
    found = distinct_objects(attributed, "vendor_id", "delivery_date").select(*attributed.columns)
    return found if with_upload else found.drop("last_modified")


def attribute_objects(objects: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW,
                      with_upload: bool = False) -> DataFrame:
    """:func:`attribute_deliveries` for a listing as it is: an object listed twice gives two rows."""
    objs = _registered(objects, registry)
    objs = objs.where(F.col("key").startswith(F.col("prefix"))).withColumn("delivery_date", _key_date())
    objs = objs.where(_in_window(F.col("delivery_date"), cfg))
    cols = ["bucket", "key", "size_bytes", "vendor_id", "delivery_date"]
    return objs.select(*cols, "last_modified") if with_upload else objs.select(*cols)


def unattributed_objects(listing: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Objects that no vendor-day claims, with the first reason that applies."""
    objs = distinct_objects(listing)
    reg = broadcast_if_small(registry.select("bucket", "vendor_id", "prefix"))
    o = objs.join(reg, "bucket", "left")
    day = _key_date()
    reason = (
        F.when(F.col("vendor_id").isNull(), F.lit("unknown_bucket"))
        .when(~F.coalesce(F.col("key").startswith(F.col("prefix")), F.lit(False)), F.lit("prefix_mismatch"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(~_in_window(day, cfg), F.lit("outside_window"))
    )
    return o.select("bucket", "key", "size_bytes", reason.alias("reason")).where(F.col("reason").isNotNull())


def delivery_calendar(registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Every registered vendor against each day of the lookback window."""
    days = F.sequence(F.lit(cfg.first_day), F.lit(cfg.last_day), F.expr("INTERVAL 1 DAY"))
    return registry.select("vendor_id").distinct().select("vendor_id", F.explode(days).alias("delivery_date"))


def daily_totals(attributed: DataFrame) -> DataFrame:
    """Files and bytes per vendor and delivery day (size 0 counts as a file; null adds no bytes)."""
    return attributed.groupBy("vendor_id", "delivery_date").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0).cast("long")).alias("total_size"),
    )


def inflow_ledger(listing: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Files and bytes per vendor and calendar day, with explicit zero days."""
    return calendar_ledger(daily_totals(attribute_deliveries(listing, registry, cfg)), registry, cfg)


def calendar_ledger(totals: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """:func:`daily_totals` on the calendar of the lookback window; days without files are zero."""
    cal = delivery_calendar(registry, cfg)
    led = cal.join(totals, ["vendor_id", "delivery_date"], "left")
    zero = F.lit(0).cast("long")
    return led.select(
        "delivery_date",
        "vendor_id",
        F.coalesce("total_files", zero).alias("total_files"),
        F.coalesce("total_size", zero).alias("total_size"),
    )


def inflow_baseline(ledger: DataFrame, latest: Column | _dt.date) -> DataFrame:
    """Per vendor: bytes on the latest day, and mean and sample deviation of earlier days."""
    latest = F.lit(latest) if isinstance(latest, _dt.date) else latest
    return ledger.groupBy("vendor_id").agg(
        F.max(F.when(F.col("delivery_date") == latest, F.col("total_size"))).alias("recent_size"),
        F.avg(F.when(F.col("delivery_date") < latest, F.col("total_size"))).alias("baseline_mean"),
        F.stddev_samp(F.when(F.col("delivery_date") < latest, F.col("total_size"))).alias("baseline_std"),
    )


def severity(cfg: InflowConfig = INFLOW) -> Column:
    """``alert`` below mean - sigma * std, else ``warning`` when nothing arrived, else null."""
    alert = F.col("recent_size") < F.col("baseline_mean") - F.lit(cfg.sigma) * F.col("baseline_std")
    return (
        F.when(F.coalesce(alert, F.lit(False)), F.lit("alert"))
        .when(F.coalesce(F.col("recent_size") == 0, F.lit(False)), F.lit("warning"))
        .otherwise(F.lit(None).cast("string"))
    )


def inflow_anomalies(baseline: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    return baseline.withColumn("severity", severity(cfg))


def message() -> Column:
    """The finding as one line of plain text; null without a finding."""
    vendor = F.col("vendor_id").cast("string")
    return (
        F.when(
            (F.col("severity") == "alert") & (F.col("recent_size") == 0),
            F.format_string("Vendor %s delivered no data today which is unusually low", vendor),
        )
        .when(
            F.col("severity") == "alert",
            F.format_string("Vendor %s delivered %s of data today which is unusually low", vendor, readable_size(F.col("recent_size"))),
        )
        .when(
            F.col("severity") == "warning",
            F.format_string("Vendor %s delivered no data today but has high inflow variability", vendor),
        )
    )


def inflow_stack(ledger: DataFrame) -> DataFrame:
    """Lower and upper band of each vendor per day for a stacked area chart (ascending vendors).

    A day holds one row per vendor, so the running sum per day is over a bounded group.
    """
    from pyspark.sql import Window

    by_day = Window.partitionBy("delivery_date").orderBy("vendor_id")
    running = F.sum("total_size").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ledger.select(
        "delivery_date",
        "vendor_id",
        "total_size",
        (running - F.col("total_size")).alias("band_low"),
        running.alias("band_high"),
    )


def inflow_matrix(ledger_rows: DataFrame) -> DataFrame:
    """Bytes per (file, day, vendor) summed over all lines; absent cells stay absent."""
    return ledger_rows.groupBy("file_name", "delivery_date", "vendor_id").agg(F.sum("total_size").alias("total_size"))


def vendor_inflow_summary(ledger: DataFrame) -> DataFrame:
    """Per vendor over the window: days with files, files, bytes and mean file size."""
    s = ledger.groupBy("vendor_id").agg(
        F.count_if(F.col("total_files") > 0).alias("days_with_files"),
        F.sum("total_files").alias("total_files"),
        F.sum("total_size").alias("total_size"),
    )
    mean = F.when(F.col("total_files") > 0, F.col("total_size") / F.col("total_files"))
    return s.withColumn("mean_file_size", mean.cast("double"))


def late_deliveries(listing: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Per registered vendor: attributed objects, those uploaded a day or more late, worst lag."""
    att = attribute_deliveries(listing, registry, cfg, with_upload=True)
    lagged = att.withColumn("lag_days", F.datediff(F.to_date("last_modified"), F.col("delivery_date")))
    per_vendor = lagged.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("lag_days") >= 1).alias("late_objects"),
        F.max("lag_days").alias("max_lag_days"),
    )
    vendors = registry.select("vendor_id").distinct()
    out = vendors.join(per_vendor, "vendor_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "vendor_id",
        F.coalesce("objects", zero).alias("objects"),
        F.coalesce("late_objects", zero).alias("late_objects"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
    )


def vendor_delivery_hours(listing: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Files and bytes of each vendor by the hour of the day at which they were uploaded, to see when feeds land."""
    uploaded = attribute_deliveries(listing, registry, cfg, with_upload=True)
    return uploaded.groupBy("vendor_id", F.hour("last_modified").alias("upload_hour")).agg(
        F.count(F.lit(1)).alias("total_files"), F.coalesce(F.sum("size_bytes"), F.lit(0).cast("long")).alias("total_size")
    )
