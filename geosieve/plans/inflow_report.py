"""The daily inflow check, its replay over past days, and checks of stored ledgers."""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve.config import INFLOW, InflowConfig
from geosieve.operators import inflow as ops
from geosieve.operators.broadcast import broadcast_if_small
from geosieve.sources.ledger import read_ledger, write_ledger
from geosieve.sources.versioned import keyed_merge, new_version, write_parquet_version


def inflow_findings(ledger: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Per vendor: latest day, baseline, severity and message, from a calendar ledger."""
    base = ops.inflow_baseline(ledger, cfg.last_day)
    found = ops.inflow_anomalies(base, cfg)
    return found.withColumn("message", ops.message())


def inflow_report(listing: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW,
                  out_dir: str | None = None) -> DataFrame:
    """Run the daily check: attribute files, build the ledger and report each vendor's finding.

    With ``out_dir`` the run also writes the ledger CSV, the findings as plain text (one line
    per vendor with a finding) and the stacked-chart bands, each as a new committed version
    that replaces the previous run's output for readers. The ledger is computed once and stored;
    all outputs are made from the stored rows.
    """
    ledger = ops.inflow_ledger(listing, registry, cfg)
    if out_dir is not None:
        ledger = listing.sparkSession.read.parquet(write_parquet_version(ledger, f"{out_dir}/ledger_table"))
    found = inflow_findings(ledger, cfg)
    if out_dir is not None:
        write_ledger(ledger, f"{out_dir}/ledger")
        (
            found.where(F.col("message").isNotNull())
            .orderBy("vendor_id")
            .select("message")
            .coalesce(1)
            .write.mode("errorifexists")
            .text(new_version(f"{out_dir}/findings"))
        )
        ops.inflow_stack(ledger).write.mode("errorifexists").parquet(new_version(f"{out_dir}/stack"))
    return found.select("vendor_id", "recent_size", "baseline_mean", "baseline_std", "severity", "message")


def ledger_findings(lines: DataFrame, registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Re-run the vendor check on every stored ledger file, reading it as the report would.

    Each file's latest date is the greatest date in that file over all vendors; a vendor's
    baseline is its cells on earlier dates, absent cells skipped.
    """
    cells = ops.inflow_matrix(read_ledger(lines))

    latest = broadcast_if_small(cells.groupBy("file_name").agg(F.max("delivery_date").alias("latest_date")))
    c = cells.join(latest, "file_name")
    stats = c.groupBy("file_name", "vendor_id").agg(
        F.max(F.when(F.col("delivery_date") == F.col("latest_date"), F.col("total_size"))).alias("recent_size"),
        F.avg(F.when(F.col("delivery_date") < F.col("latest_date"), F.col("total_size"))).alias("baseline_mean"),
        F.stddev_samp(F.when(F.col("delivery_date") < F.col("latest_date"), F.col("total_size"))).alias("baseline_std"),
    )
    # The registered vendor ids as one row (the registry is a small, size-checked dimension),
    # attached to every stored file and exploded into that file's (file, vendor) pairs.
    vendors = F.array_sort(F.collect_set("vendor_id"))
    registered = F.broadcast(registry.agg(vendors.alias("_vendors")).withColumn("_one", F.lit(1)))
    files = lines.select("file_name").distinct().join(latest, "file_name", "left").withColumn("_one", F.lit(1))
    pairs = files.join(registered, "_one").select("file_name", "latest_date", F.explode("_vendors").alias("vendor_id"))
    out = pairs.join(stats, ["file_name", "vendor_id"], "left")
    out = out.withColumn("severity", ops.severity(cfg)).withColumn("message", ops.message())
    return out.select(
        "file_name", "vendor_id", "latest_date", "recent_size", "baseline_mean", "baseline_std", "severity", "message"
    )


def _as_of_dates(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def inflow_alert_backfill(listing: DataFrame, registry: DataFrame, first_as_of: _dt.date, last_as_of: _dt.date,
                          cfg: InflowConfig = INFLOW) -> DataFrame:
    """The daily check's result for every ``as_of`` in a range, computed in one pass.

    Daily totals are computed once over the whole span; each as_of then reads its own
    30-day slice of the (vendor, day, as_of) grid, which has a fixed size per vendor.
    """
    span = dataclasses.replace(cfg, as_of=last_as_of, lookback_days=cfg.lookback_days + (last_as_of - first_as_of).days)
    totals = ops.daily_totals(ops.attribute_deliveries(listing, registry, span))
    as_ofs = F.sequence(F.lit(first_as_of), F.lit(last_as_of), F.expr("INTERVAL 1 DAY"))
    grid = registry.select("vendor_id").distinct().select("vendor_id", F.explode(as_ofs).alias("as_of"))
    grid = grid.select(
        "vendor_id",
        "as_of",
        F.explode(
            F.sequence(F.date_sub("as_of", cfg.lookback_days), F.date_sub("as_of", 1), F.expr("INTERVAL 1 DAY"))
        ).alias("delivery_date"),
    )
    led = grid.join(totals, ["vendor_id", "delivery_date"], "left").withColumn(
        "total_size", F.coalesce("total_size", F.lit(0).cast("long"))
    )
    latest = F.date_sub("as_of", 1)
    out = led.groupBy("as_of", "vendor_id").agg(
        F.max(F.when(F.col("delivery_date") == latest, F.col("total_size"))).alias("recent_size"),
        F.avg(F.when(F.col("delivery_date") < latest, F.col("total_size"))).alias("baseline_mean"),
        F.stddev_samp(F.when(F.col("delivery_date") < latest, F.col("total_size"))).alias("baseline_std"),
    )
    return out.withColumn("severity", ops.severity(cfg))


def store_backfill(spark: SparkSession, results: DataFrame, base: str) -> DataFrame:
    """Store backfill results keyed by as_of: recomputed dates replace only themselves."""
    return keyed_merge(spark, base, results, ["as_of"]).select(
        "as_of", "vendor_id", "recent_size", "baseline_mean", "baseline_std", "severity"
    )


def upsert_ledger_history(spark: SparkSession, totals: DataFrame, registry: DataFrame, as_of: _dt.date, base: str,
                          cfg: InflowConfig = INFLOW) -> DataFrame:
    """One daily run: that day's ledger, from daily totals, merged into the history by (day, vendor)."""
    ledger = ops.calendar_ledger(totals, registry, dataclasses.replace(cfg, as_of=as_of))
    return keyed_merge(spark, base, ledger, ["delivery_date", "vendor_id"])


def run_ledger_history(spark: SparkSession, listing: DataFrame, registry: DataFrame, first_as_of: _dt.date,
                       last_as_of: _dt.date, base: str, cfg: InflowConfig = INFLOW) -> DataFrame:
    """Daily runs for every as_of in order, each merged into the history as its own commit.

    The listing is read once: its daily totals over all runs' windows are stored, and every run
    takes its days from there.
    """
    span = dataclasses.replace(cfg, as_of=last_as_of, lookback_days=cfg.lookback_days + (last_as_of - first_as_of).days)
    totals = ops.daily_totals(ops.attribute_deliveries(listing, registry, span))
    totals = spark.read.parquet(write_parquet_version(totals, f"{base}/totals"))
    history = None
    for day in _as_of_dates(first_as_of, last_as_of):
        history = upsert_ledger_history(spark, totals, registry, day, base, cfg)
    return history
