"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds ``pings``, ``cluster_cells``, ``device_requests``, ``feed_registry``,
``listing`` and ``ledger_lines`` as ``<name>.parquet``. Jobs that store tables keep them
under the session's checkpoint folder (see :func:`geosieve.session.work_path`).
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve.config import INFLOW, InflowConfig
from geosieve.operators import gate as gate_ops
from geosieve.operators import inflow as inflow_ops
from geosieve.plans import inflow_report as inflow_plans
from geosieve.plans import origins, refresh, reports, scenarios
from geosieve.plans import requests as request_plans
from geosieve.plans.flagging import CLEAN_OUT, FLAGGED_OUT, FlagPlan
from geosieve.session import work_path
from geosieve.sources import tables
from geosieve.sources.ledger import ledger_rejections, read_ledger
from geosieve.sources.tracks import WRITE_OPTIONS, write_clean_csv
from geosieve.sources.versioned import new_version, write_parquet_version

BACKFILL_FIRST_AS_OF = _dt.date(2024, 3, 5)
BACKFILL_LAST_AS_OF = _dt.date(2024, 4, 1)
#: When the clean track that buyers hold was released.
LAST_RELEASE = _dt.datetime(2024, 3, 25)


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_pings(spark, tables.table_path(data_dir, "pings"))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_cluster_cells(spark, tables.table_path(data_dir, "cluster_cells"))


def _plan(spark: SparkSession, data_dir: str, **kw) -> FlagPlan:
    return FlagPlan(_pings(spark, data_dir), _cells(spark, data_dir), **kw)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_listing(spark, tables.table_path(data_dir, "listing"))


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed_registry(spark, tables.table_path(data_dir, "feed_registry"))


def _run(as_of: _dt.date) -> InflowConfig:
    return dataclasses.replace(INFLOW, as_of=as_of)


def _ledger(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    return inflow_ops.inflow_ledger(_listing(spark, data_dir), _registry(spark, data_dir), _run(as_of))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_device_requests(spark, tables.table_path(data_dir, "device_requests"))


def _ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_ledger_lines(spark, tables.table_path(data_dir, "ledger_lines"))


# ---- reading and gating --------------------------------------------------------------------
def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table with its declared schema."""
    return _pings(spark, data_dir)


def read_cluster_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir)


def coordinate_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.coordinate_precision(_pings(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.quality_gate(_pings(spark, data_dir))


def gate_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.gate_rejections(_pings(spark, data_dir))


def normalize_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.normalize_pings(_pings(spark, data_dir))


def hash_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.hash_device_ids(_pings(spark, data_dir))


def audit_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.audit_device_ids(_pings(spark, data_dir))


def id_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.id_case_variants(_pings(spark, data_dir))


def select_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.select_devices(_pings(spark, data_dir), _requests(spark, data_dir))


def supplier_precision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_precision_profile(_pings(spark, data_dir))


def ingest_delay_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_delay_by_supplier(_pings(spark, data_dir))


def approx_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_accuracy_quantiles(_pings(spark, data_dir))


# ---- per-report flag views -------------------------------------------------------------------
def canonical_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select(
        "ping_id", "id", "datetime", "created_at", "latitude", "longitude", "main_latitude", "main_longitude", "main_geo"
    )


def flag_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).ingest_ranks().select(
        "ping_id", "id", "datetime", "created_at", "latitude", "longitude", "ingest_order", "is_late"
    )


def flag_conflicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select(
        "ping_id", "id", "datetime", "latitude", "longitude", "box_km", "is_conflicted"
    )


def flag_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "datetime", "geo", "is_stacked")


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).replay_ranks().select(
        "ping_id", "id", "datetime", "created_at", F.col("weekday").cast("int"),
        F.col("minute_mod15").cast("int"), "lat4", "lon4", "replay_order",
    )


def replay_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "datetime", "prev_replay_datetime", "day_diff", "min_diff")


def flag_dupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "datetime", "is_dupe")


def flag_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "supply_id", "datetime", "is_replay")


def flag_infected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "supply_id", "datetime", "is_infected")


def hop_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "datetime", "dist_travelled", "min_dif", "km_per_min")


def travel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "datetime", "travel_flag", "travel_segment")


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select(
        "ping_id", "id", "travel_segment", "total_seg_locs", "seg_min", "seg_max", "min_range", "max_speed", "max_dist"
    )


def flag_teleporting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).detail.select("ping_id", "id", "datetime", "travel_segment", "is_teleporting")


# ---- flagged and clean tables ----------------------------------------------------------------
def flag_pings(spark: SparkSession, data_dir: str, devices: Sequence[str] | None = None, hashed: bool = False) -> DataFrame:
    """Flag all gated reports, or those of some devices, and store the flagged table; returns the stored table."""
    flagged = _plan(spark, data_dir, devices=devices, hashed=hashed).flagged()
    path = write_parquet_version(flagged, work_path(spark, "flagged_pings"))
    return spark.read.parquet(path).select(*FLAGGED_OUT)


def refresh_device_flags(spark: SparkSession, data_dir: str, since: _dt.datetime = LAST_RELEASE) -> DataFrame:
    """Store the flags of all reports ingested before ``since``, then bring them up to date with the later ones."""
    pings, cells = _pings(spark, data_dir), _cells(spark, data_dir)
    before = pings.where(F.col("created_at") < F.lit(since))
    arrived = pings.where(F.col("created_at") >= F.lit(since))
    base = new_version(work_path(spark, "refreshed_flags"))
    refresh.refresh_device_flags(spark, base, before, None, cells)
    return refresh.refresh_device_flags(spark, base, pings, arrived, cells)


def flag_pings_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, hashed=True).flagged()


def drop_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _plan(spark, data_dir)
    ok = None
    for flag in FLAGGED_OUT[7:]:
        t = ~F.col(flag).eqNullSafe(F.lit(1))
        ok = t if ok is None else ok & t
    return plan.flagged().where(ok)


def _exported(spark: SparkSession, clean: DataFrame, name: str) -> DataFrame:
    """The track, computed once: stored as Parquet, and exported from there."""
    stored = spark.read.parquet(write_parquet_version(clean, work_path(spark, name)))
    write_clean_csv(stored, work_path(spark, f"{name}_csv"))
    return stored


def clean_pings(spark: SparkSession, data_dir: str, devices: Sequence[str] | None = None, hashed: bool = False) -> DataFrame:
    """The clean track of every device, or of some; also exported as CSV for analysts."""
    return _exported(spark, _plan(spark, data_dir, devices=devices, hashed=hashed).clean(), "clean_pings")


def write_clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean track as CSV and return the rows written."""
    return _exported(spark, _plan(spark, data_dir).clean(), "clean_pings_export")


def previous_clean_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).clean().select(
        "id", "datetime", "created_at", "main_latitude", "main_longitude", "prev_latitude", "prev_longitude"
    )


# ---- reports on flagged data -----------------------------------------------------------------
def supplier_flag_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_flag_scorecard(_plan(spark, data_dir))


def device_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_flag_summary(_plan(spark, data_dir))


def daily_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_flag_counts(_plan(spark, data_dir))


def stacked_cell_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stacked_cell_hits(_plan(spark, data_dir))


def conflicted_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conflicted_minutes(_plan(spark, data_dir))


def device_minute_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_minute_canonical(_plan(spark, data_dir))


def infection_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.infection_groups(_plan(spark, data_dir))


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_table(_plan(spark, data_dir))


def top_replaying_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_replaying_devices(_plan(spark, data_dir))


def device_clean_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_clean_track_summary(_plan(spark, data_dir))


def country_daily_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_daily_clean(_plan(spark, data_dir))


def cross_supplier_dupes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_supplier_dupes(_plan(spark, data_dir))


def approx_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_daily_devices(_pings(spark, data_dir))


# ---- cleaning requests -----------------------------------------------------------------------
def validate_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_plans.validate_requested_ids(_requests(spark, data_dir), _pings(spark, data_dir))


def clean_requested_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request and export one clean CSV folder per request."""
    out = request_plans.clean_requested_devices(
        _requests(spark, data_dir), _pings(spark, data_dir), _cells(spark, data_dir)
    )
    path = write_parquet_version(out, work_path(spark, "requested_tracks"))
    stored = spark.read.parquet(path)
    (
        stored.repartition("request_id")
        .sortWithinPartitions("request_id", "id", "datetime")
        .write.mode("errorifexists")
        .partitionBy("request_id")
        .options(**WRITE_OPTIONS)
        .csv(new_version(work_path(spark, "requested_tracks_csv")))
    )
    return stored.select("request_id", "id_valid", *CLEAN_OUT)


def cleaning_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_plans.cleaning_request_outcomes(_requests(spark, data_dir), _pings(spark, data_dir), _cells(spark, data_dir))


# ---- what-if runs and origins of suspicious reports --------------------------------------------
def supplier_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.supplier_removal_effect(_pings(spark, data_dir), _cells(spark, data_dir))


def clean_track_changes(spark: SparkSession, data_dir: str, since: _dt.datetime = LAST_RELEASE) -> DataFrame:
    return scenarios.clean_track_changes(_pings(spark, data_dir), _cells(spark, data_dir), since)


def replay_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return origins.replay_sources(_pings(spark, data_dir))


def cluster_cell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return origins.cluster_cell_candidates(_pings(spark, data_dir), _cells(spark, data_dir))


def supplier_overlap_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return origins.supplier_overlap_devices(_pings(spark, data_dir))


# ---- inflow monitoring -----------------------------------------------------------------------
def list_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflow_ops.list_deliveries(_listing(spark, data_dir), _registry(spark, data_dir))


def attribute_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflow_ops.attribute_deliveries(_listing(spark, data_dir), _registry(spark, data_dir))


def unattributed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflow_ops.unattributed_objects(_listing(spark, data_dir), _registry(spark, data_dir))


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflow_ops.delivery_calendar(_registry(spark, data_dir))


def inflow_ledger(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    """The ledger over the lookback window; also written as CSV for the run."""
    from geosieve.sources.ledger import write_ledger

    ledger = _ledger(spark, data_dir, as_of)
    write_ledger(ledger, work_path(spark, "inflow_ledger_csv"))
    return ledger


def write_ledger(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    """Write the ledger CSV and return the rows read back from it."""
    from geosieve.sources.ledger import read_ledger_csv
    from geosieve.sources.ledger import write_ledger as write

    base = work_path(spark, "ledger_csv")
    write(_ledger(spark, data_dir, as_of), base)
    return read_ledger_csv(spark, base)


def read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ledger lines as typed rows; how many lines of each file were rejected is stored beside them."""
    lines = _ledger_lines(spark, data_dir)
    write_parquet_version(ledger_rejections(lines), work_path(spark, "ledger_rejections"))
    return read_ledger(lines)


def inflow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflow_ops.inflow_matrix(read_ledger(_ledger_lines(spark, data_dir)))


def inflow_baseline(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    ledger = _ledger(spark, data_dir, as_of)
    return inflow_ops.inflow_baseline(ledger, _run(as_of).last_day)


def inflow_anomalies(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    return inflow_ops.inflow_anomalies(inflow_baseline(spark, data_dir, as_of)).select(
        "vendor_id", "recent_size", "baseline_mean", "baseline_std", "severity"
    )


def inflow_messages(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    found = inflow_anomalies(spark, data_dir, as_of).where(F.col("severity").isNotNull())
    return found.select("vendor_id", "severity", inflow_ops.message().alias("message"))


def readable_size(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    from geosieve.functions import readable_size as readable

    ledger = _ledger(spark, data_dir, as_of)
    return ledger.select("vendor_id", "delivery_date", "total_size", readable(F.col("total_size")).alias("readable"))


def inflow_stack(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    return inflow_ops.inflow_stack(_ledger(spark, data_dir, as_of))


def inflow_report(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    return inflow_plans.inflow_report(
        _listing(spark, data_dir), _registry(spark, data_dir), _run(as_of), out_dir=work_path(spark, "inflow_report")
    )


def inflow_missing_days(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    ledger = _ledger(spark, data_dir, as_of)
    return ledger.where(F.col("total_files") == 0).select("vendor_id", "delivery_date")


def vendor_inflow_summary(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    return inflow_ops.vendor_inflow_summary(_ledger(spark, data_dir, as_of))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflow_ops.late_deliveries(_listing(spark, data_dir), _registry(spark, data_dir))


def vendor_delivery_hours(spark: SparkSession, data_dir: str, as_of: _dt.date = INFLOW.as_of) -> DataFrame:
    return inflow_ops.vendor_delivery_hours(_listing(spark, data_dir), _registry(spark, data_dir), _run(as_of))


def ledger_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflow_plans.ledger_findings(_ledger_lines(spark, data_dir), _registry(spark, data_dir))


def inflow_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every as_of from the first backfill day to the default run date, stored by as_of."""
    results = inflow_plans.inflow_alert_backfill(
        _listing(spark, data_dir), _registry(spark, data_dir), BACKFILL_FIRST_AS_OF, BACKFILL_LAST_AS_OF
    )
    return inflow_plans.store_backfill(spark, results, work_path(spark, "inflow_alert_backfill"))


def ledger_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs over the backfill days, each merged into one ledger history."""
    base = new_version(work_path(spark, "ledger_history"))
    history = inflow_plans.run_ledger_history(
        spark, _listing(spark, data_dir), _registry(spark, data_dir), BACKFILL_FIRST_AS_OF, BACKFILL_LAST_AS_OF, base
    )
    return history.select("delivery_date", "vendor_id", "total_files", "total_size")


# ---- streaming -------------------------------------------------------------------------------
def stream_flag_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the report table as a stream until every file is processed; returns the table."""
    from geosieve.streaming import flags as stream_flags

    run = new_version(work_path(spark, "stream_flag_pings"))
    q = stream_flags.start(spark, tables.table_path(data_dir, "pings"), _cells(spark, data_dir), f"{run}/store",
                           f"{run}/checkpoint")
    q.awaitTermination()
    return stream_flags.flagged_table(spark, f"{run}/store")


def stream_gate_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    from geosieve.streaming import counts

    run = new_version(work_path(spark, "stream_gate_rejections"))
    q = counts.start_gate_rejections(spark, tables.table_path(data_dir, "pings"), f"{run}/store", f"{run}/checkpoint")
    q.awaitTermination()
    return counts.gate_rejections_table(spark, f"{run}/store")


def stream_inflow_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    from geosieve.streaming import counts

    run = new_version(work_path(spark, "stream_inflow_ledger"))
    registry = _registry(spark, data_dir)
    q = counts.start_inflow_ledger(spark, tables.table_path(data_dir, "listing"), registry, f"{run}/store",
                                   f"{run}/checkpoint")
    q.awaitTermination()
    return counts.inflow_ledger_table(spark, f"{run}/store", registry)
