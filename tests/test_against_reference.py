"""Each query against its reference, over the smallest tables and the odd ones.

The cleaning rules are compared with plain Python, report by report, and every other query with
reference SQL in DuckDB; the SQL of reports on flags reads the reports that plain Python flagged.
"""

from functools import cache
from hashlib import md5

import duckdb
import pyarrow as pa
import pytest

from geosieve import jobs
from geosieve.plans import inflow_sql as ins
from geosieve.plans import reports_sql as rs
from tests import plain_cleaning as plain
from tests.frames import diff, duck_rows, register_views, rows_of, spark_rows

TABLES = ["pings", "cluster_cells", "device_requests", "feed_registry", "listing", "ledger_lines"]

# Jobs whose rows are the flagged reports, and those whose rows are the clean ones.
FLAGGED = [
    jobs.canonical_position,
    jobs.flag_late,
    jobs.flag_conflicted,
    jobs.flag_stacked,
    jobs.replay_groups,
    jobs.replay_gaps,
    jobs.flag_dupe,
    jobs.flag_replay,
    jobs.flag_infected,
    jobs.hop_metrics,
    jobs.travel_segments,
    jobs.segment_stats,
    jobs.flag_teleporting,
    jobs.flag_pings,
    jobs.stream_flag_pings,
]
CLEAN = [jobs.drop_flagged, jobs.clean_pings, jobs.write_clean_pings, jobs.previous_clean_position]

CASES = {
    "coordinate_precision": (jobs.coordinate_precision, rs.COORDINATE_PRECISION_SQL),
    "quality_gate": (jobs.quality_gate, rs.QUALITY_GATE_SQL),
    "normalize_pings": (jobs.normalize_pings, rs.NORMALIZE_PINGS_SQL),
    "hash_device_ids": (jobs.hash_device_ids, rs.HASH_DEVICE_IDS_SQL),
    "read_cluster_cells": (jobs.read_cluster_cells, rs.READ_CLUSTER_CELLS_SQL),
    "supplier_flag_scorecard": (jobs.supplier_flag_scorecard, rs.SUPPLIER_FLAG_SCORECARD_SQL),
    "device_flag_summary": (jobs.device_flag_summary, rs.DEVICE_FLAG_SUMMARY_SQL),
    "daily_flag_counts": (jobs.daily_flag_counts, rs.DAILY_FLAG_COUNTS_SQL),
    "stacked_cell_hits": (jobs.stacked_cell_hits, rs.STACKED_CELL_HITS_SQL),
    "conflicted_minutes": (jobs.conflicted_minutes, rs.CONFLICTED_MINUTES_SQL),
    "device_minute_canonical": (jobs.device_minute_canonical, rs.DEVICE_MINUTE_CANONICAL_SQL),
    "infection_groups": (jobs.infection_groups, rs.INFECTION_GROUPS_SQL),
    "segment_table": (jobs.segment_table, rs.SEGMENT_TABLE_SQL),
    "top_replaying_devices": (jobs.top_replaying_devices, rs.TOP_REPLAYING_DEVICES_SQL),
    "device_clean_track_summary": (jobs.device_clean_track_summary, rs.DEVICE_CLEAN_TRACK_SUMMARY_SQL),
    "country_daily_clean": (jobs.country_daily_clean, rs.COUNTRY_DAILY_CLEAN_SQL),
    "cross_supplier_dupes": (jobs.cross_supplier_dupes, rs.CROSS_SUPPLIER_DUPES_SQL),
    "id_case_variants": (jobs.id_case_variants, rs.ID_CASE_VARIANTS_SQL),
    "audit_device_ids": (jobs.audit_device_ids, rs.AUDIT_DEVICE_IDS_SQL),
    "gate_rejections": (jobs.gate_rejections, rs.GATE_REJECTIONS_SQL),
    "supplier_precision_profile": (jobs.supplier_precision_profile, rs.SUPPLIER_PRECISION_PROFILE_SQL),
    "ingest_delay_by_supplier": (jobs.ingest_delay_by_supplier, rs.INGEST_DELAY_BY_SUPPLIER_SQL),
    "select_devices": (jobs.select_devices, rs.SELECT_DEVICES_SQL),
    "validate_requested_ids": (jobs.validate_requested_ids, rs.VALIDATE_REQUESTED_IDS_SQL),
    "clean_requested_devices": (jobs.clean_requested_devices, rs.CLEAN_REQUESTED_DEVICES_SQL),
    "stream_gate_rejections": (jobs.stream_gate_rejections, rs.GATE_REJECTIONS_SQL),
    "list_deliveries": (jobs.list_deliveries, ins.LIST_DELIVERIES_SQL),
    "attribute_deliveries": (jobs.attribute_deliveries, ins.ATTRIBUTE_DELIVERIES_SQL),
    "unattributed_objects": (jobs.unattributed_objects, ins.UNATTRIBUTED_OBJECTS_SQL),
    "delivery_calendar": (jobs.delivery_calendar, ins.DELIVERY_CALENDAR_SQL),
    "inflow_ledger": (jobs.inflow_ledger, ins.INFLOW_LEDGER_SQL),
    "write_ledger": (jobs.write_ledger, ins.WRITE_LEDGER_SQL),
    "read_ledger": (jobs.read_ledger_lines, ins.READ_LEDGER_SQL),
    "inflow_matrix": (jobs.inflow_matrix, ins.INFLOW_MATRIX_SQL),
    "inflow_baseline": (jobs.inflow_baseline, ins.INFLOW_BASELINE_SQL),
    "inflow_anomalies": (jobs.inflow_anomalies, ins.INFLOW_ANOMALIES_SQL),
    "inflow_messages": (jobs.inflow_messages, ins.INFLOW_MESSAGES_SQL),
    "readable_size": (jobs.readable_size, ins.READABLE_SIZE_SQL),
    "inflow_stack": (jobs.inflow_stack, ins.INFLOW_STACK_SQL),
    "inflow_report": (jobs.inflow_report, ins.INFLOW_REPORT_SQL),
    "inflow_missing_days": (jobs.inflow_missing_days, ins.INFLOW_MISSING_DAYS_SQL),
    "vendor_inflow_summary": (jobs.vendor_inflow_summary, ins.VENDOR_INFLOW_SUMMARY_SQL),
    "late_deliveries": (jobs.late_deliveries, ins.LATE_DELIVERIES_SQL),
    "ledger_findings": (jobs.ledger_findings, ins.LEDGER_FINDINGS_SQL),
    "inflow_alert_backfill": (jobs.inflow_alert_backfill, ins.INFLOW_ALERT_BACKFILL_SQL),
    "stream_inflow_ledger": (jobs.stream_inflow_ledger, ins.STREAM_INFLOW_LEDGER_SQL),
}

ODD_CASES = ["supplier_flag_scorecard", "segment_table", "infection_groups", "gate_rejections", "inflow_report",
             "ledger_findings", "unattributed_objects", "clean_requested_devices"]


def _database(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    register_views(con, data_dir, TABLES)
    return con


@cache
def _plain(data_dir):
    """The flagged and the clean reports by plain Python."""
    con = _database(data_dir)
    pings = con.execute("SELECT * FROM pings").to_arrow_table().to_pylist()
    cells = {cell for (cell,) in con.execute("SELECT specific_geo FROM cluster_cells").fetchall()} - {None}
    return plain.flagged(pings, cells), plain.clean(pings, cells)


def _check(spark, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, data_dir)
    con = _database(data_dir)
    for view, rows in zip(("flagged", "clean"), _plain(data_dir)):
        con.register(view, pa.Table.from_pylist([{k: v for k, v in r.items() if k not in ("main", "source")} for r in rows]))
    got, want = spark_rows(df), duck_rows(con, sql, df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_tables(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)


@pytest.mark.parametrize("job", FLAGGED + CLEAN, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaning_rules(spark, data_root, folder, job):
    flagged, clean = _plain(f"{data_root}/{folder}")
    df = job(spark, f"{data_root}/{folder}")
    got, want = spark_rows(df), rows_of(clean if job in CLEAN else flagged, df.columns, 6)
    assert got == want, diff(got, want)


def test_hashed_devices(spark, data_root):
    flagged, _ = _plain(f"{data_root}/sf0.001")
    df = jobs.flag_pings_hashed(spark, f"{data_root}/sf0.001")
    hashed = [r | {"id": md5(r["id"].encode()).hexdigest()} for r in flagged]
    assert spark_rows(df) == rows_of(hashed, df.columns, 6)
