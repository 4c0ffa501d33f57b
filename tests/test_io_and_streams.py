"""Round trips of the CSV sinks, reruns that replace, and streams that stop and resume."""

import os
import tempfile

from pyspark.sql.types import StructType

from geosieve import jobs
from geosieve.operators import inflow as ops
from geosieve.plans.flagging import FlagPlan
from geosieve.plans.inflow_report import store_backfill
from geosieve.sources import tables
from geosieve.sources.ledger import write_ledger
from geosieve.streaming import counts
from geosieve.streaming import flags as stream_flags
from tests.frames import spark_rows


def _scratch():
    return tempfile.mkdtemp(prefix="geosieve-test-")


def test_backfill_replaces_whole_days(spark):
    out = os.path.join(_scratch(), "backfill")
    rows = "as_of date, vendor_id long, recent_size long, baseline_mean double, baseline_std double, severity string"
    both = spark.sql("SELECT DATE'2024-03-01' as_of, id vendor_id, 1L recent_size, 1D baseline_mean, 0D baseline_std, 'ok' severity FROM range(2)")
    store_backfill(spark, both.to(StructType.fromDDL(rows)), out)
    left = store_backfill(spark, both.where("vendor_id = 1").to(StructType.fromDDL(rows)), out)
    assert [row.vendor_id for row in left.collect()] == [1]


def _split_files(spark, data_dir, name, parts):
    folder = os.path.join(_scratch(), name)
    df = spark.read.parquet(tables.table_path(data_dir, name))
    df.repartition(parts).write.parquet(folder)
    return folder


def test_flag_stream_resumes(spark, data_root):
    d = f"{data_root}/sf0.001"
    folder = _split_files(spark, d, "pings", 4)
    cells = jobs._cells(spark, d)
    run = _scratch()
    q = stream_flags.start(spark, folder, cells, f"{run}/store", f"{run}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    q = stream_flags.start(spark, folder, cells, f"{run}/store", f"{run}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    got = stream_flags.flagged_table(spark, f"{run}/store")
    want = FlagPlan(jobs._pings(spark, d), cells).flagged()
    assert spark_rows(got) == spark_rows(want)


def test_count_streams_match_batch(spark, data_root):
    d = f"{data_root}/odd"
    pings = _split_files(spark, d, "pings", 3)
    listing = _split_files(spark, d, "listing", 3)
    run = _scratch()
    counts.start_gate_rejections(spark, pings, f"{run}/gate", f"{run}/gcp", max_files_per_trigger=1).awaitTermination()
    counts.start_gate_rejections(spark, pings, f"{run}/gate", f"{run}/gcp", max_files_per_trigger=1).awaitTermination()
    assert spark_rows(counts.gate_rejections_table(spark, f"{run}/gate")) == spark_rows(jobs.gate_rejections(spark, d))
    reg = jobs._registry(spark, d)
    counts.start_inflow_ledger(spark, listing, reg, f"{run}/led", f"{run}/lcp", max_files_per_trigger=1).awaitTermination()
    assert spark_rows(counts.inflow_ledger_table(spark, f"{run}/led", reg)) == spark_rows(
        ops.inflow_ledger(jobs._listing(spark, d), reg)
    )
