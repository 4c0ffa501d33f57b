"""Stored flagged tables that are refreshed by device, and ledgers that are computed once for many runs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from geosieve import jobs, schemas
from geosieve.plans.flagging import FlagPlan
from geosieve.plans.refresh import refresh_device_flags
from geosieve.sources.bucketed import KEY_HASH, bucket_folders, merge_buckets, read_buckets
from tests.builders import DEVICE, cells_df, ping, pings_df
from tests.frames import spark_rows


def test_refresh_rewrites_only_buckets_with_new_reports(spark):
    base = tempfile.mkdtemp(prefix="geosieve-test-")
    devices = [f"made-up-device-{k}" for k in range(40)] + [DEVICE]
    rows = [ping(k, f"2024-03-04 10:{k:02}:00", 40.1234, -74.1234, device=d) for k, d in enumerate(devices)]
    new = [ping(99, "2024-03-11 10:40:00", 40.1234, -74.1234, device=DEVICE.upper())]
    cells = cells_df(spark, [])
    refresh_device_flags(spark, base, pings_df(spark, rows), pings_df(spark, rows), cells)
    before = bucket_folders(spark, base)
    for _ in range(2):  # a second run changes nothing
        table = refresh_device_flags(spark, base, pings_df(spark, rows + new), pings_df(spark, new), cells)
        assert spark_rows(table) == spark_rows(FlagPlan(pings_df(spark, rows + new), cells).flagged())
    after = bucket_folders(spark, base)
    assert len(before) > 20 and before.keys() == after.keys()
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert spark_rows(read_buckets(spark, base, schemas.FLAGGED)) == spark_rows(table)


def test_refresh_reads_new_reports_once(spark):
    base, cells = tempfile.mkdtemp(prefix="geosieve-test-"), cells_df(spark, [])
    old = pings_df(spark, [ping(k, f"2024-03-04 10:{k:02}:00", 40.1234, -74.1234, device=f"made-up-device-{k % 3}") for k in range(9)])
    # Made up for the test: a repeated report, one without a device and one that fails the gate.
    new = [ping(20, "2024-03-11 10:00:00", 40.1234, -74.1234)] * 2 + [ping(21, "2024-03-11 10:01:00", 40.1234, -74.1234, device=None), ping(22, "2024-03-11 10:02:00", 1.5, 2.5)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    arrived = spark.createDataFrame(pings_df(spark, new).rdd.map(counted), schemas.PINGS)
    refresh_device_flags(spark, base, old, None, cells)
    every = old.unionByName(pings_df(spark, new))
    table = refresh_device_flags(spark, base, every, arrived, cells)
    assert read.value == len(new)
    assert spark_rows(table) == spark_rows(FlagPlan(every, cells).flagged())
    nothing = refresh_device_flags(spark, base, every, arrived.where("false"), cells)
    assert spark_rows(nothing) == spark_rows(table)


def test_merge_drops_replaced_keys_without_new_rows(spark):
    base = tempfile.mkdtemp(prefix="geosieve-test-")
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "id string, n int")
    keys = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id string")
    assert read_buckets(spark, base, rows.schema).count() == 0
    assert merge_buckets(spark, base, rows, "id", keys("a", "b", "c"), buckets=2).count() == 4
    left = merge_buckets(spark, base, rows.where("id = 'b'"), "id", keys("a", "b"), buckets=7)
    assert sorted(map(tuple, left.collect())) == [("b", 2), ("c", 3)]
    assert merge_buckets(spark, base, rows.where("false"), "id", keys("b", "c")).count() == 0
    assert merge_buckets(spark, base, rows.where("false"), "id", keys()).count() == 0


def test_merge_by_key_hashes_and_of_whole_tables(spark):
    base = tempfile.mkdtemp(prefix="geosieve-test-")
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "id string, n int")
    assert merge_buckets(spark, base, rows, "id", None, buckets=2).count() == 4
    hashes = spark.createDataFrame([("a",), ("b",)], "id string").select(F.xxhash64("id").alias(KEY_HASH))
    left = merge_buckets(spark, base, rows.where("id = 'b'"), "id", hashes)
    assert sorted(map(tuple, left.collect())) == [("b", 2), ("c", 3)]
    assert merge_buckets(spark, base, rows.where("id = 'a'"), "id", None).count() == 2


def test_refresh_job_equals_flagging_everything(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert spark_rows(jobs.refresh_device_flags(spark, d)) == spark_rows(jobs._plan(spark, d).flagged())


def test_run_dates(spark, data_root):
    d = f"{data_root}/sf0.001"
    day = dt.date(2024, 3, 20)
    past = jobs.inflow_alert_backfill(spark, d).where(f"as_of = DATE'{day}'").drop("as_of")
    assert spark_rows(jobs.inflow_report(spark, d, day).drop("message")) == spark_rows(past)
    history = {(r.delivery_date, r.vendor_id): r.total_size for r in jobs.ledger_history_upsert(spark, d).collect()}
    ledger = jobs.inflow_ledger(spark, d, day).collect()
    assert ledger and all(history[r.delivery_date, r.vendor_id] == r.total_size for r in ledger if r.delivery_date < day)


def test_cleaning_some_devices(spark, data_root):
    d = f"{data_root}/sf0.001"
    every = jobs.clean_pings(spark, d)
    device = every.first().id
    assert spark_rows(jobs.clean_pings(spark, d, devices=[device.upper()])) == spark_rows(every.where(every.id == device))
    hashed = jobs.clean_pings(spark, d, devices=[device], hashed=True).select("id").distinct().collect()
    assert [len(row.id) for row in hashed] == [32]
