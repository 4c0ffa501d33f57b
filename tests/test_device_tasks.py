"""Device histories are sorted in many small tasks, and ranks need few shuffles."""

import re
import tempfile

import pytest

from geosieve import jobs
from geosieve.config import SCALE
from geosieve.plans import refresh
from geosieve.streaming import flags
from tests.builders import cells_df, ping, pings_df


class Planned(Exception):
    """Carries a table that a job was about to store."""


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_small_tasks(spark, frame):
    tasks = SCALE.device_tasks * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(rf"hashpartitioning\(id#\d+, {tasks}\), REPARTITION_BY_NUM", plan_of(frame))


@pytest.mark.parametrize("name", ["clean_pings", "country_daily_clean", "device_clean_track_summary", "drop_flagged", "flag_pings", "flag_pings_hashed", "previous_clean_position", "write_clean_pings", "daily_flag_counts", "device_flag_summary", "supplier_flag_scorecard"])
def test_histories_are_dealt_over_many_tasks(spark, data_root, monkeypatch, name):
    def stop(frame, *_):
        raise Planned(frame)

    monkeypatch.setattr(jobs, "write_parquet_version", stop)
    try:
        frame = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    except Planned as planned:
        frame = planned.args[0]
    assert_small_tasks(spark, frame)


def test_streamed_batches_are_dealt_over_many_tasks(spark, monkeypatch):
    merged = []
    monkeypatch.setattr(flags, "merge_buckets", lambda spark, base, updates, *_: merged.append(updates))
    batch = pings_df(spark, [ping(1, "2024-03-04 10:00:00", 40.1234, -74.1234)])
    flags.process_batch(spark, batch, 0, tempfile.mkdtemp(prefix="geosieve-test-"), cells_df(spark, []))
    assert_small_tasks(spark, merged[0])


def test_streamed_batches_find_their_devices_once(spark, monkeypatch):
    replaced = []
    monkeypatch.setattr(flags, "merge_buckets", lambda spark, base, updates, key, devices: replaced.append(devices))
    store, cells = tempfile.mkdtemp(prefix="geosieve-test-"), cells_df(spark, [])
    good, rejected = ping(1, "2024-03-04 10:00:00", 40.1234, -74.1234), ping(2, "2024-03-04 10:00:00", 1.5, 2.5, device=None)
    for number, rows in enumerate(([good, good, rejected], [rejected])):
        flags.process_batch(spark, pings_df(spark, rows), number, store, cells)
    assert [devices.count() for devices in replaced] == [1]  # a batch without a gated report changes nothing
    assert "Aggregate" not in plan_of(replaced[0])  # they are read, not derived from the reports again


def test_refresh_deals_flagged_reports_only_when_it_stores_them(spark, monkeypatch):
    merged = []
    monkeypatch.setattr(refresh, "merge_buckets", lambda spark, base, updates, *_: merged.append(updates) or updates)
    pings = pings_df(spark, [ping(1, "2024-03-04 10:00:00", 40.1234, -74.1234)] * 3)
    base = tempfile.mkdtemp(prefix="geosieve-test-")
    for new in (None, pings):
        refresh.refresh_device_flags(spark, base, pings, new, cells_df(spark, []))
        plan = plan_of(merged[-1])
        assert not re.search(r"hashpartitioning\([^)]*_piece", plan)  # copies are expanded where they are
        assert ("LeftSemi" in plan) == (new is not None)  # a first build selects no devices
        assert merged[-1].count() == 3


def test_replay_groups_shuffles_reports_few_times(spark, data_root):
    assert plan_of(jobs.replay_groups(spark, f"{data_root}/sf0.001")).count("Exchange hashpartitioning") <= 6


def test_flag_late_shuffles_reports_few_times(spark, data_root):
    assert plan_of(jobs.flag_late(spark, f"{data_root}/sf0.001")).count("Exchange hashpartitioning") <= 3
