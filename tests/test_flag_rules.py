"""Rule-level cases on hand-built reports, one rule per test."""

from pyspark.sql import functions as F

from geosieve.plans.flagging import FlagPlan
from tests.builders import cells_df, ping, pings_df


def _flags(spark, rows, cells=()):
    plan = FlagPlan(pings_df(spark, rows), cells_df(spark, cells))
    return plan


def _sorted(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).select(*cols).collect()]


def test_exact_copy_is_dupe_not_late(spark):
    rows = [ping(1, "2024-03-04 10:00:10", 40.1234, -74.1234)] * 2
    out = _flags(spark, rows).flagged()
    assert sorted(_sorted(out, "is_late", "is_dupe")) == [(0, 0), (0, 1)]


def test_late_report_takes_first_position(spark):
    rows = [
        ping(1, "2024-03-04 10:00:10", 40.1234, -74.1234, created="2024-03-04 10:01:00"),
        ping(2, "2024-03-04 10:00:40", 40.1334, -74.1234, created="2024-03-04 10:05:00"),
    ]
    out = _flags(spark, rows).flagged()
    got = _sorted(out, "created_at", "is_late", "is_dupe", "main_latitude")
    assert [g[1:] for g in got] == [(0, 0, 40.1234), (1, 1, 40.1234)]


def test_conflict_threshold(spark):
    near = [ping(1, "2024-03-04 10:00:10", 40.1001, -74.1234), ping(2, "2024-03-04 10:00:20", 40.1401, -74.1234)]
    far = [ping(1, "2024-03-04 10:00:10", 40.1001, -74.1234), ping(2, "2024-03-04 10:00:20", 40.1501, -74.1234)]
    assert {r[0] for r in _flags(spark, near).flagged().select("is_conflicted").collect()} == {0}
    assert {r[0] for r in _flags(spark, far).flagged().select("is_conflicted").collect()} == {1}


def test_stacked_uses_own_cell(spark):
    rows = [
        ping(1, "2024-03-04 10:00:10", 40.1234, -74.1234, created="2024-03-04 10:01:00", geohash="aaaaaaaa1"),
        ping(2, "2024-03-04 10:00:40", 40.1235, -74.1234, created="2024-03-04 10:05:00", geohash="bbbbbbbb2"),
    ]
    out = _flags(spark, rows, cells=["bbbbbbbb", "bbbbbbbb", "AAAAAAAA", "aaaaaaa"]).flagged()
    assert _sorted(out, "created_at", "is_stacked") == [(r[0], r[1]) for r in _sorted(out, "created_at", "is_stacked")]
    assert [r[1] for r in _sorted(out, "created_at", "is_stacked")] == [0, 1]
    assert out.count() == 2


def _replay_second(spark, second):
    rows = [ping(1, "2024-03-01 10:00:00", 40.1234, -74.1234), ping(2, second, 40.1234, -74.1234)]
    out = _flags(spark, rows).flagged()
    return [r[1] for r in _sorted(out, "datetime", "is_replay")]


def test_replay_rules(spark):
    assert _replay_second(spark, "2024-03-08 10:00:00") == [0, 1]
    assert _replay_second(spark, "2024-03-08 10:45:00") == [0, 1]
    assert _replay_second(spark, "2024-03-08 09:15:00") == [0, 1]
    assert _replay_second(spark, "2024-03-08 10:15:00") == [0, 0]
    assert _replay_second(spark, "2024-03-08 10:01:00") == [0, 0]
    assert _replay_second(spark, "2024-03-02 11:01:00") == [0, 0]


def test_hidden_replay(spark):
    rows = [
        ping(1, "2024-03-01 10:00:00", 40.1234, -74.1234),
        ping(2, "2024-03-08 10:15:00", 40.1234, -74.1234),
        ping(3, "2024-03-15 10:45:00", 40.1234, -74.1234),
    ]
    assert {r[0] for r in _flags(spark, rows).flagged().select("is_replay").collect()} == {0}


def test_infection_spreads_within_week_supplier_region(spark):
    rows = [
        ping(1, "2024-03-03 10:00:00", 40.1234, -74.1234, geohash="dr5reg00"),
        ping(2, "2024-03-04 09:00:00", 40.5123, -74.5123, geohash="dr999999"),
        ping(3, "2024-03-10 10:00:00", 40.1234, -74.1234, geohash="dr5reg00"),
        ping(4, "2024-03-10 12:00:00", 40.6123, -74.6123, geohash="dr111111"),
        ping(5, "2024-03-11 10:00:00", 40.7123, -74.7123, geohash="dr222222"),
        ping(6, "2024-03-06 10:00:00", 40.8123, -74.8123, geohash="dr333333", supply=2),
    ]
    out = _flags(spark, rows).flagged()
    got = {r["datetime"].day: (r["is_replay"], r["is_infected"]) for r in out.collect()}
    assert got[10] in {(1, 1), (0, 1)}
    assert got[4] == (0, 1) and got[3] == (0, 0) and got[11] == (0, 0) and got[6] == (0, 0)


def _segments(spark, hop_deg):
    rows = [ping(i, f"2024-03-04 10:{i:02d}:00", 40.1234, -74.1234) for i in range(12)]
    rows.append(ping(99, "2024-03-04 11:00:00", 40.1234 + hop_deg, -74.1234))
    out = _flags(spark, rows).detail
    return {r[0] for r in out.select("travel_segment").collect()}


def test_segment_break(spark):
    assert _segments(spark, 0.44) == {0}
    assert _segments(spark, 0.46) == {0, 1}


def test_segment_size(spark):
    ten = [ping(i, f"2024-03-04 10:{i:02d}:00", 40.1234, -74.1234) for i in range(10)]
    eleven = [ping(i, f"2024-03-04 10:{i:02d}:00", 40.1234, -74.1234) for i in range(11)]
    assert {r[0] for r in _flags(spark, ten).flagged().select("is_teleporting").collect()} == {1}
    assert {r[0] for r in _flags(spark, eleven).flagged().select("is_teleporting").collect()} == {0}


def test_previous_clean_position_skips_flagged(spark):
    rows = [
        ping(1, "2024-03-04 10:00:00", 40.1234, -74.1234),
        ping(2, "2024-03-04 10:01:00", 40.1240, -74.1234, geohash="stacked00"),
        ping(3, "2024-03-04 10:02:00", 40.1250, -74.1234),
    ] + [ping(10 + i, f"2024-03-04 11:{i:02d}:00", 40.1250, -74.1234) for i in range(10)]
    plan = _flags(spark, rows, cells=["stacked0"])
    clean = plan.clean().where(F.col("datetime") <= "2024-03-04 10:02:00")
    got = _sorted(clean, "datetime", "prev_latitude")
    assert got[0][1] is None and got[1][1] == 40.1234 and len(got) == 2


def test_undated_reports_pass_through(spark):
    rows = [ping(1, None, 40.1234, -74.1234), ping(2, None, 40.1234, -74.1234), ping(3, "2024-03-04 10:00:00", 40.1234, -74.1234)]
    out = _flags(spark, rows).flagged()
    assert out.count() == 3
    assert {(r["datetime"], r["is_dupe"]) for r in out.collect() if r["datetime"] is None} == {(None, 0)}


def test_empty_input_keeps_schema(spark):
    plan = _flags(spark, [])
    assert plan.clean().count() == 0
    assert [f.name for f in plan.clean().schema.fields][-2:] == ["prev_latitude", "prev_longitude"]
