"""Results don't depend on the session's time zone, also when its clocks change."""

import pytest

from geosieve.functions.times import floor_to_minute, whole_minutes, whole_seconds
from geosieve.operators.gate import normalize_pings, select_devices
from geosieve.plans.reports import approx_daily_devices
from tests.builders import ping, pings_df


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_minutes_in_the_hour_that_clocks_skip(spark, zone):
    row = spark.sql("SELECT timestamp_ntz'2024-03-10 01:30:59.5' a, timestamp_ntz'2024-03-10 02:31:00.25' b")
    found = row.select(floor_to_minute(row.b).cast("string"), whole_minutes(row.a, row.b), whole_seconds(row.b, row.a)).first()
    assert tuple(found) == ("2024-03-10 02:31:00", 60, -3600)


def test_reports_in_the_hour_that_clocks_skip(spark, zone):
    times = ["2024-03-10 01:30:10", "2024-03-10 02:30:20", "2024-03-10 03:30:30"]
    pings = pings_df(spark, [ping(k, t, 40.12345, -75.12345) for k, t in enumerate(times)])
    assert [str(row.datetime) for row in normalize_pings(pings).orderBy("ping_id").collect()] == [t[:-2] + "00" for t in times]


def test_ids_are_selected_in_every_spelling(spark):
    kelvin = "\u212aabc"  # the Kelvin sign, whose lower case is a plain k
    pings = pings_df(spark, [ping(1, "2024-03-04 10:00:00", 40.12345, -75.12345, device=kelvin)])
    assert select_devices(pings, ["kabc"]).count() == 1


def test_daily_devices_of_a_small_and_a_large_group(spark):
    rows = [ping(k, "2024-03-04 10:00:00", 40.12345, -75.12345, device=f"made-up-{k % 5000}", supply=1) for k in range(6000)]
    rows += [ping(k, "2024-03-04 10:00:00", 40.12345, -75.12345, device=f"made-up-{k}", supply=2) for k in range(70)]
    found = {row.supply_id: row.devices for row in approx_daily_devices(pings_df(spark, rows)).collect()}
    assert found[2] == 70
    assert abs(found[1] - 5000) <= 250
