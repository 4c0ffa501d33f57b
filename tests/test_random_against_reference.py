"""Flagging on generated reports dense in collisions, checked against plain Python.

The generator packs few devices into few minutes and places, with exact copies, undated
reports, null suppliers and odd coordinates, so every rule and tie path is exercised.
"""

import datetime as dt
import random

import pytest

from geosieve import schemas
from geosieve.plans.flagging import FlagPlan
from tests import plain_cleaning as plain
from tests.frames import diff, rows_of, spark_rows


def _reports(seed: int, n: int = 400):
    rnd = random.Random(seed)
    # Made-up device ids for the test.
    devices = ["aaaaaaaa-aaaa-4aaa-8aaa-aaaaaaaaaaaa", "BBBBBBBB-bbbb-4bbb-9bbb-bbbbbbbbbbbb", "cccc"]
    places = [(40.1234, -74.1234), (40.1235, -74.1239), (41.5551, -73.2221), (40.1234, 40.1234), (12.3, 45.678)]
    base = dt.datetime(2024, 3, 4, 10, 0)
    rows = []
    for i in range(n):
        lat, lon = rnd.choice(places)
        when = None if rnd.random() < 0.05 else base + dt.timedelta(days=rnd.choice([0, 1, 7, 14]), minutes=rnd.choice([0, 0, 1, 15, 45, 61, 90, 200]), seconds=rnd.randint(0, 59))
        created = (when or base) + dt.timedelta(minutes=rnd.choice([1, 1, 5, 300]))
        row = (
            rnd.choice([1, 2, 3]),
            rnd.choice([None, 10, 20]),
            rnd.choice(devices),
            when,
            rnd.choice(["dr5regw3", "dr5regw4", "9q8yyk8y", None, ""]),
            rnd.choice(["US", None]),
            lat,
            lon,
            created,
            rnd.choice([5.0, 100.0, 2500.0]),
        )
        rows.append(row)
        if rnd.random() < 0.15:
            rows.extend([row] * rnd.randint(1, 3))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_generated_reports(spark, seed):
    rows = _reports(seed)
    pings = spark.createDataFrame(rows, schemas.PINGS).repartition(3)
    cells = spark.createDataFrame([("dr5regw4",), ("dr5regw4",)], schemas.CLUSTER_CELLS)
    plan = FlagPlan(pings, cells)
    named = [dict(zip(schemas.PINGS.names, row)) for row in rows]
    for found, reference in ((plan.flagged(), plain.flagged), (plan.clean(), plain.clean)):
        got, want = spark_rows(found), rows_of(reference(named, {"dr5regw4"}), found.columns, 6)
        assert got == want, diff(got, want)


def test_laws(spark):
    rows = _reports(7)
    pings = spark.createDataFrame(rows, schemas.PINGS)
    cells = spark.createDataFrame([("dr5regw4",)], schemas.CLUSTER_CELLS)
    plan = FlagPlan(pings, cells)
    flagged = plan.flagged().collect()
    assert len(flagged) == plan.normalized.count()
    # Undated reports can be late but are never dupes, so the law holds for dated reports.
    assert all(r.is_dupe == 1 for r in flagged if r.is_late == 1 and r.datetime is not None)
    assert all(r.is_infected == 1 for r in flagged if r.is_replay == 1)
    shuffled = FlagPlan(spark.createDataFrame(list(reversed(rows)), schemas.PINGS).repartition(5), cells).flagged()
    assert spark_rows(shuffled) == spark_rows(plan.flagged())
    alone = FlagPlan(pings, cells, devices=["AAAAAAAA-aaaa-4aaa-8aaa-aaaaaaaaaaaa"]).flagged()
    from pyspark.sql import functions as F

    assert spark_rows(alone) == spark_rows(plan.flagged().where(F.col("id") == "aaaaaaaa-aaaa-4aaa-8aaa-aaaaaaaaaaaa"))
    clean = plan.clean().where("datetime is not null").groupBy("id", "datetime").count().where("count > 1")
    assert clean.count() == 0
