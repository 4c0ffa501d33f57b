"""Small hand-built report tables for rule-level tests."""

from __future__ import annotations

import datetime as dt

from geosieve import schemas

# A made-up device id for the tests (well-formed version-4 UUID).
DEVICE = "0f1e2d3c-4b5a-4978-8695-a4b3c2d1e0f9"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def ping(ping_id, t, lat, lon, created=None, supply=1, device=DEVICE, geohash="9q8yyk8ytpxr", accuracy=5.0,
         country="US"):
    t = ts(t) if isinstance(t, str) else t
    created = ts(created) if isinstance(created, str) else (created or (t + dt.timedelta(minutes=1) if t else ts("2024-03-04 00:00:00")))
    return (ping_id, supply, device, t, geohash, country, lat, lon, created, accuracy)


def pings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PINGS)


def cells_df(spark, cells):
    return spark.createDataFrame([(c,) for c in cells], schemas.CLUSTER_CELLS)
