"""Approximate queries against exact brute-force counts and quantile ranks."""

import duckdb

from geosieve import jobs
from geosieve.plans.reports_sql import GATE_TESTS


def test_daily_devices_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r["day"], r["supply_id"]): r["devices"] for r in jobs.approx_daily_devices(spark, d).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"""SELECT CAST(date_trunc('minute', "timestamp") AS DATE) AS day, supply_id, count(DISTINCT lower(idfa))
            FROM read_parquet('{d}/pings.parquet') WHERE {GATE_TESTS} AND "timestamp" IS NOT NULL
            GROUP BY ALL"""
    ).fetchall()
    want = {(day, s): n for day, s, n in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_accuracy_quantiles_within_one_percent_of_rank(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = jobs.approx_accuracy_quantiles(spark, d).collect()
    con = duckdb.connect()
    values = {}
    for s, a in con.execute(
        f"SELECT supply_id, horizontal_accuracy FROM read_parquet('{d}/pings.parquet') WHERE horizontal_accuracy IS NOT NULL"
    ).fetchall():
        values.setdefault(s, []).append(a)
    for r in rows:
        vals = sorted(values[r["supply_id"]])
        n = len(vals)
        assert r["rows"] == n
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert q in vals
            lo = vals[max(0, int((p - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((p + 0.01) * n))]
            assert lo <= q <= hi
