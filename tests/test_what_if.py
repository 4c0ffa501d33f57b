"""What-if cleaning, origins of replays, crowded cells and request outcomes, against plain Python."""

import datetime as dt
import pathlib
import random
import re
from collections import Counter
from urllib.parse import urlparse

import pytest

from geosieve import schemas
from geosieve.operators.gate import normalize_pings
from geosieve.plans import origins, requests, scenarios
from geosieve.plans.flagging import FLAGGED_OUT, FlagPlan
from geosieve.session import checkpoint_root
from tests import plain_cleaning as plain

CELLS = ["dr5regw4", "dr5regw4", "DR5REGW3"]
NAMES = [field.name for field in schemas.PINGS.fields]


def reports(seed, n=700):
    """Made-up reports of few devices at few places, many of them clean and some spoilt by others."""
    rnd = random.Random(seed)
    devices = ["aaaaaaaa-aaaa-4aaa-8aaa-aaaaaaaaaaaa", "BBBBBBBB-bbbb-4bbb-9bbb-bbbbbbbbbbbb", "cccc", None, "00000000-0000-0000-0000-000000000000"]
    places = [(40.1234, -74.1234), (40.1235, -74.1239), (40.1301, -74.1301), (40.1234, -74.12), (41.5551, -73.2221)]
    rows = []
    for _ in range(n):
        lat, lon = rnd.choices(places, [9, 9, 9, 1, 0.3])[0]
        when = None if rnd.random() < 0.03 else dt.datetime(2024, 3, 4) + dt.timedelta(days=rnd.choice([0, 1, 2, 7, 21]), minutes=rnd.randrange(0, 1440, 5), seconds=rnd.randint(0, 59))
        created = (when or dt.datetime(2024, 3, 4)) + dt.timedelta(minutes=rnd.choice([1, 1, 5, 30000]))
        row = (rnd.randint(1, 99), rnd.choices([None, 10, 20, 30], [1, 9, 6, 2])[0], rnd.choices(devices, [6, 6, 2, 1, 1])[0], when,
               rnd.choice(["dr5regw31", "dr5regw5", "dr5regw4x", "dr5re", None]) if rnd.random() < 0.3 else "dr5regw5", "US", lat, lon, created, rnd.choices([5.0, 2500.0], [9, 1])[0])
        rows += [row] * rnd.choices([1, 3], [15, 1])[0]
    return rows + [(1, 40, "dddd", None, None, None, 1.5, 2.5, created, None)]


def tables(spark, rows):
    return spark.createDataFrame(rows, schemas.PINGS), spark.createDataFrame([(cell,) for cell in CELLS], schemas.CLUSTER_CELLS)


def minutes(rows):
    return {(r["id"], r["datetime"]): r for r in plain.clean(rows, CELLS) if r["datetime"]}


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark):
    rows = reports(request.param)
    return [dict(zip(NAMES, row)) for row in rows], *tables(spark, rows)


def test_flags_equal_plain_python(case):
    rows, pings, cells = case
    want = Counter(tuple(r[k] for k in ("supply_id", "id", "datetime", "created_at", *plain.FLAGS)) for r in plain.flagged(rows, CELLS))
    found = FlagPlan(pings, cells).flagged().select("supply_id", "id", "datetime", "created_at", *plain.FLAGS)
    assert Counter(map(tuple, found.collect())) == want
    assert set(plain.FLAGS) < set(FLAGGED_OUT) and len(minutes(rows)) > 20


def test_supplier_removal(case):
    rows, pings, cells = case
    now, want = minutes(rows), set()
    for supplier in {r["supply_id"] for r in rows} - {None}:
        after = minutes([r for r in rows if r["supply_id"] != supplier])
        want.add((supplier, sum(r["supply_id"] == supplier for r in now.values()), len(now.keys() - after.keys()), len(after.keys() - now.keys())))
    assert set(map(tuple, scenarios.supplier_removal_effect(pings, cells).collect())) == want
    assert any(gained for *_, gained in want) and (40, 0, 0, 0) in want


def test_only_full_tracks_carry_the_list_of_suppliers(case, monkeypatch):
    sorted_rows, clean_minutes = [], scenarios.clean_minutes
    monkeypatch.setattr(scenarios, "clean_minutes", lambda minutes, *rest: sorted_rows.append(minutes) or clean_minutes(minutes, *rest))
    scenarios.supplier_removal_effect(*case[1:])
    listed = {(row.full, row.listed) for row in sorted_rows[0].selectExpr("version is null as full", "suppliers is not null as listed").distinct().collect()}
    assert listed == {(True, True), (False, False)}


def test_changes_since_a_release(case):
    rows, pings, cells = case
    since = dt.datetime(2024, 3, 12)
    new, old = minutes(rows), minutes([r for r in rows if r["created_at"] < since])
    point = lambda key, change, r: (*key, change, r["supply_id"], r["created_at"], *r["main"])
    want = {point(key, "added", new[key]) for key in new.keys() - old.keys()} | {point(key, "withdrawn", old[key]) for key in old.keys() - new.keys()}
    found = scenarios.clean_track_changes(pings, cells, since).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)
    assert "added" in {row.change for row in found}


def test_sources_of_replays(case):
    rows, pings, _ = case
    replays = [r for r in plain.flagged(rows, CELLS) if r["is_replay"]]
    pair = lambda r: (r["supply_id"], r["source"]["supply_id"])
    want = {(*p, n, len({r["id"] for r in replays if pair(r) == p})) for p, n in Counter(map(pair, replays)).items()}
    assert want and set(map(tuple, origins.replay_sources(pings).collect())) == want


def test_crowded_cells(case):
    rows, pings, cells = case
    gated = [r for r in plain.flagged(rows, CELLS) if r["geo"] and len(r["geo"]) == 8]
    point = lambda r: (r["geo"], r["latitude"], r["longitude"])
    crowded = {p for p in map(point, gated) if len({r["id"] for r in gated if point(r) == p}) >= 3}
    want = set()
    for geo in {p[0] for p in crowded}:
        there = [r for r in gated if r["geo"] == geo and point(r) in crowded]
        want.add((geo, len(set(map(point, there))), len({r["id"] for r in there}), len(there), geo in CELLS))
    assert want and set(map(tuple, origins.cluster_cell_candidates(pings, cells, 3).collect())) == want


def test_outcomes_of_requests(spark, case):
    rows, pings, cells = case
    ids = ["AAAAAAAA-aaaa-4aaa-8aaa-aaaaaaaaaaaa", "cccc", "DDDD", "00000000-0000-0000-0000-000000000000", "cccc ", ""]
    asked = spark.createDataFrame([(k, dt.datetime(2024, 3, 4), text, False) for k, text in enumerate(ids)] * 2, schemas.DEVICE_REQUESTS)
    want = set()
    for k, text in enumerate(ids):
        matched = sum((r["idfa"] or "-").lower() == text.lower() for r in rows)
        gated, clean = [sum(r["id"] == text.lower() for r in part(rows, CELLS)) for part in (plain.flagged, plain.clean)]
        outcome = "no_match" if not matched else "all_rejected" if not gated else "all_flagged" if not clean else "cleaned"
        want.add((k, text, k == 0, matched, gated, clean, outcome))
    found = requests.cleaning_request_outcomes(asked, pings, cells).collect()
    assert set(map(tuple, found)) == want and len(found) == len(ids)


def test_empty_tables_give_empty_results(spark):
    pings, cells = (table.where("false") for table in tables(spark, reports(3, 5)))
    for found in (scenarios.supplier_removal_effect(pings, cells), scenarios.clean_track_changes(pings, cells, dt.datetime(2024, 3, 12)),
                  origins.replay_sources(pings), origins.cluster_cell_candidates(pings, cells)):
        assert found.count() == 0 == normalize_pings(pings).count()


def test_versions_are_cleaned_without_storing_them(case, spark):
    _, pings, cells = case
    root = pathlib.Path(urlparse(checkpoint_root(spark)).path)
    files = lambda: {p for p in root.rglob("*") if p.is_file()}
    before = files()
    assert scenarios.supplier_removal_effect(pings, cells).count() == 4
    assert files() == before


def test_minutes_without_effect_are_not_sorted_for_infection(case):
    plan = scenarios.supplier_removal_effect(*case[1:])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Window \[max\(minute_replay.*\n.*Sort .*\n(.*Project .*\n)*.*Filter .*is_teleporting", plan)
