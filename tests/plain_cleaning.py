"""The cleaning rules in plain Python, report by report, for comparison with the Spark plans."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import ROUND_DOWN, Decimal
from itertools import groupby

FLAGS = ("is_conflicted", "is_late", "is_stacked", "is_dupe", "is_replay", "is_infected", "is_teleporting")


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def decimals(x):
    digits = format(Decimal(repr(x)).normalize(), "f").partition(".")[2]
    return len(digits)


def passes(r):
    return (
        None not in (r["horizontal_accuracy"], r["latitude"], r["longitude"], r["idfa"])
        and r["horizontal_accuracy"] < 2000
        and r["latitude"] != r["longitude"]
        and r["idfa"] != "00000000-0000-0000-0000-000000000000"
        and min(decimals(r["latitude"]), decimals(r["longitude"])) > 2
    )


def order(r):
    keys = [r[k] for k in ("datetime", "created_at", "latitude", "longitude", "supply_id", "ping_id", "geo", "country")]
    return [(k is None, k if k is not None else 0) for k in keys]


def flagged(pings, cells):
    """All reports (dicts named like the ping table) that pass the gate, with flags, in device order."""
    rows = [
        r | {"id": r["idfa"].lower(), "geo": r["geohash"] and r["geohash"][:8], "country": r["derived_country"],
             "datetime": r["timestamp"] and r["timestamp"].replace(second=0, microsecond=0)}
        for r in pings if passes(r)
    ]
    rows.sort(key=lambda r: (r["id"], order(r)))
    for _, device in groupby(rows, key=lambda r: r["id"]):
        _flag_device(list(device), cells)
    return rows


def _rank(values, value):
    return 1 + values.index(value)


def _flag_device(rows, cells):
    """Set every rule's values on one device's reports, which come in device order."""
    for _, minute in groupby(rows, key=lambda r: r["datetime"]):
        minute = list(minute)
        lat, lon = [[r[k] for r in minute] for k in ("latitude", "longitude")]
        box = km((min(lat), min(lon)), (max(lat), max(lon)))
        ingested = [[r[k] for k in ("created_at", "latitude", "longitude")] for r in minute]
        for r, key in zip(minute, ingested):
            r["main_latitude"], r["main_longitude"] = r["main"] = tuple(ingested[0][1:])
            r["main_geo"] = minute[0]["geo"]
            r["box_km"], r["is_conflicted"] = box, int(box > 5)
            r["ingest_order"] = _rank(ingested, key)
            r["is_late"] = int(r["ingest_order"] > 1)
            r["is_stacked"] = int(r["geo"] in cells)

    cut = lambda x: int((Decimal(repr(x)) * 10000).to_integral_value(ROUND_DOWN))
    recurring, infected = {}, set()
    region = lambda r: (r["supply_id"], r["week_start"], r["region"])
    for r in rows:
        when = r["datetime"]
        r["weekday"], r["minute_mod15"] = (when.isoweekday(), when.minute % 15) if when else (None, None)
        r["lat4"], r["lon4"] = map(cut, r["main"])
        r["week_start"] = when and when.date() - timedelta(days=when.weekday())
        r["region"] = r["geo"] and r["geo"][:2]
        group = recurring.setdefault((r["weekday"], r["minute_mod15"], r["lat4"], r["lon4"]), [])
        last = r["source"] = group[-1] if group else None
        group.append(r)
        r["prev_replay_datetime"] = last and last["datetime"]
        r["day_diff"] = r["min_diff"] = None
        r["is_dupe"] = r["is_replay"] = 0
        if when and last:
            r["day_diff"] = days = (when.date() - last["datetime"].date()).days
            r["min_diff"] = minutes = (when.hour - last["datetime"].hour) * 60 + when.minute - last["datetime"].minute
            r["is_dupe"] = int(days == minutes == 0)
            r["is_replay"] = int(days != 0 and days % 7 == 0 and minutes % 45 == 0)
        if r["is_replay"]:
            infected.add(region(r))
    for group in recurring.values():
        times = [(r["datetime"], r["created_at"]) for r in group]
        for r, time in zip(group, times):
            r["replay_order"] = _rank(times, time)

    segments, last = [[]], None
    for r in rows:
        r["is_infected"] = int(region(r) in infected)
        r["dist_travelled"] = hop = km(last["main"], r["main"]) if last else None
        dated = last and r["datetime"] and last["datetime"]
        r["min_dif"] = gap = _minutes(last["datetime"], r["datetime"]) if dated else None
        r["km_per_min"] = hop / (gap or 1) if dated else None
        r["travel_flag"] = int(hop is not None and hop > 50)
        if r["travel_flag"]:
            segments.append([])
        r["travel_segment"] = len(segments) - 1
        segments[-1].append(r)
        last = r
    for segment in segments:
        speeds, hops, times = [[r[k] for r in segment if r[k] is not None] for k in ("km_per_min", "dist_travelled", "datetime")]
        whole = {"total_seg_locs": len(segment), "seg_min": min(times, default=None), "seg_max": max(times, default=None),
                 "max_speed": max(speeds, default=None), "max_dist": max(hops, default=None)}
        whole["min_range"] = _minutes(whole["seg_min"], whole["seg_max"]) if times else None
        plausible = (speeds and max(speeds) < 25) or (times and whole["min_range"] > 120)
        whole["is_teleporting"] = int(not (plausible and len(segment) > 10))
        for r in segment:
            r.update(whole)


def _minutes(start, end):
    return int((end - start).total_seconds() // 60)


def clean(pings, cells):
    """The flagged reports without any flag, each with the position of the device's previous one."""
    found = [r for r in flagged(pings, cells) if not any(r[flag] for flag in FLAGS)]
    for last, r in zip([None, *found], found):
        same = last is not None and last["id"] == r["id"]
        r["prev_latitude"], r["prev_longitude"] = last["main"] if same else (None, None)
    return found
