"""Quality gate, normalisation and device-id operators on raw location reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosieve.functions.times import floor_to_minute
from geosieve.config import FLAGS, GATE, GateConfig
from geosieve.functions import decimal_places, device_digest, is_well_formed_device_id


def coordinate_precision(pings: DataFrame) -> DataFrame:
    """Decimals carried by each report's latitude and longitude."""
    return pings.select(
        "ping_id",
        "latitude",
        "longitude",
        decimal_places(F.col("latitude")).alias("latitude_truncation"),
        decimal_places(F.col("longitude")).alias("longitude_truncation"),
    )


def gate_tests(cfg: GateConfig = GATE) -> dict[str, Column]:
    """Each quality test as a boolean column that is true when the report passes.

    A null tested value makes the test null, which the gate treats as a failure.
    """
    return {
        "accuracy": F.col("horizontal_accuracy") < F.lit(cfg.max_accuracy_m),
        "equal_coords": F.col("latitude") != F.col("longitude"),
        "zero_id": F.col("idfa") != F.lit(cfg.zero_device_id),
        "precision": (decimal_places(F.col("latitude")) > cfg.min_decimals_exclusive)
        & (decimal_places(F.col("longitude")) > cfg.min_decimals_exclusive),
    }


def passes_gate(cfg: GateConfig = GATE) -> Column:
    """True only when every quality test is true (null counts as a failure)."""
    passed = None
    for test in gate_tests(cfg).values():
        passed = test if passed is None else passed & test
    return F.coalesce(passed, F.lit(False))


def quality_gate(pings: DataFrame, cfg: GateConfig = GATE) -> DataFrame:
    """Reports that pass all quality tests; repeats kept, columns unchanged.

    The tests are applied as separate conjuncts (a null test drops the row, as in SQL), so
    the accuracy and device-id tests are pushed into the Parquet scan.
    """
    for test in gate_tests(cfg).values():
        pings = pings.where(test)
    return pings


def gate_rejections(pings: DataFrame, cfg: GateConfig = GATE) -> DataFrame:
    """Per supplier: rows, rows passing, and rows failing each test (a row may fail several)."""
    tests = gate_tests(cfg)

    def fails(name: str) -> Column:
        return F.count_if(~F.coalesce(tests[name], F.lit(False)))

    return pings.groupBy("supply_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(passes_gate(cfg)).alias("passed"),
        fails("accuracy").alias("accuracy_fail"),
        fails("equal_coords").alias("equal_coords_fail"),
        fails("zero_id").alias("zero_id_fail"),
        fails("precision").alias("precision_fail"),
    )


def normalize_pings(pings: DataFrame, cfg: GateConfig = GATE, hashed: bool = False) -> DataFrame:
    """Gated reports in the shape every flag works on.

    ``id`` is the lower-cased idfa (untrimmed), ``datetime`` the event time floored to the
    minute, ``geo`` the first 8 characters of the geohash. With ``hashed`` the id is replaced
    by the MD5 digest of the lower-cased idfa; grouping is unchanged since the digest is a
    function of the lower-cased id.
    """
    ident = device_digest(F.col("idfa")) if hashed else F.lower(F.col("idfa"))
    return quality_gate(pings, cfg).select(
        "ping_id",
        "supply_id",
        ident.alias("id"),
        floor_to_minute(F.col("timestamp")).alias("datetime"),
        F.substring(F.col("geohash"), 1, FLAGS.stacked_cell_chars).alias("geo"),
        F.col("derived_country").alias("country"),
        "latitude",
        "longitude",
        "created_at",
    )


def hash_device_ids(pings: DataFrame) -> DataFrame:
    """Each report's idfa with its MD5 pseudonym."""
    return pings.select("ping_id", "idfa", device_digest(F.col("idfa")).alias("id"))


def audit_device_ids(pings: DataFrame) -> DataFrame:
    """Per supplier: how many reports carry a well-formed version-4 device id."""
    valid = is_well_formed_device_id(F.col("idfa"))
    return pings.groupBy("supply_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("valid_rows"),
        F.count_if(F.col("idfa").isNotNull() & ~F.coalesce(valid, F.lit(False))).alias("invalid_rows"),
        F.count_if(F.col("idfa").isNull()).alias("null_ids"),
    )


def id_case_variants(pings: DataFrame) -> DataFrame:
    """Devices whose id is stored in more than one spelling (case alone makes them differ)."""
    return (
        pings.where(F.col("idfa").isNotNull())
        .groupBy(F.lower("idfa").alias("id"))
        .agg(F.count_distinct("idfa").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") > 1)
    )


def _prefix_variants(device_id: str, length: int = 3) -> set[str]:
    """Every upper/lower-case spelling of the id's first characters (for Parquet pushdown).

    Some letters have more spellings than two (the Kelvin sign is a k, too), so only hexadecimal
    digits and hyphens are spelt out; ids that start otherwise give the empty prefix, which fits all.
    """
    variants = {""}
    if not set(device_id[:length]) <= set("0123456789abcdef-"):
        return variants
    for ch in device_id[:length]:
        variants = {v + c for v in variants for c in {ch.lower(), ch.upper()}}
    return variants


def select_devices(pings: DataFrame, device_ids: Iterable[str] | DataFrame) -> DataFrame:
    """Reports whose lower-cased idfa equals a requested id lower-cased (no trimming).

    ``device_ids`` is either a short list of ids or a DataFrame with an ``id_input``
    column. For a list, every case spelling of each id's first three characters is added as a
    ``startswith`` filter, which Parquet can push down, next to the exact case-insensitive
    test. For a table the selection is a left semi join, so a report is never multiplied by
    repeated requests.
    """
    if isinstance(device_ids, DataFrame):
        from geosieve.operators.broadcast import broadcast_if_small

        wanted = device_ids.select(F.lower("id_input").alias("_wanted")).where("_wanted is not null").distinct()
        wanted = broadcast_if_small(wanted)
        return pings.join(wanted, F.lower(pings["idfa"]) == wanted["_wanted"], "left_semi")
    ids = sorted({i.lower() for i in device_ids if i is not None})
    if not ids:
        return pings.limit(0)
    prefixes = sorted({p for i in ids for p in _prefix_variants(i)})
    prefix_test = None
    for p in prefixes:
        t = F.col("idfa").startswith(p)
        prefix_test = t if prefix_test is None else prefix_test | t
    return pings.where(prefix_test & F.lower("idfa").isin(ids))
