"""Answering cleaning requests typed into a form: validate the id, return the device's track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosieve.functions import device_digest, is_well_formed_device_id
from geosieve.operators.broadcast import broadcast_if_small
from geosieve.operators.gate import passes_gate, select_devices
from geosieve.plans.flagging import CLEAN_OUT, FLAGS_OUT, FlagPlan, _all_zero


def validate_requested_ids(requests: DataFrame, pings: DataFrame) -> DataFrame:
    """Per request: the typed id, whether it is well formed, and how many reports it matches.

    Validation reports and never blocks: an invalid id still gets its match count.
    """
    req = requests.select("request_id", "id_input", F.lower("id_input").alias("_wanted"))
    wanted = broadcast_if_small(req.select("_wanted").where("_wanted is not null").distinct())
    matched = (
        pings.select(F.lower("idfa").alias("_wanted"))
        .join(wanted, "_wanted", "left_semi")
        .groupBy("_wanted")
        .agg(F.count(F.lit(1)).alias("matched_rows"))
    )
    out = req.join(matched, "_wanted", "left")
    return out.select(
        "request_id",
        "id_input",
        F.coalesce(is_well_formed_device_id(F.col("_wanted")), F.lit(False)).alias("is_valid"),
        F.coalesce("matched_rows", F.lit(0).cast("long")).alias("matched_rows"),
    )


def clean_requested_devices(requests: DataFrame, pings: DataFrame, cells: DataFrame) -> DataFrame:
    """Every request's clean track: one row per (request, clean report), hashed when asked.

    The cleaning runs once, restricted to the requested devices; since every rule is keyed by
    device, a device's rows equal its rows in the all-device run.
    """
    req = requests.select(
        "request_id",
        "is_hashed",
        F.lower("id_input").alias("id"),
        F.coalesce(is_well_formed_device_id(F.col("id_input")), F.lit(False)).alias("id_valid"),
    )
    plan = FlagPlan(pings, cells, devices=requests)
    clean = plan.clean()
    out = req.join(clean, "id", "inner")
    shown = F.when(F.col("is_hashed"), device_digest(F.col("id"))).otherwise(F.col("id"))
    cols = [shown.alias("id") if c == "id" else F.col(c) for c in CLEAN_OUT]
    return out.select("request_id", "id_valid", *cols)


def cleaning_request_outcomes(requests: DataFrame, pings: DataFrame, cells: DataFrame) -> DataFrame:
    """What became of every request: reports matched, past the gate and clean, and the outcome.

    A malformed id is marked and counted like any other. Requests whose id matches nothing stay,
    so the requester learns why nothing came back.
    """
    asked = requests.groupBy("request_id").agg(F.first("id_input").alias("id_input")).withColumn("id", F.lower("id_input"))
    matched = select_devices(pings, asked).groupBy(F.lower("idfa").alias("id")).agg(
        F.count("*").alias("matched_rows"), F.count_if(passes_gate()).alias("gated_rows")
    )
    unflagged = FlagPlan(pings, cells, devices=asked).flagged_weighted.where(_all_zero(FLAGS_OUT))
    clean = unflagged.groupBy("id").agg(F.sum("copies").alias("clean_rows"))
    counted = asked.join(matched, "id", "left").join(clean, "id", "left").fillna(0, ["matched_rows", "gated_rows", "clean_rows"])
    return counted.select(
        "request_id",
        "id_input",
        F.coalesce(is_well_formed_device_id(F.col("id_input")), F.lit(False)).alias("is_valid"),
        "matched_rows",
        "gated_rows",
        "clean_rows",
        F.when(F.col("matched_rows") == 0, "no_match")
        .when(F.col("gated_rows") == 0, "all_rejected")
        .when(F.col("clean_rows") == 0, "all_flagged")
        .otherwise("cleaned")
        .alias("outcome"),
    )
