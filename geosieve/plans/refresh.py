"""Keep a stored flagged table current as new reports arrive.

Replays, infection and travel segments reach back in time, so a device's flags can change
whenever it receives a report; they never change for devices without new reports. A refresh
therefore recomputes exactly the devices with a new gated report, from all of their reports,
and replaces their rows in the stored table, which is kept by device bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve.operators.gate import normalize_pings
from geosieve.plans.flagging import FLAGGED_OUT, FlagPlan
from geosieve.sources.bucketed import KEY_HASH, broadcast_hashes, merge_buckets
from geosieve.sources.versioned import write_parquet_version


def affected_devices(new_pings: DataFrame) -> DataFrame:
    """Hashes of the lower-cased ids of devices with at least one new report that passes the gate.

    A device that merely shares such a hash is recomputed and replaced too, which changes nothing.
    """
    return normalize_pings(new_pings).select(F.xxhash64("id").alias(KEY_HASH)).distinct()


def store_affected(spark: SparkSession, stored_base: str, new_pings: DataFrame) -> DataFrame:
    """The :func:`affected_devices`, stored beside the flagged table: a refresh asks for them several times."""
    affected = affected_devices(new_pings)
    return spark.read.schema(affected.schema).parquet(write_parquet_version(affected, f"{stored_base}/affected"))


def flag_affected(pings: DataFrame, cells: DataFrame, affected: DataFrame) -> DataFrame:
    """The flagged reports of the ``affected`` devices, from all of their reports in ``pings``."""
    affected = broadcast_hashes(affected)
    chosen = pings.join(affected, F.xxhash64(F.lower(pings["idfa"])) == affected[KEY_HASH], "left_semi")
    return FlagPlan(chosen, cells).flagged(in_place=True)


def refresh_device_flags(spark: SparkSession, stored_base: str, all_pings: DataFrame, new_pings: DataFrame | None,
                         cells: DataFrame) -> DataFrame:
    """Recompute the devices touched by ``new_pings`` and merge them into the stored table.

    ``all_pings`` holds every report, old and new. Buckets without a touched device keep their
    files; all changes become visible at once. Rerunning with the same inputs gives the same
    table. Without ``new_pings`` the table is built from all reports. Returns the stored table.
    """
    affected = None if new_pings is None else store_affected(spark, stored_base, new_pings)
    flagged = FlagPlan(all_pings, cells).flagged(in_place=True) if affected is None else flag_affected(all_pings, cells, affected)
    return merge_buckets(spark, stored_base, flagged, "id", affected).select(*FLAGGED_OUT)
