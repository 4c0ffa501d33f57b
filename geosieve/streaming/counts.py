"""Streaming aggregates kept current as data arrives: gate failures and the inflow ledger.

Both are stateful streaming aggregations (state lives in the checkpointed state store, keyed
and partitioned like a batch aggregation). Each trigger writes the complete current result
as a new committed version; the newest version is the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve import schemas
from geosieve.config import INFLOW, InflowConfig
from geosieve.operators import inflow as ops
from geosieve.operators.gate import gate_rejections
from geosieve.sources.versioned import read_latest_parquet, write_parquet_version
from geosieve.streaming.sources import file_stream

GATE_COLUMNS = ["supply_id", "rows", "passed", "accuracy_fail", "equal_coords_fail", "zero_id_fail", "precision_fail"]


def start_gate_rejections(spark: SparkSession, pings_path: str, store: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    stream = file_stream(spark, pings_path, spark.read.parquet(pings_path).schema, max_files_per_trigger)
    counts = gate_rejections(schemas.conform(stream, schemas.PINGS, schemas.PINGS_OPTIONAL))
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, i: write_parquet_version(df, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def gate_rejections_table(spark: SparkSession, store: str) -> DataFrame:
    return read_latest_parquet(spark, store).select(*GATE_COLUMNS)


def start_inflow_ledger(spark: SparkSession, listing_path: str, registry: DataFrame, store: str, checkpoint: str,
                        cfg: InflowConfig = INFLOW, max_files_per_trigger: int | None = None):
    """Daily files and bytes per vendor, each object counted once however often it is listed."""
    stream = file_stream(spark, listing_path, spark.read.parquet(listing_path).schema, max_files_per_trigger)
    attributed = ops.attribute_objects(schemas.conform(stream, schemas.LISTING), registry, cfg)
    # Only objects of the window are remembered between batches.
    totals = ops.daily_totals(attributed.dropDuplicates(["bucket", "key", "vendor_id", "delivery_date"]))
    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda df, i: write_parquet_version(df, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def inflow_ledger_table(spark: SparkSession, store: str, registry: DataFrame, cfg: InflowConfig = INFLOW) -> DataFrame:
    """The current streamed totals on the calendar, with explicit zero days."""
    from geosieve.sources.versioned import latest_version

    calendar = ops.delivery_calendar(registry, cfg)
    zero = F.lit(0).cast("long")
    if latest_version(spark, store) is None:
        return calendar.select("delivery_date", "vendor_id", zero.alias("total_files"), zero.alias("total_size"))
    totals = read_latest_parquet(spark, store)
    return calendar.join(totals, ["vendor_id", "delivery_date"], "left").select(
        "delivery_date",
        "vendor_id",
        F.coalesce("total_files", zero).alias("total_files"),
        F.coalesce("total_size", zero).alias("total_size"),
    )
