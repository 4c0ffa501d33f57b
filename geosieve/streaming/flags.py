"""Flag reports continuously, revising a device's earlier flags when later reports change them.

Each micro-batch is first stored as received (raw reports, partitioned by a hash bucket of the
device id), then every device with a new gated report is recomputed from all of its stored
reports and merged into the flagged table by device. Both steps are idempotent per batch, so
replaying a batch after a failure neither loses nor duplicates rows, and the stream's
checkpoint records progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve import schemas
from geosieve.plans.refresh import flag_affected, store_affected
from geosieve.plans.flagging import FLAGGED_OUT
from geosieve.sources.bucketed import KEY_HASH, merge_buckets, read_buckets
from geosieve.sources.versioned import committed_versions, latest_version, write_parquet_version
from geosieve.streaming.sources import file_stream

DEVICE_BUCKETS = 64


def _bucket(id_hash) -> F.Column:
    return F.pmod(id_hash, F.lit(DEVICE_BUCKETS))


def _stored_reports(spark: SparkSession, raw_base: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(raw_base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    paths = []
    for status in fs.listStatus(p):
        latest = latest_version(spark, status.getPath().toString())
        if latest is not None:
            paths.append(latest)
    return sorted(paths)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, cells: DataFrame) -> None:
    """Store one micro-batch of reports and re-flag the devices it touches."""
    raw_batch = f"{store}/raw/batch={batch_id:012d}"
    if not committed_versions(spark, raw_batch):
        rows = schemas.conform(batch, schemas.PINGS, schemas.PINGS_OPTIONAL)
        write_parquet_version(rows.withColumn("_bucket", _bucket(F.xxhash64(F.lower("idfa")))), raw_batch, ["_bucket"])
    stored = _stored_reports(spark, f"{store}/raw")
    new = spark.read.parquet(latest_version(spark, raw_batch))
    touched = store_affected(spark, f"{store}/flagged", new)
    # The touched buckets are at most DEVICE_BUCKETS numbers; filtering on them prunes the
    # stored reports to the partitions that can hold a touched device.
    buckets = [r["_bucket"] for r in touched.select(_bucket(F.col(KEY_HASH)).alias("_bucket")).distinct().collect()]
    if not buckets:
        return
    history = None
    for path in stored:
        part = spark.read.option("basePath", path).parquet(path).where(F.col("_bucket").isin(buckets)).drop("_bucket")
        history = part if history is None else history.unionByName(part)
    merge_buckets(spark, f"{store}/flagged", flag_affected(history, cells, touched), "id", touched)


def start(spark: SparkSession, pings_path: str, cells: DataFrame, store: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    """Start the stream over the report files under ``pings_path``; runs until stopped."""
    stream = file_stream(spark, pings_path, spark.read.parquet(pings_path).schema, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, i: process_batch(spark, df, i, store, cells))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def flagged_table(spark: SparkSession, store: str) -> DataFrame:
    """The current flagged table of a stream."""
    return read_buckets(spark, f"{store}/flagged", schemas.FLAGGED).select(*FLAGGED_OUT)
