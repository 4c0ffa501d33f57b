"""Tables stored by hash bucket of a key, so that a merge rewrites only the buckets it touches.

``data`` under a table's folder holds one folder per write, with one sub-folder per bucket, and
``manifest`` names the folder that holds each bucket's current rows. The manifest is a committed
version of its own: a merge becomes visible as a whole when its manifest does, and a merge that
stops before leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve.config import SCALE
from geosieve.operators.broadcast import broadcast_if_small
from geosieve.sources.versioned import latest_version, subfolders, write_parquet_version

BUCKET = "_bucket"
#: Column of key hashes, by which many keys can be named in little memory.
KEY_HASH = "_key_hash"


def bucket_of(key: str, buckets: int) -> F.Column:
    return _bucket_of_hash(F.xxhash64(key), buckets)


def _bucket_of_hash(key_hash: F.Column, buckets: int) -> F.Column:
    return F.pmod(key_hash, F.lit(buckets)).cast("int")


def broadcast_hashes(hashes: DataFrame) -> DataFrame:
    """``hashes`` marked for broadcast when few; being shorter than text keys, more of them may be sent."""
    return broadcast_if_small(hashes, 2 * SCALE.broadcast_max_rows)


def bucket_folders(spark: SparkSession, base: str) -> dict[int, str]:
    """The folder with each bucket's current rows; buckets without rows are absent."""
    manifest = latest_version(spark, f"{base}/manifest")
    if manifest is None:
        return {}
    return {row["bucket"]: row["folder"] for row in spark.read.parquet(manifest).collect()}


def read_buckets(spark: SparkSession, base: str, schema) -> DataFrame:
    """The current table; empty before the first write."""
    return _rows(spark, list(bucket_folders(spark, base).values()), schema)


def _rows(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_buckets(spark: SparkSession, base: str, updates: DataFrame, key: str, replaced: DataFrame | None,
                  buckets: int = SCALE.device_buckets) -> DataFrame:
    """Put ``updates`` in the place of all rows whose ``key`` is in ``replaced``; returns the table.

    ``replaced`` holds each key once and covers the keys of ``updates``. It may hold their hashes as
    ``KEY_HASH`` instead; then ``updates`` must cover every key with such a hash. Only buckets with a
    replaced key are read and written. Without ``replaced``, ``updates`` become the whole table.
    A table keeps the number of ``buckets`` it began with.
    """
    current = bucket_folders(spark, base)
    known = latest_version(spark, f"{base}/manifest")
    if known is not None:
        buckets = spark.read.parquet(known).agg(F.max("buckets")).first()[0] or buckets
    if replaced is None:
        touched = set(range(buckets))
    else:
        hashes = F.col(KEY_HASH) if KEY_HASH in replaced.columns else F.xxhash64(key)
        touched = {row[0] for row in replaced.select(_bucket_of_hash(hashes, buckets)).distinct().collect()}
    if touched:
        merged = updates
        if replaced is not None and touched & current.keys():
            old = _rows(spark, [folder for bucket, folder in current.items() if bucket in touched], updates.schema)
            if KEY_HASH in replaced.columns:
                kept = old.withColumn(KEY_HASH, F.xxhash64(key)).join(broadcast_hashes(replaced), KEY_HASH, "left_anti")
            else:
                kept = old.join(broadcast_if_small(replaced.select(key)), key, "left_anti")
            merged = kept.select(*updates.columns).unionByName(updates)
        merged = merged.withColumn(BUCKET, bucket_of(key, buckets))
        # Balanced by bucket: small buckets share a task, and large ones are split over several.
        written = write_parquet_version(merged.hint("rebalance", BUCKET), f"{base}/data", [BUCKET])
        current = {bucket: folder for bucket, folder in current.items() if bucket not in touched}
        for folder in subfolders(spark, written):
            name, _, bucket = folder.rpartition("/")[2].partition("=")
            if name == BUCKET:
                current[int(bucket)] = folder
        rows = [(bucket, folder, buckets) for bucket, folder in sorted(current.items())]
        manifest = spark.createDataFrame(rows, "bucket int, folder string, buckets int")
        write_parquet_version(manifest.coalesce(1), f"{base}/manifest")
    return _rows(spark, list(current.values()), updates.schema)
