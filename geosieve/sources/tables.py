"""Parquet readers with declared schemas.

Each reader selects only the declared columns, so Catalyst prunes the Parquet scan to them
and pushes later filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """Location reports with the declared schema; ``ping_id`` may be absent (null column)."""
    return schemas.conform(spark.read.parquet(path), schemas.PINGS, schemas.PINGS_OPTIONAL)


def read_cluster_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cluster-cell list as a set: distinct non-null cells, compared exactly."""
    cells = schemas.conform(spark.read.parquet(path), schemas.CLUSTER_CELLS)
    return cells.where(F.col("specific_geo").isNotNull()).distinct()


def read_feed_registry(spark: SparkSession, path: str) -> DataFrame:
    """Which bucket and key prefix hold each vendor's deliveries."""
    return schemas.conform(spark.read.parquet(path), schemas.FEED_REGISTRY)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Object listing: bucket, key, size and upload time."""
    return schemas.conform(spark.read.parquet(path), schemas.LISTING)


def read_ledger_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored ledger lines, all fields still text."""
    return schemas.conform(spark.read.parquet(path), schemas.LEDGER_LINES)


def read_device_requests(spark: SparkSession, path: str) -> DataFrame:
    """Cleaning requests; a request logged twice is one request."""
    return schemas.conform(spark.read.parquet(path), schemas.DEVICE_REQUESTS).dropDuplicates(["request_id"])
