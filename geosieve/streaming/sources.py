"""Streaming file sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream; ``path`` may also be a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        # A one-file glob keeps the folder as the source root.
        return reader.option("basePath", folder).parquet(os.path.join(folder, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)
