"""Declared schemas of the input tables and of the main outputs.

Inputs are read with these schemas and checked before any row is produced, so a missing or
mistyped column fails the job at planning time instead of deep inside a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PINGS = T.StructType(
    [
        T.StructField("ping_id", T.LongType()),
        T.StructField("supply_id", T.LongType()),
        T.StructField("idfa", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("geohash", T.StringType()),
        T.StructField("derived_country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("horizontal_accuracy", T.DoubleType()),
    ]
)
PINGS_OPTIONAL = ("ping_id",)

CLUSTER_CELLS = T.StructType([T.StructField("specific_geo", T.StringType())])

FEED_REGISTRY = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("prefix", T.StringType()),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]
)

LEDGER_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("total_files", T.StringType()),
        T.StructField("total_size", T.StringType()),
    ]
)

DEVICE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("id_input", T.StringType()),
        T.StructField("is_hashed", T.BooleanType()),
    ]
)

FLAG_COLUMNS = (
    "is_conflicted",
    "is_late",
    "is_stacked",
    "is_dupe",
    "is_replay",
    "is_infected",
    "is_teleporting",
)

FLAGGED = T.StructType(
    [
        T.StructField("supply_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("main_latitude", T.DoubleType()),
        T.StructField("main_longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
    + [T.StructField(f, T.IntegerType(), False) for f in FLAG_COLUMNS]
)

CLEAN = T.StructType(
    FLAGGED.fields
    + [
        T.StructField("prev_latitude", T.DoubleType()),
        T.StructField("prev_longitude", T.DoubleType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("delivery_date", T.DateType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("total_files", T.LongType()),
        T.StructField("total_size", T.LongType()),
    ]
)


class SchemaError(ValueError):
    """An input table lacks a required column or has one of an incompatible type."""


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if actual == wanted:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(wanted, T.LongType) and isinstance(actual, integral):
        return True
    if isinstance(wanted, T.DoubleType) and isinstance(actual, (T.FloatType, *integral)):
        return True
    if isinstance(wanted, T.TimestampNTZType) and isinstance(actual, T.TimestampType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with their declared types.

    Extra columns are dropped. A missing column raises :class:`SchemaError` unless it is
    listed in ``optional``, in which case it becomes a typed null column. A column whose type
    cannot be widened losslessly to the declared one also raises.
    """
    from pyspark.sql import functions as F

    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    wrong = [
        f"{f.name} is {present[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name in present and not _compatible(present[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaError("incompatible columns: " + "; ".join(wrong))
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if present[f.name] != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
