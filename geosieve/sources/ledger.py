"""The daily inflow ledger as CSV: writing it, and reading stored lines back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve import schemas
from geosieve.sources.versioned import latest_version, new_version

LEDGER_HEADER = ("Date", "Vendor ID", "Total Files", "Total Size")
LEDGER_DATE_FORMAT = "yyyy/MM/dd"

_DIGITS = r"\A[0-9]+\z"
_DATE_TEXT = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def _parsed_date(c):
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, LEDGER_DATE_FORMAT))


def _parsed_bigint(c):
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Every stored line with its typed fields and whether it parsed.

    A line parses when its date is a real date written YYYY/MM/DD and its three numbers are
    plain ASCII digits that fit a BIGINT. Nothing is trimmed or case-folded, so a repeated
    header line (``Date, Vendor ID, ...``) or a padded number does not parse.
    """
    parsed = lines.select(
        "file_name",
        _parsed_date(F.col("date")).alias("delivery_date"),
        _parsed_bigint(F.col("vendor_id")).alias("vendor_id"),
        _parsed_bigint(F.col("total_files")).alias("total_files"),
        _parsed_bigint(F.col("total_size")).alias("total_size"),
    )
    ok = F.col("delivery_date").isNotNull() & F.col("vendor_id").isNotNull()
    ok = ok & F.col("total_files").isNotNull() & F.col("total_size").isNotNull()
    return parsed.withColumn("parsed", ok)


def read_ledger(lines: DataFrame) -> DataFrame:
    """Typed ledger rows, one per line that parses; repeats are kept."""
    return parse_ledger_lines(lines).where("parsed").drop("parsed")


def ledger_rejections(lines: DataFrame) -> DataFrame:
    """Side output of :func:`read_ledger`: lines per file that did not parse."""
    return (
        parse_ledger_lines(lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("lines"), F.count_if(~F.col("parsed")).alias("rejected_lines"))
    )


def write_ledger(ledger: DataFrame, path: str) -> str:
    """Write the ledger as CSV with one header line; a rerun replaces the earlier output.

    Each run writes a new committed version under ``path`` and readers take the newest, so
    no header or row is ever repeated and nothing half-written is read. The ledger is a few
    rows per vendor and day, so each version is a single file. Returns the version folder.
    """
    out = ledger.select(
        F.date_format("delivery_date", LEDGER_DATE_FORMAT).alias(LEDGER_HEADER[0]),
        F.col("vendor_id").cast("string").alias(LEDGER_HEADER[1]),
        F.col("total_files").cast("string").alias(LEDGER_HEADER[2]),
        F.col("total_size").cast("string").alias(LEDGER_HEADER[3]),
    )
    version = new_version(path)
    out.coalesce(1).write.mode("errorifexists").option("header", True).csv(version)
    return version


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest ledger written by :func:`write_ledger` under ``path`` into typed rows."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no ledger written under {path}")
    path = version
    raw = spark.read.option("header", True).schema(
        "`Date` string, `Vendor ID` string, `Total Files` string, `Total Size` string"
    ).csv(path)
    lines = raw.select(
        F.lit(path).alias("file_name"),
        F.col("Date").alias("date"),
        F.col("Vendor ID").alias("vendor_id"),
        F.col("Total Files").alias("total_files"),
        F.col("Total Size").alias("total_size"),
    )
    return read_ledger(lines).select(*[f.name for f in schemas.LEDGER.fields])
