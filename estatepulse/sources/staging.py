"""Staging, quarantine and quality-summary outputs of a validation run, and their typed scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.schema import SOURCE_BY_NAME, SOURCES
from estatepulse.sources.extracts import CSV_OPTIONS, CSV_WRITE_OPTIONS

STAGING = "staging"
QUARANTINE = "quarantine"
SUMMARY = "quality_summary"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces ``path`` with ``df``; CSV gets a header, also when there are no rows."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).option("emptyValue", "").csv(path)
    else:
        writer.parquet(path)


def write_validation_outputs(run, folder: str, fmt: str = "parquet") -> None:
    """Writes accepted and quarantined rows per table and the JSON quality summary."""
    from estatepulse.operators.profile import quality_summary

    for spec in SOURCES:
        write_table(run.accepted(spec.name), f"{folder}/{STAGING}/{spec.name}", fmt)
        write_table(run.quarantine(spec.name), f"{folder}/{QUARANTINE}/{spec.name}", fmt)
    quality_summary(run).coalesce(1).write.mode("overwrite").json(f"{folder}/{SUMMARY}")


def read_staging(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Accepted rows of one table under its declared types, columns bound by name.

    CSV staging is parsed strictly: any value that does not fit its type fails the
    read. Call ``validate_typed`` to force every column to be parsed.
    """
    spec = SOURCE_BY_NAME[table]
    path = f"{folder}/{STAGING}/{table}"
    if fmt != "csv":
        return spark.read.parquet(path).select(*spec.staged_schema().names)
    schema = spec.staged_schema()
    header = spark.read.option("header", "true").csv(path).columns
    by_name = {f.name: f for f in schema.fields}
    from pyspark.sql.types import StructType

    file_schema = StructType([by_name[c] for c in header])
    df = (
        spark.read.schema(file_schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )
    return df.select(*schema.names)


def validate_typed(df: DataFrame) -> DataFrame:
    """A one-row count that makes every column of a strict scan be parsed."""
    checksum = F.sum(F.xxhash64(*[F.col(c) for c in df.columns]) % 2)
    return df.agg(F.count(F.lit(1)).alias("row_count"), checksum.alias("_touch"))


def read_quarantine(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    path = f"{folder}/{QUARANTINE}/{table}"
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).csv(path)
    return spark.read.parquet(path)
