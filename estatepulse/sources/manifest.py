"""Contract checks and the ingest manifest for raw extract files.

A manifest entry records, per extract file, its base name, data row count,
SHA-256 of its stored bytes and the run's ingest time. Hashes are computed on
the executors from ``binaryFile`` rows; a dataset stored as several part files
is hashed as the concatenation of its parts in name order, streamed through one
task because SHA-256 is sequential.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from estatepulse.schema import SOURCES, SourceTable
from estatepulse.sources.csv_files import check_deliveries
from estatepulse.sources.extracts import extract_path, read_extract


class SourceContractError(RuntimeError):
    """A raw extract is missing, unreadable, lacks required columns or has no rows."""


STATUS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("missing_columns", ArrayType(StringType())),
    ]
)


def contract_status(spark: SparkSession, path: str, spec: SourceTable, fmt: str) -> tuple[str, list[str]]:
    """('ok' | 'missing_file' | 'unreadable' | 'missing_columns' | 'empty', missing names)."""
    try:
        if fmt == "csv":
            found = check_deliveries(spark, path).first()
            return found.status, found.missing_columns
        df = read_extract(spark, path, fmt)
        missing = sorted(set(spec.columns) - set(df.columns))
        if missing:
            return "missing_columns", missing
        return ("empty" if df.isEmpty() else "ok"), []
    except AnalysisException as error:
        return ("missing_file" if error.getCondition() == "PATH_NOT_FOUND" else "unreadable"), []
    except PySparkException:
        return "unreadable", []


def source_contract_check(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    rows = []
    for spec in SOURCES:
        status, missing = contract_status(spark, extract_path(folder, spec.name, fmt), spec, fmt)
        rows.append((spec.name, status, missing))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def require_contracts(status: DataFrame) -> None:
    bad = status.filter(F.col("status") != "ok").collect()
    if bad:
        detail = "; ".join(
            f"{r.table_name}: {r.status}" + (f" {', '.join(r.missing_columns)}" if r.missing_columns else "")
            for r in bad
        )
        raise SourceContractError(detail)


def _concat_digest(batches):
    import pandas as pd

    digest = hashlib.sha256()
    for batch in batches:
        for content in batch["content"]:
            digest.update(content)
    yield pd.DataFrame({"sha256": [digest.hexdigest()]})


def dataset_sha256(spark: SparkSession, path: str) -> DataFrame:
    """One-row frame with the SHA-256 of the file at ``path`` or of its part files in name order."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    if len(files.inputFiles()) <= 1:
        return files.select(F.sha2("content", 256).alias("sha256"))
    ordered = files.coalesce(1).sortWithinPartitions("path")
    return ordered.mapInPandas(_concat_digest, "sha256 string")


def file_manifest(spark: SparkSession, folder: str, fmt: str = "parquet", at: dt.datetime | None = None) -> DataFrame:
    """One manifest row per extract: filename, row_count, sha256, ingest_timestamp_utc."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    frames = []
    for spec in SOURCES:
        path = extract_path(folder, spec.name, fmt)
        count = read_extract(spark, path, fmt).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        digest = dataset_sha256(spark, path)
        row = _side_by_side(count, digest)
        frames.append(
            row.select(
                F.lit(posixpath.basename(path)).alias("filename"),
                "row_count",
                "sha256",
                F.lit(at).cast("timestamp").alias("ingest_timestamp_utc"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _side_by_side(one: DataFrame, other: DataFrame) -> DataFrame:
    """Joins two one-row frames on a constant key."""
    return one.withColumn("_one", F.lit(1)).join(other.withColumn("_one", F.lit(1)), "_one").drop("_one")


def write_manifest(manifest: DataFrame, manifest_path: str, raw_folder: str) -> None:
    """Replaces the JSON manifest; refuses a location inside the raw folder."""
    raw = raw_folder.rstrip("/") + "/"
    if manifest_path.rstrip("/") + "/" == raw or manifest_path.startswith(raw):
        raise SourceContractError("the manifest must not be written inside the raw folder")
    manifest.coalesce(1).write.mode("overwrite").json(manifest_path)
