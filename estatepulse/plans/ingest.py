"""Ingest jobs: contract checks, manifest, raw text scans and staging round trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.operators import profile as prof
from estatepulse.plans.validation import run_validation
from estatepulse.schema import SOURCES
from estatepulse.session import new_run_folder, written_tables
from estatepulse.sources import manifest as MF
from estatepulse.sources import staging as ST
from estatepulse.sources.extracts import load_extracts


def ingest(spark: SparkSession, raw_folder: str, manifest_path: str, fmt: str = "parquet"):
    """Checks all five extracts, then writes their manifest; nothing is written if any fails.

    Returns the extracts as text frames and the manifest frame read back.
    """
    MF.require_contracts(MF.source_contract_check(spark, raw_folder, fmt))
    manifest = MF.file_manifest(spark, raw_folder, fmt)
    MF.write_manifest(manifest, manifest_path, raw_folder)
    written = spark.read.schema(manifest.schema).json(manifest_path)
    return load_extracts(spark, raw_folder, fmt), written


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    _, manifest = ingest(spark, data_dir, new_run_folder(spark, "manifest"))
    return manifest


def raw_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_extracts(spark, data_dir)
    return prof.union_all([prof.raw_cells(raw[s.name], s.name) for s in SOURCES])


def source_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return MF.source_contract_check(spark, data_dir)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return MF.file_manifest(spark, data_dir)


def typed_staging_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes staging as CSV, reads it back strictly typed and counts rows per table."""
    folder = new_run_folder(spark, "validation")
    run = run_validation(spark, data_dir, materialize=written_tables(spark, "ledgers"))
    ST.write_validation_outputs(run, folder, fmt="csv")
    frames = [
        ST.validate_typed(ST.read_staging(spark, folder, s.name, fmt="csv")).select(
            F.lit(s.name).alias("table_name"), F.col("row_count").cast("long")
        )
        for s in SOURCES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def staging_quarantine_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the validation outputs twice into one folder and counts what it holds."""
    folder = new_run_folder(spark, "validation")
    run = run_validation(spark, data_dir, materialize=written_tables(spark, "ledgers"))
    ST.write_validation_outputs(run, folder)
    ST.write_validation_outputs(run, folder)
    frames = []
    for s in SOURCES:
        for kind in (ST.STAGING, ST.QUARANTINE):
            frames.append(
                spark.read.parquet(f"{folder}/{kind}/{s.name}")
                .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                .select(F.lit(s.name).alias("table_name"), F.lit(kind).alias("kind"), "row_count")
            )
    return reduce(lambda a, b: a.unionByName(b), frames)
