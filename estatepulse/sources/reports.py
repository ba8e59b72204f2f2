"""Report files: one headed CSV per report, rows in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatepulse.sources.extracts import CSV_OPTIONS, CSV_WRITE_OPTIONS


def write_report(report: DataFrame, path: str) -> None:
    """Replaces ``path`` with a single headed CSV of ``report`` in its sort order.

    Reports are small summaries, so one file is fine; ``coalesce(1)`` keeps the
    range-sorted partitions in order. An empty report still gets its header.
    """
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).csv(path)
