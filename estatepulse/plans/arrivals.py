"""Batch arrival-audit jobs over ``arrival_notices`` and ``object_inventory``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatepulse.operators import arrivals as A


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/arrival_notices.parquet")


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/object_inventory.parquet")


def arrival_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.arrival_filter(notices(spark, data_dir))


def arrival_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = A.arrival_classify(A.arrival_filter(notices(spark, data_dir)), inventory(spark, data_dir))
    return classified.drop("inventory_etag", "inventory_version")


def arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = A.arrival_classify(A.arrival_filter(notices(spark, data_dir)), inventory(spark, data_dir))
    return A.arrival_audit(classified)


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and announced raw CSV objects with their audit outcome."""
    stored = inventory(spark, data_dir)
    return A.reconcile_arrivals(A.arrival_classify(A.arrival_filter(notices(spark, data_dir)), stored), stored)
