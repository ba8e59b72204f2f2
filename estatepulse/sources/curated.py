"""The curated KPI dataset: month-partitioned Parquet, its scan and its catalog table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from estatepulse.operators.kpis import KPI_COLUMNS


def write_curated(kpis: DataFrame, path: str) -> None:
    """Replaces the whole dataset at ``path``, one folder per month.

    Rows are clustered by month first so each month folder gets few files.
    """
    (
        kpis.repartition("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(path)
    )


def overwrite_months(kpis: DataFrame, path: str) -> None:
    """Rewrites only the month folders present in ``kpis``; other months stay."""
    (
        kpis.repartition("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def empty_months(months: DataFrame, path: str) -> None:
    """Leaves the folders of ``months`` without rows; there are only as many as the period has."""
    spark = months.sparkSession
    schema = StructType([f for f in curated_schema(spark, path).fields if f.name != "month"])
    for row in months.select("month").distinct().collect():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/month={row.month}")


def read_curated(
    spark: SparkSession, path: str, first_month: dt.date | None = None, last_month: dt.date | None = None
) -> DataFrame:
    """The curated rows with ``month`` recovered from folder names as DATE.

    A month range becomes a filter on the partition column, so only the matching
    folders are listed and read.
    """
    df = (
        spark.read.option("basePath", path)
        .schema(curated_schema(spark, path))
        .parquet(path)
    )
    if first_month is not None:
        df = df.filter(F.col("month") >= F.lit(first_month))
    if last_month is not None:
        df = df.filter(F.col("month") <= F.lit(last_month))
    return df.select(*KPI_COLUMNS)


def curated_schema(spark: SparkSession, path: str) -> StructType:
    """File schema plus ``month`` typed as DATE (partition inference could pick a string)."""
    files = spark.read.parquet(path).schema
    fields = [f for f in files.fields if f.name != "month"] + [StructField("month", DateType(), True)]
    return StructType(fields)


def register_catalog_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """(Re)creates a month-partitioned table over ``path`` and registers every month folder."""
    schema = curated_schema(spark, path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (month) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    return spark.table(table)
