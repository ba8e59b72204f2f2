"""Reading the raw extracts as text.

Extracts arrive either as headed CSV files (the export format) or as Parquet
datasets whose columns are all text. Both are read without type inference;
every column comes back as ``STRING`` exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.schema import SOURCES
from estatepulse.sources.csv_files import read_csv

#: For CSV files that the library has written itself.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    # Quoted cells may hold line breaks.
    "multiLine": "true",
}

#: Cells are written with their own padding, as they came.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def extract_path(folder: str, table: str, fmt: str) -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract with every column as text."""
    if fmt == "csv":
        return read_csv(spark, path)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported extract format: {fmt}")
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def load_extracts(spark: SparkSession, folder: str, fmt: str = "parquet", tables=None) -> dict[str, DataFrame]:
    """The five extracts of a folder, keyed by table name."""
    names = tables or [s.name for s in SOURCES]
    return {name: read_extract(spark, extract_path(folder, name, fmt), fmt) for name in names}
