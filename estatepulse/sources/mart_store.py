"""Versioned storage for the three mart tables with all-or-nothing publishing.

Each load writes a complete new version folder. Only after the written tables
pass the constraint check is the version added to the small ``_published`` log, so
readers always see the previous complete mart or the new one, never a mix. A
failed load leaves the log, and so the published mart, unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

TABLES = ("dim_property", "dim_month", "fact_property_month")


class MartStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log(self) -> str:
        return f"{self.root}/_published"

    def _last_published(self) -> Row | None:
        """The newest entry of the log (number, version); only a log that doesn't exist means there is none."""
        try:
            entries = self.spark.read.schema("number long, version string").json(self.log)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return entries.orderBy(F.desc("number"), "version").first()

    def current_version(self) -> str | None:
        last = self._last_published()
        return last["version"] if last else None

    def version_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def read(self, table: str, version: str | None = None) -> DataFrame | None:
        version = version or self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version, table))

    def stage(self, tables: dict[str, DataFrame]) -> str:
        """Writes a complete new version; it is not visible until published."""
        version = uuid.uuid4().hex
        for name in TABLES:
            tables[name].write.mode("overwrite").parquet(self.version_path(version, name))
        return version

    def publish(self, version: str) -> None:
        last = self._last_published()
        entry = self.spark.range(1, numPartitions=1).select(
            F.lit(last["number"] + 1 if last else 1).cast("long").alias("number"), F.lit(version).alias("version")
        )
        entry.write.mode("append").json(self.log)
