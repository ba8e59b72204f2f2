"""Session helpers: a configured session for command-line runs and the shared run folder.

Jobs never choose a machine-local scratch path. Outputs that a job writes on its
own behalf (curated data, staging, stream checkpoints) go under the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffles, splits skewed join partitions
    # and turns a join into a broadcast only once the real side size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "estatepulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else below the SQL warehouse.

    Both name storage every executor can reach; nothing falls back to a
    machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
        folder = warehouse.rstrip("/") + "/_estatepulse_work"
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/estatepulse/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    """Run identifier: the UTC start time in ISO form."""
    return dt.datetime.now(dt.timezone.utc).isoformat()


class WrittenTables:
    """Cuts lineage by writing intermediate tables to a folder and reading them back.

    Used between job stages: the written Parquet is computed once, survives the
    loss of executors, and downstream stages start from storage instead of
    recomputing the whole lineage.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, df, name: str):
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)


def written_tables(spark: SparkSession, label: str) -> WrittenTables:
    """A ``WrittenTables`` in a fresh run folder under the shared folder."""
    return WrittenTables(new_run_folder(spark, label))
