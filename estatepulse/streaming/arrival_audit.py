"""Structured Streaming audit of raw-file arrivals.

Notification files are read as a stream. Every micro-batch is filtered, classified
against the object inventory as it is at that moment, and upserted into the audit
table by key (``sources.audit_store``). The query checkpoint makes a restart resume
after the last finished batch, and a batch that is tried again changes nothing it has
stored, so each notice counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatepulse.operators import arrivals as A
from estatepulse.sources.audit_store import BUCKETS, AuditStore


def audit_batch_writer(
    read_inventory: Callable[[SparkSession], DataFrame], table_path: str, n_buckets: int = BUCKETS
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that audits one micro-batch.

    ``read_inventory`` is called for every batch, so that objects stored since the
    stream began are found. ``n_buckets`` counts for a new table only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Identical copies of a notice are told from others that merely share its id.
        notice = F.struct("delivery_id", F.xxhash64("Records").alias("content")).alias("delivery_id")
        notices = batch.select(notice, "Records")
        arrivals = A.arrival_filter(notices)
        # The keys of a batch are few: the semi-join streams the inventory past them
        # instead of shuffling all of it for every batch.
        touched = arrivals.select("bucket", "object_key").distinct()
        relevant = read_inventory(spark).join(touched, ["bucket", "object_key"], "left_semi")
        accepted = A.audit_rows(A.arrival_classify(arrivals, relevant), "delivery_id", "record_index")
        # Stored once, so that the table and the counts rest on one look at the inventory.
        path = f"{table_path}/accepted/batch_id={batch_id}"
        accepted.write.mode("overwrite").parquet(path)
        accepted = spark.read.schema(accepted.schema).parquet(path)
        per_notice = accepted.groupBy("delivery_id").agg(F.count_distinct("record_index").alias("n"))
        counted = notices.select("delivery_id").join(per_notice, "delivery_id", "left").select(
            F.col("delivery_id.delivery_id").alias("delivery_id"), F.coalesce("n", F.lit(0)).cast("long").alias("files_audited")
        )
        AuditStore(spark, table_path, n_buckets).store_batch(batch_id, accepted, counted)

    return write


def start_audit_stream(
    notices: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the audit over a streaming frame of notifications; ``audit_batch_writer`` gives ``write_batch``."""
    writer = notices.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def notice_stream(spark: SparkSession, landing_path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Notifications arriving as Parquet files in ``landing_path``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_path)
    )


def read_audit_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per audit key."""
    return AuditStore(spark, table_path).read()


def files_audited(spark: SparkSession, table_path: str) -> DataFrame:
    """Accepted records of every notice and of its batch, repeats and batches without any included."""
    return AuditStore(spark, table_path).files_audited()
