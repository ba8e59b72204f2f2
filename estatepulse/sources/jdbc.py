"""Reading and writing mart tables in a relational database over JDBC.

Writes run on the executors, one transaction per partition (the JDBC writer
commits a partition's batches together), so a retried task does not leave
partial rows behind. Reads can be split on a column into parallel ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    options: dict | None = None,
    split_column: str | None = None,
    lower: str | None = None,
    upper: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """A table, or the result of a query run inside the database.

    With ``split_column`` the read is cut into ``partitions`` ranges; rows below,
    above or NULL in the split column land in the first and last ranges, so none
    is dropped.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(options or {}))
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if split_column is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    options: dict | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
    isolation_level: str = "READ_COMMITTED",
) -> None:
    """Bulk-loads ``df`` into ``table`` from the executors, replacing earlier contents by default."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("isolationLevel", isolation_level)
        .option("truncate", "true")
        .options(**(options or {}))
        .mode(mode)
        .save()
    )
