"""Turn counted rows back into individual rows without a hot task.

Validation works on distinct raw rows with a copy count, so a block of identical
rows costs one aggregated row. Outputs that list raw rows must expand the count
again. A naive ``explode(sequence(1, n))`` would emit every copy of a heavy group
from the single task holding its counted row, so the count is first cut into
bounded chunks, the chunks are spread over the cluster by a shuffle with an
explicit partition count (adaptive execution keeps it), and only then expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 4096


def expand_counted(
    df: DataFrame,
    count_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """One output row per unit of ``count_col``; the count column is dropped."""
    n = F.col(count_col)
    spark = df.sparkSession
    if partitions is None:
        partitions = max(1, spark.sparkContext.defaultParallelism)
    chunked = (
        df.filter(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk_rows).cast("int"))))
        .withColumn("_chunk_n", F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * chunk_rows))
    )
    spread = chunked.repartition(partitions, F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col])
    return spread.withColumn("_unit", F.explode(F.array_repeat(F.lit(0), F.col("_chunk_n").cast("int")))).drop(
        "_chunk", "_chunk_n", "_unit", count_col
    )
