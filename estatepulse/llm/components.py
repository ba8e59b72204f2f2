"""Connected components of a graph held as a table of links.

Alternates two steps until the links no longer change. The first connects every
larger neighbour of a node to the smallest node around it, the second does so for
the smaller neighbours; the number of links never grows, and chains halve with
each round. No node's neighbours are gathered in one place: each step is a grouped
minimum joined back to the links, so a node with very many links is only a skewed
join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_folder


def saved(df: DataFrame) -> DataFrame:
    """The same rows from the shared checkpoint folder, without the plan that made them."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _star(links: DataFrame, around: DataFrame) -> DataFrame:
    """For every row (u, v) of ``around`` a link from v to the smallest node near u."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    return around.join(smallest, F.col("u") == F.col("w")).select(F.col("v").alias("a"), F.col("m").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has two columns of one sortable type. Repeated links and links of a
    node with itself are allowed; rows with a null are ignored. Without links the
    result is empty.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), F.col(first).isNotNull() & F.col(second).isNotNull())
    links = saved(links.where(links[2]).select("a", "b").where("a <> b").distinct())
    before, now = None, _state(links)
    while before != now:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.unionAll(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        links = saved(_star(both, both.where("v > u")).where("a <> b").distinct())
        down = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        own = down.select("u", F.col("u").alias("v")).distinct()
        links = saved(_star(down, down.unionAll(own)).where("a <> b").distinct())
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
