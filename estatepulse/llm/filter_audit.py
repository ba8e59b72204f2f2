"""How document filters act on one another, for every order of applying them.

A filter removes other documents when it runs first than when it runs last. The set
of filters applied so far is a state; the states and the steps between them form the
lattice of all subsets. Documents are counted once, by the set of filters they fail.
From these counts follow the removals of every edge of the lattice (a state and the
filter applied next), and from the edges everything else:

* Counting paths forward gives the orders that reach a state, counting backward
  those that leave it. Their product says how many orders take an edge; weighted by
  it, a filter's removals sum to its Shapley value over all orders.
* The steps of one order are the edges along its path.

The tables of states, edges and steps depend on the number of filters alone (five
have 80 edges and 600 steps), so they are sent to all executors.

Odd input: a null text is empty, and an empty text holds no words. Of equal texts
those with the smallest doc_id are originals, the rest are copies; rows without a
doc_id come last. A null part is the empty one. Repeated rows count as documents of
their own. Documents without labels are neither good nor toxic; a document labelled
twice is good or toxic if one label says so. Without documents there are no parts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import saved
from .texts import documents, words_of

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
COUNTS = ("n", "n_good", "n_toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """For each filter that looks at one text alone whether the text fails it."""
    words, text = words_of(text), F.coalesce(text, F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """``part``, ``doc_id`` and ``failed`` of every document: a bit for each filter, A the lowest, E for copies."""
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    judged = saved(
        docs.select(
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            "doc_id",
            failed.alias("failed"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        )
    )
    originals = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    # The id is part of the key, so a large group of copies is no hot key.
    is_original = (judged["digest"] == originals["first_digest"]) & judged["doc_id"].eqNullSafe(originals["first_id"])
    copy = F.when(F.col("first_digest").isNull(), 1 << len(bits)).otherwise(0)
    return judged.join(originals, is_original, "left").select("part", "doc_id", F.col("failed").bitwiseOR(copy).alias("failed"))


def failure_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by ``part`` and set of failed filters."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (
        failed.join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    )


def paths_through(n: int) -> tuple[list[int], list[int]]:
    """For every subset of ``n`` filters the orders that reach it from none, and those that lead on from it to all."""
    states = range(1 << n)
    reaching, leaving = [0] * len(states), [0] * len(states)
    reaching[0] = leaving[-1] = 1
    for state in states:
        for i in range(n):
            if not state >> i & 1:
                reaching[state | 1 << i] += reaching[state]
    for state in reversed(states):
        for i in range(n):
            if not state >> i & 1:
                leaving[state] += leaving[state | 1 << i]
    return reaching, leaving


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """Every edge as its state, the filter applied next and the number of orders that take it."""
    reaching, leaving = paths_through(n)
    return [(state, i, reaching[state] * leaving[state | 1 << i]) for state in range(1 << n) for i in range(n) if not state >> i & 1]


def order_steps(filters: str) -> list[tuple[str, int, int, int]]:
    """Every order's steps: the order, the step's number, the state before it and its filter."""
    found = []
    for order in permutations(range(len(filters))):
        state = 0
        for number, i in enumerate(order, 1):
            found.append(("".join(filters[j] for j in order), number, state, i))
            state |= 1 << i
    return found


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, with the step's losses and its filter's Shapley value.

    ``counts`` has the columns of :func:`failure_counts`; bit i of ``failed`` belongs to filter i.
    """
    spark, edges, failing = counts.sparkSession, lattice_edges(len(filters)), range(1 << len(filters))
    # An edge (state, next) removes the documents that fail its filter and none before.
    removals = [(failed, state, i, orders) for failed in failing for state, i, orders in edges if failed >> i & 1 and not failed & state]
    removals = F.broadcast(spark.createDataFrame(removals, "failed int, state int, next int, orders long"))
    counts = saved(counts)
    removed = counts.join(removals, "failed").groupBy("part", "state", "next").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("orders").alias("orders")
    )
    per_filter = removed.groupBy("part", "next").agg(
        F.sum(F.col("n") * F.col("orders")).alias("shapley"), F.max(F.when(F.col("state") == 0, F.col("n"))).alias("failing")
    )
    alone = counts.select("part", F.col("failed").alias("only"), F.col("n").alias("unique_fails"))
    survivors = F.broadcast(
        spark.createDataFrame([(failed, state) for failed in failing for state in failing if not failed & state], "failed int, after int")
    )
    kept = counts.join(survivors, "failed").groupBy("part", "after").agg(F.sum("n").alias("kept"))
    steps = order_steps(filters)
    steps = [(number, *step, step[2] | 1 << step[3], 1 << step[3]) for number, step in enumerate(steps)]
    numbers = F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))).alias("number")
    steps = F.broadcast(spark.createDataFrame(steps, "number int, filter_order string, step int, state int, next int, after int, only int"))
    rows = counts.select("part").distinct().select("part", numbers).join(steps, "number")
    rows = rows.join(removed.drop("orders"), ["part", "state", "next"], "left").join(per_filter, ["part", "next"], "left")
    rows = rows.join(alone, ["part", "only"], "left").join(kept, ["part", "after"], "left").fillna(0)
    return rows.select(
        "part",
        "filter_order",
        "step",
        "kept",
        F.col("n").alias("removed"),
        (F.col("failing") - F.col("n")).alias("redundant"),
        "unique_fails",
        F.col("n_good").alias("good_lost"),
        F.col("n_toxic").alias("toxic_lost"),
        "shapley",
    )


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Audits the five document filters in all orders, for each language."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return audit(failure_counts(failed_filters(documents(spark, folder), "lang"), labels), "ABCDE")
