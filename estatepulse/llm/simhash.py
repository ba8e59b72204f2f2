"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint has eight positional bytes. Two fingerprints that differ in at most
four bits share at least four of them, so the inverted index has one posting per
group of four positional bytes, and only fingerprints meeting there are compared:
their shared positional bytes are tallied, pairs below the guaranteed number drop
out, and the rest are verified bit by bit.

The index holds distinct fingerprints, so exact copies cost nothing. Inside a
posting list the output is a set of links that connects what is connected, never
more than one per member beyond small lists, instead of all pairs of a group.

Odd input: null and blank texts have fingerprint zero and are linked like any
other; texts with fewer words than a shingle are one shingle; repeated rows get
the same component; a null doc_id is passed over when the smallest one is chosen.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components, saved
from .texts import documents

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SMALL_LIST = 32


def fingerprint_of(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, ASCII letters in lower case."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    spans = zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a signed long."""

    @F.arrow_udf(T.LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of((t or "").encode(), words) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprint(text)


def list_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of one long posting list: a search that leaves out members already reached."""
    links, left = [], prints
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(left ^ reached[0]) <= max_bits
            links.append((np.full(near.sum(), reached[0]), left[near]))
            reached, left = np.concatenate([reached[1:], left[near]]), left[~near]
    return links


def posting_links(postings: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Linked pairs among fingerprints that share a posting."""
    order = np.lexsort((prints, postings))
    postings, prints = postings[order], prints[order]
    starts = np.flatnonzero(np.concatenate([[True], postings[1:] != postings[:-1]]))
    sizes = np.diff(np.append(starts, len(postings)))
    links = []
    for start, size in zip(starts[sizes > SMALL_LIST], sizes[sizes > SMALL_LIST]):
        links += list_links(prints[start : start + size], max_bits)
    short = np.repeat((sizes > 1) & (sizes <= SMALL_LIST), sizes)
    postings, prints = postings[short], prints[short]
    for step in range(1, SMALL_LIST):
        same = np.flatnonzero(postings[step:] == postings[:-step])
        if not len(same):
            break
        a, b = prints[same], prints[same + step]
        shared = sum((((a ^ b) >> np.uint64(8 * k)) & np.uint64(255)) == 0 for k in range(8))
        close = (shared >= 8 - max_bits) & (np.bitwise_count(a ^ b) <= max_bits)
        links.append((a[close], b[close]))
    if not links:
        return np.zeros((2, 0), np.uint64)
    return np.unique(np.stack([np.concatenate([x[k] for x in links]) for k in (0, 1)]), axis=1)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that connect all within ``max_bits``."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be between 0 and 6")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    masks = [sum(0xFF << (8 * k) for k in kept) for kept in combinations(range(8), 8 - max_bits)]
    masks = F.array(*[F.lit(int(np.uint64(m).astype(np.int64))) for m in masks])
    posted = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("posting")
    )

    def link(table: pa.Table) -> pa.Table:
        pairs = posting_links(table["posting"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": pairs[0].view(np.int64), "b": pairs[1].view(np.int64)})

    return (
        posted.groupBy(F.pmod("posting", F.lit(4 * parts)).alias("share"))
        .applyInArrow(lambda key, table: link(table), "a long, b long")
    )


def with_components(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns doc_id, fingerprint (long) and component_id, one row per document."""
    marked = saved(docs.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    member = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(member, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = placed.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    grouped = with_components(documents(spark, folder))
    return grouped.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest identifier of every near-duplicate group, columns unchanged.

    Rows without an identifier stay, since none of them can be told from another.
    """
    first = with_components(docs).where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    ranked = docs.join(first, F.col("doc_id") == F.col("first_id"), "left")
    kept = ranked.where(F.col("first_id").isNotNull() | F.col("doc_id").isNull())
    named = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.unionAll(kept.where("doc_id IS NULL")).select(docs.columns)
