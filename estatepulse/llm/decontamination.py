"""Finds benchmark passages in training documents, tolerating replaced words.

Tokens are runs of letters and digits, ASCII letters in lower case. A spaced seed
hashes a stretch of tokens through a fixed mask that ignores some positions, so a
passage with a few replaced tokens still shares seeds with its source. The seeds
of documents and benchmark items are joined; every hit names an item and how far
it is shifted in the document, and the overlap at that shift is verified token by
token.

An item is leaked where at least ``min_share`` of ``min_tokens`` tokens in a row
(or of a shorter item's whole) agree with the document. The two masks together hit
every such stretch of 13 tokens with up to two replaced ones.

Odd input: null and empty texts on either side match nothing; an item shorter than
the shortest mask can't be found; repeated items and repeated documents are
reported once per distinct row; an empty benchmark leaks nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyfilter import key_filter, may_match
from .components import saved
from .texts import documents, hashed_words, mixed, utf8_column

#: 1 marks a position that counts.
MASKS = ("1110111", "1101001011")
MIN_TOKENS = 13
MIN_SHARE = 0.8
FILTER_BITS = 26
#: Hashing takes some 50 bytes for each byte of text, so batches are taken in portions.
ROWS_AT_ONCE = 500

#: Bytes that aren't ASCII letters or digits part tokens; bytes of other characters don't.
PARTS_TOKENS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a column of texts and the index of each row's first token."""
    data, offsets = utf8_column(texts)
    hashes, _, _, rows = hashed_words(LOWER[data], offsets, PARTS_TOKENS)
    return hashes, rows


def seeds_of(tokens: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every mask the masked hashes, their token positions and row numbers, none across rows."""
    for number, mask in enumerate(MASKS):
        count = max(len(tokens) - len(mask) + 1, 0)
        seed = np.full(count, number + 1, np.uint64)
        for place in (k for k, counts in enumerate(mask) if counts == "1"):
            seed = (seed ^ tokens[place : place + count]) * np.uint64(0x9E3779B97F4A7C15)
            seed ^= seed >> np.uint64(29)
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[:count]
        place = np.arange(count)
        inside = place + len(mask) <= rows[row + 1]
        yield mixed(seed[inside]), place[inside] - rows[row[inside]], row[inside]


def seed_rows(table: DataFrame, key: str, known: np.ndarray | None = None) -> DataFrame:
    """Rows (key, seed, place) for the texts of a table; ``known`` drops seeds it doesn't hold."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            for seed, place, row in seeds_of(*tokens_of(batch["text"])):
                if known is not None:
                    lead = seed >> np.uint64(64 - FILTER_BITS)
                    hit = np.flatnonzero(known[lead >> np.uint64(3)] >> (lead & np.uint64(7)).astype(np.uint8) & 1)
                    seed, place, row = seed[hit], place[hit], row[hit]
                columns = [batch[key].take(pa.array(row)), pa.array(seed.view(np.int64)), pa.array(place.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, [key, "seed", "place"])

    return table.select(key, "text").mapInArrow(seeds, f"{key} long, seed long, place int")


def seed_bits(seeds: DataFrame) -> np.ndarray:
    """A bit set of the seeds' leading bits: a fixed 8 MB that spares documents most of the join."""
    lead = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1), lead.bitwiseAND(F.lit(7)).cast("int"))
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in seeds.groupBy(F.shiftright(lead, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        table[row.byte] = row.bits
    return table


def longest_overlaps(texts: pa.Array, sources: pa.Array, shifts: pa.Array, min_tokens: int, min_share: float) -> Iterator[list[int] | None]:
    """For each text the first token, length and equal tokens of its longest overlap with its source, if any."""
    (tokens, rows), (wanted, bounds) = tokens_of(texts), tokens_of(sources)
    for i, own in enumerate(shifts.to_pylist()):
        text, item, best = tokens[rows[i] : rows[i + 1]], wanted[bounds[i] : bounds[i + 1]], None
        size = min(min_tokens, len(item))
        for shift in sorted(own):
            first, last = max(0, -shift), min(len(item), len(text) - shift)
            if last - first < size:
                continue
            same = np.concatenate([[0], np.cumsum(text[first + shift : last + shift] == item[first:last])])
            good = np.flatnonzero(same[size:] - same[:-size] >= min_share * size)
            if len(good) and (best is None or good[-1] + size - good[0] > best[1]):
                end = good[-1] + size
                best = [int(first + shift + good[0]), int(end - good[0]), int(same[end] - same[good[0]])]
        yield best


def leaks(docs: DataFrame, items: DataFrame, min_tokens: int = MIN_TOKENS, min_share: float = MIN_SHARE) -> DataFrame:
    """Leaked items by document: doc_id, item_id, first_token, n_tokens and n_equal of the longest overlap."""
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("item_key"), "text").distinct()
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    seeds = seed_rows(items, "item_key")
    hits = seed_rows(docs, "doc_key", seed_bits(seeds)).withColumnRenamed("place", "found_at")
    shifts = hits.join(seeds, "seed").select("doc_key", "item_key", (F.col("found_at") - F.col("place")).alias("shift"))
    shifts = saved(shifts.groupBy("doc_key", "item_key").agg(F.collect_set("shift").alias("shifts")))

    @F.arrow_udf("array<int>")
    def overlap(texts: pa.Array, sources: pa.Array, shifts: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            some = (column.slice(start, ROWS_AT_ONCE) for column in (texts, sources, shifts))
            found.extend(longest_overlaps(*some, min_tokens, min_share))
        return pa.array(found, pa.list_(pa.int32()))

    hit_docs = may_match(docs, "doc_key", key_filter(shifts, "doc_key")).distinct()
    sources = items.select("item_id", "item_key", F.col("text").alias("source"))
    checked = hit_docs.join(shifts, "doc_key").join(sources, "item_key")
    checked = checked.select("doc_id", "item_id", overlap(F.col("text"), F.col("source"), F.col("shifts")).alias("overlap"))
    return checked.where(F.col("overlap").isNotNull()).select(
        "doc_id", "item_id", *[F.get("overlap", F.lit(k)).alias(name) for k, name in enumerate(("first_token", "n_tokens", "n_equal"))]
    )


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in which no benchmark item is leaked, columns unchanged."""
    found = leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("leaking")), "left_anti")
