"""Shared pieces for the corpus operators: reading tables and hashing words in bulk.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashing works on the UTF-8 buffer of a whole
Arrow batch at once, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = "\t\n\x0b\x0c\r "
WORD_BREAK = "[\\x20\\x09-\\x0D]+"

MIX_A = np.uint64(0xFF51AFD7ED558CCD)
MIX_B = np.uint64(0xC4CEB9FE1A85EC53)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the identifier's text (a null identifier counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result."""
    h = h ^ (h >> np.uint64(33))
    h = h * MIX_A
    h = h ^ (h >> np.uint64(33))
    h = h * MIX_B
    return h ^ (h >> np.uint64(33))


def utf8_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; nulls become empty texts."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


#: For each byte a random odd number, so that hashes of different words differ in all bits.
BYTE_CODES = np.random.default_rng(20260101).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS.encode()))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(n, BASE, np.uint64)
    down = np.full(n, pow(BASE, -1, 2**64), np.uint64)
    if n:
        up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hashed_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = IS_SEPARATOR):
    """Hash, first byte and end byte of every word, and per row the index of its first word.

    ``data`` and ``offsets`` come from :func:`utf8_column`; ``separator`` says for
    each byte value whether it parts words. Rows part words too.
    """
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[row_starts] = inside[row_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    row_ends = row_starts - 1
    row_ends = np.append(row_ends[row_ends >= 0], len(data) - 1)[: len(data)]
    last[row_ends] = inside[row_ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)
    return hashes, starts, ends, np.searchsorted(starts, offsets)
