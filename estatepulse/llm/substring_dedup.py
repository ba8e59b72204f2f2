"""Removes passages of words that occur earlier in the corpus.

A window of ``WINDOW`` words is removed where the same words start earlier: in a
document with a smaller doc_id, or earlier in the same document. Two equal windows
may lie anywhere in their documents, but some offset below the cover's period puts
both at cover positions, where an anchor of eight words is hashed. So only windows
around an anchor that repeats can have an equal, and only those are compared.

1. Documents are dealt into blocks. Each block lists its distinct anchors; the ones
   found twice fill a bit set of fixed size.
2. Each block lists its candidate windows, of equal ones the earliest; per share of
   the hash range the earliest block wins and the others are told.
3. Each block marks the words of repeated windows and joins the rest.

A block or share holds at most one row per distinct window and block, so a passage
in a third of all documents costs no more than any other. Windows are compared by
64-bit hashes. Documents travel once, compressed, and lists travel packed.

Odd input: null, empty and short texts have no windows and are kept whole; rows
that share a doc_id count as one document, so exact repeats of a row get the same
result; a null doc_id comes after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import packed_text, unpacked
from .texts import documents, hashed_words, mixed, utf8_column

WINDOW = 20
PERIOD = 13
#: Any two residues modulo 13 are shifted to two of these by one offset.
COVER = (0, 1, 3, 9)
ANCHOR_WORDS = WINDOW - PERIOD + 1
FILTER_BITS = 28
LAST_ID = np.iinfo(np.int64).max


def joined_hashes(first: np.ndarray, second: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of longer stretches: each of ``first`` with the one of ``second`` that starts ``gap`` words on."""
    count = max(len(second) - gap, 0)
    return mixed(first[:count] * np.uint64(0x9E3779B97F4A7C15) + second[gap : gap + count])


def in_order(table: pa.Table) -> pa.Table:
    """The rows of a block in the same order each time they are read; a shuffle promises none."""
    return table.sort_by([("doc_id", "ascending"), ("packed", "ascending")])


class Block:
    """The words of some documents in the order of their identifiers."""

    def __init__(self, table: pa.Table):
        self.table = in_order(table)
        self.data, offsets = utf8_column(pa.array(unpacked(self.table["packed"]), pa.large_binary()))
        self.words, self.starts, self.ends, self.rows = hashed_words(self.data, offsets)
        self.ids = self.table["doc_id"].fill_null(LAST_ID).to_numpy()
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.rows))
        self.place = np.arange(len(self.words)) - self.rows[self.row]
        self.left = self.rows[self.row + 1] - np.arange(len(self.words))

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of eight words and of twenty from every word on; some reach into the next document."""
        two = joined_hashes(self.words, self.words, 1)
        four = joined_hashes(two, two, 2)
        eight = joined_hashes(four, four, 4)
        return eight, joined_hashes(joined_hashes(eight, eight, 8), four, 16)

    def anchors(self, eight: np.ndarray) -> np.ndarray:
        """Word positions of the anchors."""
        return np.flatnonzero(np.isin(self.place[: len(eight)] % PERIOD, COVER) & (self.left[: len(eight)] >= ANCHOR_WORDS))

    def candidates(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions and hashes of windows around a repeated anchor, and which are the block's earliest of their kind."""
        eight, twenty = self.stretches()
        at = self.anchors(eight)
        at = at[may_repeat(eight[at], known)]
        near = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(near, np.maximum(at - PERIOD + 1, self.rows[self.row[at]]), 1)
        np.add.at(near, at + 1, -1)
        spots = np.flatnonzero((np.cumsum(near)[: len(twenty)] > 0) & (self.left[: len(twenty)] >= WINDOW))
        hashes = twenty[spots]
        _, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
        first = spots[first][kind]
        earliest = (self.ids[self.row[spots]] == self.ids[self.row[first]]) & (self.place[spots] == self.place[first])
        return spots, hashes, earliest


def by_share(keys: np.ndarray, share_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Splits keys by their leading bits: the share's number and the keys' indices."""
    share = (keys >> np.uint64(64 - share_bits)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    cuts = np.flatnonzero(np.diff(share[order])) + 1
    return ((int(share[part[0]]), part) for part in np.split(order, cuts) if len(part))


def may_repeat(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys the bit set of repeated keys holds."""
    lead = keys >> np.uint64(64 - FILTER_BITS)
    return (known[lead >> np.uint64(3)] >> (lead & np.uint64(7)).astype(np.uint8)) & 1 == 1


def repeated_keys(blocks: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], share_bits: int) -> Broadcast:
    """A broadcast bit set (32 MB, whatever the corpus) of the keys that the blocks have more than once."""

    def list_keys(table: pa.Table) -> pa.Table:
        found, counts = np.unique(keys_of(table), return_counts=True)
        rows = [(s, found[part].tobytes(), found[part][counts[part] > 1].tobytes()) for s, part in by_share(found, share_bits)]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({"share": pa.array(columns[0], pa.int32()), "once": pa.array(columns[1], pa.binary()), "again": pa.array(columns[2], pa.binary())})

    def mark_repeated(table: pa.Table) -> pa.Table:
        found, counts = np.unique(np.frombuffer(b"".join(table["once"].to_pylist()), np.uint64), return_counts=True)
        again = np.concatenate([found[counts > 1], np.frombuffer(b"".join(table["again"].to_pylist()), np.uint64)])
        bits = np.zeros(1 << (FILTER_BITS - share_bits), bool)
        bits[(again >> np.uint64(64 - FILTER_BITS)) & np.uint64(len(bits) - 1)] = True
        packed = zstandard.compress(np.packbits(bits, bitorder="little").tobytes())
        return pa.table({"share": table["share"][:1], "bits": pa.array([packed], pa.binary())})

    known, size = np.zeros(1 << (FILTER_BITS - 3), np.uint8), 1 << (FILTER_BITS - share_bits - 3)
    listed = blocks.groupBy("block_of_texts").applyInArrow(list_keys, "share int, once binary, again binary")
    for row in listed.groupBy("share").applyInArrow(mark_repeated, "share int, bits binary").toLocalIterator():
        known[row.share * size : (row.share + 1) * size] = np.frombuffer(zstandard.decompress(row.bits), np.uint8)
    return blocks.sparkSession.sparkContext.broadcast(known)


def text_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """doc_id and compressed text of every document, dealt into three blocks a partition."""
    return docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(3 * parts)).alias("block_of_texts"),
        F.col("doc_id").cast("long").alias("doc_id"),
        packed_text("text").alias("packed"),
    ).repartition("block_of_texts")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Columns doc_id (long), n_words, n_removed and kept_text, one row per row of ``docs`` (doc_id, text)."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share_bits = (parts - 1).bit_length()
    blocks = text_blocks(docs, parts)

    def anchors_of(table: pa.Table) -> np.ndarray:
        block = Block(table)
        eight = block.stretches()[0]
        return eight[block.anchors(eight)]

    shared = repeated_keys(blocks, anchors_of, share_bits)

    def list_windows(table: pa.Table) -> pa.Table:
        block = Block(table)
        spots, hashes, earliest = block.candidates(shared.value)
        spots, hashes = spots[earliest], hashes[earliest]
        ids, places = block.ids[block.row[spots]], block.place[spots]
        rows = [(s, *(x[part].tobytes() for x in (hashes, ids, places.astype(np.int32), spots.astype(np.int32)))) for s, part in by_share(hashes, share_bits)]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = {"share": pa.int32(), "hashes": pa.binary(), "ids": pa.binary(), "places": pa.binary(), "spots": pa.binary()}
        out = {name: pa.array(column, kind) for column, (name, kind) in zip(columns, kinds.items())}
        return pa.table({"block_of_texts": pa.array([table["block_of_texts"][0].as_py()] * len(rows), pa.int64())} | out)

    def later_windows(table: pa.Table) -> pa.Table:
        arrays = {n: [np.frombuffer(x, t) for x in table[n].to_pylist()] for n, t in (("hashes", np.uint64), ("ids", np.int64), ("places", np.int32), ("spots", np.int32))}
        hashes, ids, places, spots = (np.concatenate(x) for x in arrays.values())
        source = np.repeat(np.arange(table.num_rows), [len(x) for x in arrays["hashes"]])
        order = np.lexsort((places, ids, hashes))
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        late = order[(ids[order] != ids[first]) | (places[order] != places[first])]
        told = [np.sort(spots[late[source[late] == k]]) for k in range(table.num_rows)]
        return pa.table({"block_of_texts": table["block_of_texts"], "late": pa.array([zstandard.compress(x.tobytes()) for x in told], pa.binary())})

    def keep_rest(texts: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(texts)
        spots, _, earliest = block.candidates(shared.value)
        late = [np.frombuffer(zstandard.decompress(x), np.int32) for x in told["late"].to_pylist()]
        late = np.concatenate([spots[~earliest], *late]).astype(np.int64)
        change = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(change, late, 1)
        np.add.at(change, late + WINDOW, -1)
        removed = np.cumsum(change)[:-1] > 0
        data, kept = block.data.tobytes(), []
        for i in range(len(block.ids)):
            own = np.flatnonzero(~removed[block.rows[i] : block.rows[i + 1]]) + block.rows[i]
            kept.append(b" ".join([data[a:b] for a, b in zip(block.starts[own].tolist(), block.ends[own].tolist())]).decode())
        n_removed = np.concatenate([[0], np.cumsum(removed)])[block.rows]
        return pa.table({"doc_id": block.table["doc_id"], "n_words": np.diff(block.rows), "n_removed": np.diff(n_removed), "kept_text": pa.array(kept, pa.string())})

    windows = blocks.groupBy("block_of_texts").applyInArrow(
        list_windows, "block_of_texts long, share int, hashes binary, ids binary, places binary, spots binary"
    )
    late = windows.groupBy("share").applyInArrow(later_windows, "block_of_texts long, late binary")
    return (
        blocks.groupBy("block_of_texts")
        .cogroup(late.groupBy("block_of_texts"))
        .applyInArrow(keep_rest, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def digest_kept_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept text for every document."""
    kept = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
