"""Removes byte strings that the corpus has more than once, by suffix sorting.

A byte goes where some string of ``WINDOW`` bytes that covers it also starts
anywhere else. Every window has an anchor that depends on its content alone: the
32-byte string in it with the smallest hash. Equal windows have equal anchors, so

1. blocks of documents list their anchors, and the repeated ones fill a bit set of
   fixed size;
2. the stretches of text around repeated anchors are dealt into shards by anchor,
   equal ones of a block once; every string of a shard that can have an equal meets
   it there, so no string has to be looked up in other shards;
3. each shard sorts the suffixes of its distinct stretches by doubling refinement:
   only groups of suffixes not yet told apart are sorted on, and the ranks kept on
   the way say which suffixes have ``WINDOW`` bytes in common;
4. blocks mark the repeated windows and cut out the bytes they cover.

Odd input: null, empty and short texts lose nothing; repeated rows are repeated
text; a cut may fall inside a character, so the rest is returned as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import unpacked
from .substring_dedup import by_share, in_order, may_repeat, repeated_keys, text_blocks
from .texts import BYTE_CODES, documents, mixed, powers, utf8_column

WINDOW = 200
ANCHOR = 32
#: Bytes of text that are hashed or sorted at a time.
PORTION = 1 << 20


def refined(rank: np.ndarray, depth: int) -> np.ndarray:
    """Ranks by twice as many bytes; a rank is the place of its group's first suffix in the suffix array."""
    rank = rank.copy()
    unsorted = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    if not len(unsorted):
        return rank
    key = (rank[unsorted].astype(np.uint64) << np.uint64(32)) | rank[np.minimum(unsorted + depth, len(rank) - 1)].astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    group = key >> np.uint64(32)
    place = np.arange(len(key))
    own_start = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), place, 0))
    old_start = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), place, 0))
    rank[unsorted[order]] = group.astype(np.int64) + own_start - old_start
    return rank


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the starts have ``WINDOW`` bytes in common with another one."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = np.zeros(len(text), np.uint64)
    for k in range(8):
        first = (first << np.uint64(8)) | padded[k : k + len(text)]
    order = np.argsort(first)
    changes = np.concatenate([[True], first[order][1:] != first[order][:-1]])
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(changes, np.arange(len(text)), 0))
    ranks, depth = {8: rank}, 8
    while depth < 128:
        rank, depth = refined(rank, depth), 2 * depth
        ranks[depth] = rank
    # 200 bytes are 128, then 64, then 8
    kind = ranks[128][starts]
    for reached, more in ((128, 64), (192, 8)):
        kind = np.unique((kind << 32) | ranks[more][starts + reached], return_inverse=True)[1]
    return np.bincount(kind)[kind] > 1


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of every run with one anchor, and the anchors' keys.

    The smallest hashes all begin alike, so they are mixed once more."""
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up)])
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: n - ANCHOR + 1])
    # the smallest hash of each window, the leftmost of equals: hash above, position below
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, WINDOW - ANCHOR + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - span + width], least[span - width :]) if span > width else least
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    left = np.repeat(offsets[1:], np.diff(offsets))[: len(anchor)] - np.arange(len(anchor))
    whole = left >= WINDOW
    changes = anchor[1:] != anchor[:-1]
    starts = np.flatnonzero(whole & np.concatenate([[True], changes | ~whole[:-1]]))
    ends = np.flatnonzero(whole & np.concatenate([changes | ~whole[1:], [True]]))
    return starts, ends, mixed(hashes[anchor[starts]])


def portions(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Cuts a list of sizes into ranges of about ``PORTION`` bytes, so that scratch arrays stay small."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])) if len(sizes) else []


class Stretches:
    """Runs of windows with one anchor each, in the documents of a block."""

    def __init__(self, table: pa.Table):
        self.table = in_order(table)
        self.data, self.offsets = utf8_column(pa.array(unpacked(self.table["packed"]), pa.large_binary()))
        found = []
        for a, b in portions(np.diff(self.offsets)):
            start, end = self.offsets[a], self.offsets[b]
            first, last, anchors = anchored_runs(self.data[start:end], self.offsets[a : b + 1] - start)
            found.append((first + start, last + start, anchors))
        self.first, self.last, self.anchors = (np.concatenate(x) for x in zip(*found))

    def repeating(self, known: np.ndarray) -> tuple[np.ndarray, list[int], dict[bytes, int]]:
        """Runs around repeated anchors, the number of each one's text, and the distinct texts."""
        runs = np.flatnonzero(may_repeat(self.anchors, known))
        data, texts, numbers = self.data.tobytes(), {}, []
        for a, b in zip(self.first[runs].tolist(), self.last[runs].tolist()):
            numbers.append(texts.setdefault(data[a : b + WINDOW], len(texts)))
        return runs, numbers, texts


def packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Columns doc_id (long), n_bytes, n_removed, n_spans and kept (binary), one row per row of ``docs``."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share_bits = (parts - 1).bit_length()
    blocks = text_blocks(docs, parts)
    shared = repeated_keys(blocks, lambda table: Stretches(table).anchors, share_bits)

    def list_stretches(table: pa.Table) -> pa.Table:
        stretches = Stretches(table)
        runs, numbers, texts = stretches.repeating(shared.value)
        numbers, texts = np.array(numbers, np.int64), list(texts)
        counts, anchors = np.bincount(numbers, minlength=len(texts)), np.zeros(len(texts), np.uint64)
        anchors[numbers] = stretches.anchors[runs]
        rows = []
        for share, part in by_share(anchors, share_bits):
            own = [texts[i] for i in part]
            lengths = np.array([len(t) for t in own], np.int32)
            facts = packed(anchors[part], lengths, part.astype(np.int32), (counts[part] > 1).astype(np.int32))
            rows.append((share, len(part), facts, zstandard.compress(b"".join(own))))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = {"share": pa.int32(), "size": pa.int32(), "facts": pa.binary(), "texts": pa.binary()}
        out = {name: pa.array(column, kind) for column, (name, kind) in zip(columns, kinds.items())}
        return pa.table({"block_of_texts": pa.array([table["block_of_texts"][0].as_py()] * len(rows), pa.int64())} | out)

    def find_repeats(table: pa.Table) -> pa.Table:
        texts: dict[bytes, int] = {}
        anchor_of, times, members = [], [], []
        for size, facts, joined in zip(table["size"].to_pylist(), table["facts"].to_pylist(), table["texts"].to_pylist()):
            facts, joined, at = zstandard.decompress(facts), zstandard.decompress(joined), 0
            anchors, (lengths, numbers, again) = np.frombuffer(facts, np.uint64, size), np.frombuffer(facts, np.int32, offset=8 * size).reshape(3, size)
            own = []
            for anchor, length, more in zip(anchors.tolist(), lengths.tolist(), again.tolist()):
                number = texts.setdefault(joined[at : at + length], len(texts))
                at += length
                if number == len(times):
                    anchor_of.append(anchor)
                    times.append(0)
                times[number] += 1 + more
                own.append(number)
            members.append((numbers, own))
        _, group, sizes = np.unique(np.array(anchor_of, np.uint64), return_inverse=True, return_counts=True)
        listed = list(texts)
        compared = np.flatnonzero(sizes[group] > 1)
        found = [np.full(len(t) - WINDOW + 1, n > 1) for t, n in zip(listed, times)]
        compared = compared[np.argsort(group[compared], kind="stable")]
        firsts = np.flatnonzero(np.concatenate([[True], np.diff(group[compared]) != 0])) if len(compared) else compared
        lengths = np.array([len(listed[i]) for i in compared], np.int64)
        # texts with one anchor stay together; those with different anchors have no window in common
        for a, b in portions(np.add.reduceat(lengths, firsts) if len(compared) else lengths):
            own = slice(firsts[a], firsts[b] if b < len(firsts) else None)
            offsets, owned = np.cumsum(lengths[own]) - lengths[own], lengths[own] - WINDOW + 1
            starts = np.repeat(offsets - np.cumsum(owned) + owned, owned) + np.arange(owned.sum())
            equal = repeated_starts(np.frombuffer(b"".join(listed[i] for i in compared[own]), np.uint8), starts)
            for i, part in zip(compared[own], np.split(equal, np.cumsum(owned)[:-1])):
                found[i] |= part
        told = []
        for numbers, own in members:
            marks = [found[i] for i in own]
            told.append(packed(np.array([len(marks)], np.int32), numbers, np.array([len(m) for m in marks], np.int32), np.packbits(np.concatenate(marks))))
        return pa.table({"block_of_texts": table["block_of_texts"], "told": pa.array(told, pa.binary())})

    def cut_out(texts: pa.Table, told: pa.Table) -> pa.Table:
        stretches = Stretches(texts)
        runs, numbers, distinct = stretches.repeating(shared.value)
        marks: list[np.ndarray] = [np.zeros(0, bool)] * len(distinct)
        for row in told["told"].to_pylist():
            row = zstandard.decompress(row)
            size = int(np.frombuffer(row, np.int32, 1)[0])
            own, lengths = np.frombuffer(row, np.int32, 2 * size, 4).reshape(2, size)
            bits = np.unpackbits(np.frombuffer(row, np.uint8, offset=4 + 8 * size), count=int(lengths.sum())).astype(bool)
            for number, part in zip(own.tolist(), np.split(bits, np.cumsum(lengths)[:-1])):
                marks[number] = part
        change = np.zeros(len(stretches.data) + 1, np.int32)
        for start, number in zip(stretches.first[runs].tolist(), numbers):
            at = start + np.flatnonzero(marks[number])
            change[at] += 1
            change[at + WINDOW] -= 1
        removed = np.cumsum(change)[:-1] > 0
        data, offsets, rows = stretches.data, stretches.offsets, []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = removed[a:b]
            spans = int((own[1:] & ~own[:-1]).sum() + own[:1].sum())
            rows.append((int(b - a), int(own.sum()), spans, data[a:b][~own].tobytes()))
        columns = list(zip(*rows))
        names = ("n_bytes", "n_removed", "n_spans", "kept")
        return pa.table({"doc_id": stretches.table["doc_id"]} | dict(zip(names, map(pa.array, columns))))

    listed = blocks.groupBy("block_of_texts").applyInArrow(list_stretches, "block_of_texts long, share int, size int, facts binary, texts binary")
    told = listed.groupBy("share").applyInArrow(find_repeats, "block_of_texts long, told binary")
    return (
        blocks.groupBy("block_of_texts")
        .cogroup(told.groupBy("block_of_texts"))
        .applyInArrow(cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def digest_kept_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and spans and a digest of the kept bytes for every document."""
    kept = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
