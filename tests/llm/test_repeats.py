"""Passage, byte-string, line and near-duplicate removal against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import xxhash

from estatepulse.llm import simhash, substring_dedup, suffix_dedup
from estatepulse.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(length, starts, size):
    return [any(s <= i < s + size for s in starts) for i in range(length)]


def test_repeated_passages_go(docs, texts, no_docs):
    def order(i, at):
        return (float("inf") if i is None else i, at)

    first, wanted = {}, Counter()
    split = [(i, WORD.findall(t or "")) for i, t in texts]
    for i, words in split:
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            first[window] = min(first.get(window, order(None, 0)), order(i, at))
    for i, words in split:
        starts = [at for at in range(len(words) - 19) if first[tuple(words[at : at + 20])] < order(i, at)]
        gone = covered(len(words), starts, 20)
        wanted[i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeats(docs).collect())) == wanted
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_repeated_bytes_go(docs, texts, no_docs):
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[at : at + 200] for _, b in raw for at in range(len(b) - 199))
    wanted = Counter()
    for i, b in raw:
        change = [0] * (len(b) + 1)
        for at in range(len(b) - 199):
            if seen[b[at : at + 200]] > 1:
                change[at] += 1
                change[at + 200] -= 1
        gone, level = [], 0
        for step in change[:-1]:
            level += step
            gone.append(level > 0)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        wanted[i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)] += 1
    got = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in suffix_dedup.remove_repeats(docs).collect())
    assert got == wanted
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_fingerprints_and_groups(docs, texts, no_docs):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t in texts]
    groups = {p: {p} for _, p in prints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= 4 and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    wanted = Counter((i, p, min((j for j, q in prints if q in groups[p] and j is not None), default=None)) for i, p in prints)
    got = Counter((r[0], r[1] % 2**64, r[2]) for r in simhash.with_components(docs).collect())
    assert got == wanted
    assert simhash.with_components(no_docs).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}
