"""Ranked search against scores computed text by text."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from estatepulse.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def ranked(docs, items, depth):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_documents, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    for item_id in {i for i, _ in items if i is not None}:
        asked = Counter(term for i, text in items if i == item_id for term in terms(text))
        found = []
        for i, counts in counted:
            m = 25 + 75 * counts.total() * n_documents // n_terms
            score = sum(
                n * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
                for term, n in asked.items()
                if counts[term]
            )
            found.append((-score, i is None, i or 0, i))
        for rank, (score, _, _, i) in enumerate([f for f in sorted(found, key=lambda f: f[:3]) if f[0] < 0][:depth], 1):
            yield item_id, rank, i, -score


@pytest.mark.parametrize("block_terms", [10, lexical_search.BLOCK_TERMS])
def test_ranking_equals_scores_of_single_texts(spark, docs, texts, vocabulary, block_terms):
    odd = [(950, "Straße-STRASSE a_b\x7fC3PO 漢字 漢"), (951, "-- !!"), (952, "İI ıi"), (949, "Straße-STRASSE a_b\x7fC3PO 漢字 漢")]
    items = [(1, " ".join(vocabulary[:12])), (2, "straße 漢 c3po Ü"), (2, "a a A b"), (3, None), (4, "--"), (None, "a"), (5, " ".join(vocabulary[60:90] * 2)), (6, "İ unseen")]
    found = lexical_search.ranked_search(
        docs.unionAll(spark.createDataFrame(odd, "doc_id long, text string")),
        spark.createDataFrame(items, "item_id int, text string"),
        block_terms=block_terms,
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((a, b, c, d) for a, b, c, d in ranked(texts + odd, items, 10)), key=str)


def test_nothing_is_found_without_documents_or_items(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_search(no_docs, items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0
