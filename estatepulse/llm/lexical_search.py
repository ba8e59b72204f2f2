"""Ranked search for many queries at once, by scanning the documents' texts.

No index of the documents is built. All terms of the query items form one
Aho-Corasick automaton, each guarded by a boundary on both sides, so that a term is
found where it stands alone and not within a longer one. One pass over a text gives
the occurrences of every item's terms; an automaton's output leads to the items that
hold the term. The documents are scanned twice: first for the corpus figures that
weights need (documents, terms, documents holding each term), then for the scores.
Each task keeps the best documents of every item, and Spark ranks those.

Items are searched in blocks of at most ``BLOCK_TERMS`` terms, which bounds the
automaton that is sent to the executors; more items mean more scans.

Terms are runs of digits, ASCII letters and characters beyond ASCII; only ASCII
letters lose their case. Scores are whole numbers:

    m = 25 + 75 * n * N div L          (n terms in the document, N documents, L terms in all)
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    score = sum over the item's terms of w * (1000000000 * tf div (1000 * tf + 8 * m))

Odd input: null texts and texts without terms hold nothing and are never found; items
without terms or without an item_id find nothing. Items that share an item_id are one
item with the terms of all. Repeated documents are ranked one by one; at equal scores
the smaller doc_id comes first and documents without one last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import documents, utf8_column

TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
BLOCK_TERMS = 1_000_000
#: Terms of items that a task compares with some documents at once.
MATCHES_AT_ONCE = 4_000_000
CANDIDATES_AT_ONCE = 500_000
BOUNDARY = "\n"
#: For each byte itself, in lower case, or a boundary.
BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else ord(BOUNDARY) for b in range(256))


def item_terms(items: DataFrame) -> DataFrame:
    """item_id, term and its occurrences ``n`` in the item."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.explode(F.regexp_extract_all(lowered, F.lit(f"({TERM})")))
    return items.select("item_id", terms.alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("n"))


@lru_cache(maxsize=1)
def automaton_of(terms: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        # Texts are searched as bytes, one character for each.
        automaton.add_word(BOUNDARY + term.encode().decode("latin-1") + BOUNDARY, number)
    if terms:
        automaton.make_automaton()
    return automaton


def scanned(texts: pa.Array, terms: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text; then for every text and listed term in it the text's place, the term's number and its occurrences."""
    automaton = automaton_of(terms)
    data, offsets = utf8_column(texts)
    data = data.tobytes().translate(BYTES)
    inside = np.frombuffer(data, np.uint8) != ord(BOUNDARY)
    sizes, keys = np.zeros(len(texts), np.int64), []
    for place, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        word = inside[start:end]
        if not word.any():
            continue
        sizes[place] = int(word[0]) + np.count_nonzero(word[1:] & ~word[:-1])
        text = BOUNDARY + data[start:end].decode("latin-1") + BOUNDARY
        found = np.fromiter((number for _, number in automaton.iter(text)), np.int64) if terms else np.zeros(0, np.int64)
        keys.append(found + place * max(1, len(terms)))
    keys, counts = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_counts=True)
    return sizes, *np.divmod(keys, max(1, len(terms))), counts


def corpus_figures(docs: DataFrame, terms: tuple[str, ...]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each listed term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_documents, n_terms = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            sizes, _, numbers, _ = scanned(batch["text"], terms)
            holding += np.bincount(numbers, minlength=len(terms))
            n_documents, n_terms = n_documents + np.count_nonzero(sizes), n_terms + int(sizes.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"number": np.append(seen, [-1, -2]), "n": np.append(holding[seen], [n_documents, n_terms])})

    found = docs.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).toArrow()
    found = dict(zip(*(column.to_pylist() for column in found)))
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(i, 0) for i in range(len(terms))], np.int64)


class BestDocuments:
    """The highest scores of every item among the documents seen so far."""

    def __init__(self, n_items: int, depth: int):
        self.depth, self.bar = depth, np.ones(n_items, np.int64)
        self.columns = [np.zeros(0, np.int64)] * 4

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, unnamed: np.ndarray) -> None:
        """Takes a table of scores with a row for each document and a column for each item."""
        rows, items = np.nonzero(scores >= self.bar)
        new = (items, scores[rows, items], doc_ids[rows], unnamed[rows])
        self.columns = [np.concatenate(pair) for pair in zip(self.columns, new)]
        if len(self.columns[0]) > CANDIDATES_AT_ONCE:
            self.shrink()

    def shrink(self) -> None:
        items, scores, doc_ids, unnamed = self.columns
        order = np.lexsort((doc_ids, unnamed, -scores, items))
        items = items[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        self.columns = [column[order][rank < self.depth] for column in self.columns]
        last = order[rank == self.depth - 1]
        self.bar[items[rank == self.depth - 1]] = scores[last]


def best_of_block(docs: DataFrame, postings: list[tuple], id_type: T.DataType, depth: int) -> DataFrame:
    """For every item of a block (item_id, term, occurrences) the best documents of each task: item_id, doc_id and score."""
    terms = tuple(sorted({term for _, term, _ in postings}))
    item_ids = sorted({item_id for item_id, _, _ in postings})
    n_documents, n_terms, holding = corpus_figures(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    # The items of each term, one term after another.
    number_of, place_of = {term: i for i, term in enumerate(terms)}, {item_id: i for i, item_id in enumerate(item_ids)}
    outputs = np.array(sorted((number_of[term], place_of[item_id], n) for item_id, term, n in postings), np.int64).reshape(-1, 3)
    firsts = np.searchsorted(outputs[:, 0], np.arange(len(terms) + 1))
    rows_at_once = max(1, MATCHES_AT_ONCE // max(1, len(outputs)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(item_ids), depth)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                some = batch.slice(start, rows_at_once)
                sizes, places, numbers, counts = scanned(some["text"], terms)
                length = np.array([25 + 75 * n * n_documents // max(1, n_terms) for n in sizes.tolist()], np.int64)
                gains = weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
                n_items = firsts[numbers + 1] - firsts[numbers]
                ends = np.cumsum(n_items)
                to = np.repeat(firsts[numbers] - ends + n_items, n_items) + np.arange(ends[-1] if len(ends) else 0)
                scores = np.zeros(some.num_rows * len(item_ids), np.int64)
                np.add.at(scores, np.repeat(places, n_items) * len(item_ids) + outputs[to, 1], np.repeat(gains, n_items) * outputs[to, 2])
                doc_ids = some["doc_id"].cast(pa.int64())
                unnamed = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                best.add(scores.reshape(-1, len(item_ids)), doc_ids.fill_null(0).to_numpy(), unnamed)
        best.shrink()
        items, scores, doc_ids, unnamed = best.columns
        yield pa.RecordBatch.from_pydict({"place": items, "doc_id": pa.array(doc_ids, mask=unnamed == 1), "score": scores})

    found = docs.select("doc_id", "text").mapInArrow(search, "place long, doc_id long, score long")
    schema = T.StructType([T.StructField("place", T.LongType()), T.StructField("item_id", id_type)])
    names = docs.sparkSession.createDataFrame(list(enumerate(item_ids)), schema)
    return found.join(names, "place").select("item_id", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, depth: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``depth`` best documents of every item: item_id, rank (from 1), doc_id and score."""
    spark = docs.sparkSession
    postings, id_type = item_terms(items.where("item_id IS NOT NULL")), items.schema["item_id"].dataType
    n_blocks = -(-postings.count() // block_terms)
    found = spark.createDataFrame([], "place long, doc_id long, score long").select(F.col("place").cast(id_type).alias("item_id"), "doc_id", "score")
    for block in range(n_blocks):
        own = postings.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        own = [tuple(row) for row in own.select("item_id", "term", "n").toLocalIterator()]
        if own:
            found = found.unionAll(best_of_block(docs, own, id_type, depth))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    # Each task sent at most ``depth`` documents of an item.
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
