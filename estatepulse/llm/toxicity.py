"""Toxicity scores from a lexicon that tolerates misspelling and weighs context.

The lexicon holds word stems that labelled toxic documents use and others hardly
do. Its trie is intersected with Levenshtein automata of one edit, where a swap of
neighbours is one edit too: the sets of trie nodes that a word can have reached, with
the edit made, are the states of one automaton, built as words need them. A stem at
the start of a word is an exact hit; one edit away from a stem it is an edited hit.
Short stems with a missing or replaced letter are too often other words and don't count.

The words around a hit decide how much it counts: inside quotation marks or next
to words that report speech it is probably quoted, and counts less than abuse. A
linear hinge-loss model weighs each stem's exact and edited hits, and its margins
are calibrated to probabilities.

Learning takes a sample of at most ``max_rows`` labelled documents in one task;
scoring runs over whole texts on every executor.

Odd input: null, empty and blank texts have no hits and get the score of a text
without hits; documents labelled both ways aren't learned from; without labels of
both classes every score is the share of toxic ones (or 0).
"""

from __future__ import annotations

import json
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import linear
from .quality_classifier import MAX_ROWS, training_sample
from .texts import documents, fold_of

THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
STEM_CHARS = (4, 9)
MIN_TEXTS = 3
MIN_RATIO = 20.0
EDITED_STEM_CHARS = 5
WINDOW = 4
QUOTED_WEIGHT = 0.3

QUOTES = "\"“”„«»"
PUNCTUATION = QUOTES + "'’‘.,;:!?()[]{}…-"
#: Words that report speech, in English, German, French and Spanish.
REPORTING = {
    "called", "said", "says", "quote", "quoted", "wrote", "word", "term",
    "nannte", "sagte", "schrieb", "wort", "zitat",
    "appelé", "dit", "mot", "terme", "écrit",
    "dijo", "escribió", "llamó", "palabra", "término",
}


#: What a spelling has done to the stem so far; a letter instead is the second of two swapped ones, still to come.
EXACT, ADDED, CHANGED, JUST_CHANGED = range(4)


class LexiconAutomaton:
    """Finds the stem that a word starts with, as it is or but for one edit."""

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.stem_at: dict[int, int] = {}
        self.sizes = [len(stem) for stem in stems]
        for number, stem in enumerate(stems):
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.stem_at[node] = number
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.ends: dict[frozenset, tuple[int | None, int | None, int | None]] = {}
        self.start = frozenset({(0, EXACT)})

    def _move(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edit in state:
            if isinstance(edit, str):
                if letter == edit:
                    reached.add((node, ADDED))
                continue
            after = self.children[node]
            if letter in after:
                reached.add((after[letter], CHANGED if edit == JUST_CHANGED else edit))
            if edit == EXACT:
                reached.add((node, ADDED))
                for other, child in after.items():
                    if other != letter:
                        reached.add((child, JUST_CHANGED))
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], CHANGED))
                        if other != letter:
                            reached.add((self.children[child][letter], other))
        return frozenset(reached)

    def _ends(self, state: frozenset) -> tuple[int | None, int | None, int | None]:
        """Stems that end here: exactly, with an edit wherever the word ends, with an edit if it ends here.

        Inside a word the last letter of a stem must be right, as any word with the same
        beginning would match otherwise; stems of full size are long enough without it.
        """
        exact, inside, last = [], [], []
        for node, edit in state:
            number = self.stem_at.get(node)
            if edit == EXACT:
                exact += [number] if number is not None else []
                shortened = [self.stem_at[child] for child in self.children[node].values() if child in self.stem_at]
                last += [n for n in shortened if self.sizes[n] >= EDITED_STEM_CHARS]
            elif number is not None and not isinstance(edit, str):
                if edit == ADDED or self.sizes[number] >= (STEM_CHARS[1] if edit == JUST_CHANGED else EDITED_STEM_CHARS):
                    inside.append(number)
                elif self.sizes[number] >= EDITED_STEM_CHARS:
                    last.append(number)
        return min(exact, default=None), min(inside, default=None), min(last, default=None)

    def find(self, word: str) -> tuple[int, int] | None:
        """Number of the stem and edits spent, or None."""
        state, edited, last = self.start, None, None
        for letter in word:
            after = self.moves.get((state, letter))
            if after is None:
                after = self.moves[state, letter] = self._move(state, letter)
                if after not in self.ends:
                    self.ends[after] = self._ends(after)
            state = after
            if not state:
                last = None
                break
            exact, inside, last = self.ends[state]
            if exact is not None:
                return exact, 0
            edited = inside if edited is None else edited
        edited = last if edited is None else edited
        return None if edited is None else (edited, 1)


def context_weight(words: list[str], at: int) -> float:
    """How much a hit counts: less where the words around it suggest a quotation."""
    before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    opened = any(w[:1] in QUOTES for w in [*before, words[at]] if w)
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in [words[at], *after] if w.rstrip(".,;:!?"))
    reported = any(w.strip(PUNCTUATION) in REPORTING for w in [*before, *after])
    return QUOTED_WEIGHT if (opened and closed) or reported else 1.0


def hits_of(texts: list[str | None], automaton: LexiconAutomaton) -> list[dict[int, float]]:
    """For every text the largest context weight by feature (twice the stem's number, plus the edits)."""
    split = [(text or "").lower().split() for text in texts]
    found = {}
    for word in set().union(*split):
        hit = automaton.find(word.strip(PUNCTUATION))
        if hit:
            found[word] = 2 * hit[0] + hit[1]
    rows = []
    for words in split:
        row: dict[int, float] = {}
        for at in [i for i, word in enumerate(words) if word in found]:
            feature = found[words[at]]
            row[feature] = max(row.get(feature, 0.0), context_weight(words, at))
        rows.append(row)
    return rows


def learn_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Stems of several toxic texts that are rare in others; of nested ones the longest that loses few texts.

    Copies of a text count once.
    """

    def starts(text: str) -> set[str]:
        words = {w for w in re.split(r"[\W\d_]+", text.lower()) if len(w) >= STEM_CHARS[0]}
        return {word[:size] for word in words for size in range(STEM_CHARS[0], min(len(word), STEM_CHARS[1]) + 1)}

    bad, good = Counter(), Counter()
    toxic_texts, others = {t for t, y in zip(texts, toxic) if y}, {t for t, y in zip(texts, toxic) if not y}
    for text in toxic_texts:
        bad.update(starts(text))
    common = {stem for stem, n in bad.items() if n >= MIN_TEXTS}
    for text in others:
        good.update(starts(text) & common)
    telling = {s for s in common if bad[s] / len(toxic_texts) >= MIN_RATIO * (good[s] + 0.5) / (len(others) + 1)}
    for stem in sorted(telling, key=len, reverse=True):
        if bad[stem] >= 0.9 * bad[stem[:-1]]:
            telling.discard(stem[:-1])
    return sorted(s for s in telling if not any(s[:k] in telling for k in range(STEM_CHARS[0], len(s))))


def as_row(hits: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(list(hits), np.int64), np.array(list(hits.values()), float)


def fit_texts(texts: list[str], toxic: np.ndarray) -> dict:
    """Lexicon, weights and calibration from a sample held in memory."""
    if not len(toxic) or toxic.all() or not toxic.any():
        share = float(toxic.mean()) if len(toxic) else 0.0
        return {"stems": [], "weights": [], "bias": 0.0, "slope": 1.0, "offset": float(np.log((share + 1e-3) / (1 - share + 1e-3)))}
    stems = learn_stems(texts, toxic)
    rows = [as_row(hits) for hits in hits_of(texts, LexiconAutomaton(stems))]
    weights, bias = linear.fit_hinge(rows, np.where(toxic, 1.0, -1.0), 2 * len(stems), cost=10.0)
    margins = np.array([weights[i] @ v + bias for i, v in rows])
    slope, offset = linear.fit_sigmoid(margins, toxic)
    return {"stems": stems, "weights": weights.tolist(), "bias": float(bias), "slope": slope, "offset": offset}


def fit(sample: DataFrame) -> dict:
    """Learns from a bounded sample (doc_id, text, label) in one executor task."""

    def fit_table(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return pa.table({"model": [json.dumps(fit_texts(table["text"].to_pylist(), table["label"].to_numpy() == 1))]})

    found = sample.groupBy(F.lit(0).alias("all_rows")).applyInArrow(fit_table, "model string").first()
    return json.loads(found.model) if found else fit_texts([], np.zeros(0, bool))


def toxicity_score(text: Column, model: dict) -> Column:
    """Probability that a text is toxic, as a column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        automaton, weights = LexiconAutomaton(model["stems"]), np.array(model["weights"])
        margins = np.full(len(texts), model["bias"])
        for start in range(0, len(texts), 1000):
            for i, hits in enumerate(hits_of(texts[start : start + 1000].to_pylist(), automaton), start):
                if hits:
                    features, values = as_row(hits)
                    margins[i] += weights[features] @ values
        return pa.array(linear.probability(margins, model["slope"], model["offset"]))

    return score(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document, learned outside the held-out fold."""
    docs, fold = documents(spark, folder), fold_of(F.col("doc_id"), FOLDS)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold != HELD_OUT)
    model = fit(training_sample(docs, labels, "toxic", MAX_ROWS))
    scored = docs.select("doc_id", (fold == HELD_OUT).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
