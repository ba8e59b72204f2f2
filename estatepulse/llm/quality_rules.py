"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule compares a ratio of text measures with a bound. The measures (length,
symbols, stop words, repeated lines and repeated three-word windows) and all
rules are built-in column expressions in a single pass over the documents,
without shuffles or user functions.

Odd input: a null, empty or blank text has no words, fails the base rules and is
not kept. Repeated rows are judged one by one, each with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import SEPARATORS, documents, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "a", "and", "are", "as", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "und", "von", "zu",
    "dans", "de", "des", "est", "et", "la", "le", "les", "par", "pour", "que", "un", "une",
    "al", "con", "del", "el", "en", "los", "no", "por", "se", "su", "y",
]


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``part`` is outside ``low`` to ``high`` times its ``whole``."""

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        whole = F.col(self.whole) if self.whole else F.lit(1)
        tests = []
        if self.low is not None:
            tests.append(F.col(self.part) < whole * self.low)
        if self.high is not None:
            tests.append(F.col(self.part) > whole * self.high)
        return tests[0] if len(tests) == 1 else tests[0] | tests[1]


BASE_RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
)


def with_measures(docs: DataFrame, text: str = "text", window: int = 3) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_stop_words, n_lines, n_dup_lines and n_repeat_words.

    Repeated windows are found by sorting (hash, position) pairs, which puts equal
    windows side by side. Their positions, back in order, each add the words that
    the next repeated window doesn't cover. The steps are separate projections, so
    every array is computed once per text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<int>")
    words, ordered, spots = (F.col(c) for c in ("_words", "_ordered", "_spots"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SEPARATORS)) != "")
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(none)
    hashed = F.transform(
        starts, lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(window)]).alias("h"), i.alias("i"))
    )
    repeated = F.transform(
        ordered,
        lambda w, k: F.when((w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"]), w["i"]),
    )
    steps = F.transform(spots, lambda i, k: F.least(F.coalesce(F.get(spots, k + 1) - i, F.lit(window)), F.lit(window)))
    return (
        docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("long"),
                "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_ordered": F.sort_array(hashed),
            }
        )
        .withColumn("_spots", F.sort_array(F.array_compact(repeated)))
        .withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step))
        .drop("_words", "_lines", "_ordered", "_spots")
    )


def any_broken(rules: tuple[Rule, ...]) -> Column:
    """True where at least one rule of the table rejects the text."""
    broken = F.lit(False)
    for rule in rules:
        broken = broken | rule.broken()
    return broken


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the default rule table for every document."""
    measured = with_measures(documents(spark, folder).select("doc_id", "text")).withColumn("base_failed", any_broken(BASE_RULES))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~any_broken(RULES)).alias("kept"),
        *[rule.broken().alias(rule.name) for rule in RULES],
    )
