"""Text quality classifier: naive Bayes features in a linear hinge-loss model.

Every text becomes the set of its hashed byte n-grams, plus a mark for every n
up to 32 for which some word is repeated n times running. Each indicator is scaled by the log ratio of its
smoothed frequencies in good and poor training texts; a linear hinge-loss model
is fitted on the scaled indicators by dual coordinate descent and its margins
are calibrated to probabilities on a part of the sample kept out of the fit.

The fit uses a sample of at most ``max_rows`` labelled documents, picked by a
hash of the identifier, so it takes one task whatever the corpus size. Scoring
runs over whole texts on every executor.

Odd input: null and empty texts are scored like a text without n-grams; label
rows with a null, and documents labelled both ways, are not learned from; with
labels of one class only, or none, every score is that class's share (or 0.5).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import linear
from .texts import documents, fold_of, hashed_words, utf8_column

BITS = 18
ORDERS = (2, 3, 4)
MAX_ROWS = 12_000
THRESHOLD = 0.3
FOLDS = 5


class Indicators:
    """Hashed n-gram indicators of single texts; keeps one scratch array for finding repeats."""

    def __init__(self, bits: int = BITS, orders: tuple[int, ...] = ORDERS):
        self.bits, self.orders = bits, orders
        self.seen = np.zeros(1 << bits, np.int64)

    def __call__(self, text: np.ndarray) -> np.ndarray:
        """Indices of the n-grams present in the text's bytes, each once."""
        padded = np.concatenate([[32], text, [32]]).astype(np.uint64)
        found = []
        for n in self.orders:
            count = len(padded) - n + 1
            if count <= 0:
                continue
            code = np.full(count, n, np.uint64)
            for k in range(n):
                code = code * np.uint64(257) + padded[k : k + count]
            found.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits))
        words = hashed_words(text, np.array([0, len(text)]))[0]
        changes = np.flatnonzero(np.append(words[1:] != words[:-1], True))
        longest = int(np.diff(changes, prepend=-1).max()) if len(words) else 0
        found.append(np.arange(2, min(longest, 32) + 1, dtype=np.uint64))
        grams = np.concatenate(found).astype(np.int64)
        place = np.arange(len(grams))
        self.seen[grams] = place
        return grams[self.seen[grams] == place]


@dataclass
class QualityModel:
    """Weights already multiplied by the log-count ratios, and the ratios for the length norm."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8_column(texts)
        indicators = Indicators(int(len(self.weights)).bit_length() - 1)
        out = np.empty(len(texts))
        for i in range(len(texts)):
            grams = indicators(data[offsets[i] : offsets[i + 1]])
            norm = np.sqrt(np.square(self.ratios[grams], dtype=np.float64).sum())
            out[i] = self.weights[grams].sum(dtype=np.float64) / max(norm, 1e-9) + self.bias
        return out


def fit_texts(texts: pa.Array, good: np.ndarray, bits: int = BITS) -> QualityModel:
    """Fits the model on a sample held in memory; every fifth row only calibrates."""
    width = 1 << bits
    data, offsets = utf8_column(texts)
    indicators = Indicators(bits)
    rows = [indicators(data[offsets[i] : offsets[i + 1]]).astype(np.int32) for i in range(len(texts))]
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        zero = np.zeros(width, np.float32)
        return QualityModel(zero, zero, 0.0, 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    calibrating = np.arange(len(rows)) % 5 == 4
    if len(set(good[calibrating])) < 2 or len(set(good[~calibrating])) < 2:
        calibrating[:] = False
    counts = np.ones((2, width))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = []
    for row in rows:
        values = ratios[row]
        scaled.append((row, values / max(np.linalg.norm(values), 1e-9)))
    fitted = np.flatnonzero(~calibrating)
    weights, bias = linear.fit_hinge([scaled[i] for i in fitted], np.where(good[fitted], 1.0, -1.0), width)
    held = np.flatnonzero(calibrating) if calibrating.any() else fitted
    margins = np.array([weights[scaled[i][0]] @ scaled[i][1] + bias for i in held])
    slope, offset = linear.fit_sigmoid(margins, good[held])
    return QualityModel((weights * ratios).astype(np.float32), ratios.astype(np.float32), bias, slope, offset)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents, picked by a hash of the identifier.

    Only the picked identifiers are broadcast, so the documents aren't shuffled.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("int").alias("label"))
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def fit(sample: DataFrame) -> QualityModel:
    """Fits the model in one executor task over a bounded sample (see :func:`training_sample`)."""

    def fit_table(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        good = table["label"].to_numpy() == 1
        model = fit_texts(table["text"].combine_chunks(), good)
        return pa.table(
            {
                "weights": pa.array([model.weights.tobytes()], pa.binary()),
                "ratios": pa.array([model.ratios.tobytes()], pa.binary()),
                "scale": pa.array([[model.bias, model.slope, model.offset]], pa.list_(pa.float64())),
            }
        )

    found = (
        sample.groupBy(F.lit(0).alias("all_rows"))
        .applyInArrow(fit_table, "weights binary, ratios binary, scale array<double>")
        .collect()
    )
    if not found:
        return fit_texts(pa.array([], pa.string()), np.zeros(0, bool))
    row = found[0]
    return QualityModel(np.frombuffer(row.weights, np.float32), np.frombuffer(row.ratios, np.float32), *row.scale)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good, as a column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(linear.probability(model.margins(texts), model.slope, model.offset))

    return score(text)


def learned_from_folds(spark: SparkSession, folder: str) -> QualityModel:
    """The model learned from every labelled document outside the held-out fold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold_of(F.col("doc_id"), FOLDS) != 0)
    return fit(training_sample(documents(spark, folder), labels, "quality"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, one row per input row."""
    model = learned_from_folds(spark, folder)
    scored = documents(spark, folder).select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged."""
    model = learned_from_folds(spark, folder)
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)
