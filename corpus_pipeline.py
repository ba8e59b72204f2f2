"""From raw documents to training tokens, one stored stage after another.

Each stage takes the documents that the one before kept and returns a table that
is written as Parquet and read again, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatepulse.llm import bpe, decontamination, line_dedup, quality_classifier, simhash
from estatepulse.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(spark, docs, folder)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return line_dedup.drop_repeated_lines(spark, docs, folder)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_one_of_each_group(spark, docs, folder)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_leaking(spark, docs, folder)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts, with the text they decode to."""
    definition = bpe.read_tokenizer()
    coded = bpe.encode(docs, definition)
    return coded.withColumn("decoded_text", bpe.decoded(coded["token_ids"], definition))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_of_benchmark),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
