"""BPE encoding and decoding of a corpus through a table of distinct words.

No merge of the vocabulary crosses white space, so a text's tokens are those of
its words in order. Documents are dealt into blocks; each block lists its
distinct words, every distinct word of the corpus is encoded once, and the ids go
back to the blocks, where they are put in the words' positions. Word lists travel
packed: one row per block and word bucket. Documents travel once, compressed.

Decoding joins ids with the vocabulary's pieces by position in the piece table,
whose size is that of the vocabulary.

The tokenizer's definition is read by the driver and sent along, so executors
need no file; those that decode get the pieces alone. It must split at white space and have no decoder step.

Odd input: null, empty and blank texts have no tokens and decode to an empty
text; strings of special tokens inside a text become those tokens; repeated rows
are encoded like any others; a word of any length is one word.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import documents

VOCABULARY = "word_bpe_49k.json"
ROWS_AT_ONCE = 500
WORDS_AT_ONCE = 2000


def read_tokenizer(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer's JSON definition; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer_of(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces_of(definition: str) -> pa.Array:
    """The vocabulary's piece for every id."""
    tokenizer = tokenizer_of(definition)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))], pa.large_string())


def word_lists(texts: Iterator[bytes], buckets: int) -> dict[int, list[bytes]]:
    """The distinct words of some texts in order, dealt into buckets by their bytes."""
    distinct: set[bytes] = set()
    for text in texts:
        distinct.update(text.split())
    lists: dict[int, list[bytes]] = {}
    for word in sorted(distinct):
        lists.setdefault(zlib.crc32(word) % buckets, []).append(word)
    return lists


def unpacked(texts: pa.ChunkedArray) -> Iterator[bytes]:
    inflate = zstandard.ZstdDecompressor()
    for packed in texts.to_pylist():
        yield inflate.decompress(packed)


@F.arrow_udf(T.BinaryType())
def packed_text(texts: pa.Array) -> pa.Array:
    deflate = zstandard.ZstdCompressor(3)
    return pa.array([deflate.compress((text or "").encode()) for text in texts.to_pylist()], pa.binary())


def encode(docs: DataFrame, definition: str, text: str = "text", results: str = "token_ids array<int>",
           results_of: Callable[[pa.ListArray], list] = lambda ids: [ids]) -> DataFrame:
    """The documents with ``token_ids`` (array of int) in place of the text column.

    If only something made from the ids is wanted, ``results_of`` gives it for a list of rows, as the
    columns that ``results`` names: the ids then needn't pass through Spark to further Python workers.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    made = T.StructType.fromDDL(results)
    others = [c for c in docs.columns if c != text and c not in made.names]
    kept = T.StructType([docs.schema[c] for c in others])
    blocks = docs.select(
        F.pmod(F.xxhash64(*others, text), F.lit(3 * parts)).alias("block_of_texts"),
        F.struct(*others).alias("others") if others else F.lit(None).cast("int").alias("others"),
        packed_text(text).alias("packed"),
    ).repartition("block_of_texts")

    def list_words(table: pa.Table) -> pa.Table:
        lists = word_lists(unpacked(table["packed"]), parts)
        deflate = zstandard.ZstdCompressor(3)
        return pa.table(
            {
                "block_of_texts": pa.array([table["block_of_texts"][0].as_py()] * len(lists), pa.int64()),
                "bucket": pa.array(list(lists), pa.int32()),
                "words": pa.array([deflate.compress(b"\n".join(words)) for words in lists.values()], pa.binary()),
            }
        )

    def encode_words(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, bucket = tokenizer_of(definition), {}, None
        deflate, inflate = zstandard.ZstdCompressor(3), zstandard.ZstdDecompressor()
        for table in tables:
            coded = []
            for of, packed in zip(table["bucket"].to_pylist(), table["words"]):
                if of != bucket:
                    known, bucket = {}, of
                words = inflate.decompress(packed.as_py()).split(b"\n")
                new = [word for word in words if word not in known]
                for start in range(0, len(new), WORDS_AT_ONCE):
                    some = new[start : start + WORDS_AT_ONCE]
                    for word, found in zip(some, tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                        known[word] = np.array(found.ids, np.int32).tobytes()
                ids = [known[word] for word in words]
                lengths = np.array([len(x) // 4 for x in ids], np.int32)
                coded.append(deflate.compress(lengths.tobytes() + b"".join(ids)))
            yield pa.RecordBatch.from_arrays([table["block_of_texts"], table["bucket"], pa.array(coded, pa.binary())], ["block_of_texts", "bucket", "ids"])

    def place_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
        inflate = zstandard.ZstdDecompressor()
        lists, index, lengths, tokens = word_lists(unpacked(texts["packed"]), parts), {}, [], []
        for bucket, coded in zip(words["bucket"].to_pylist(), words["ids"].to_pylist()):
            listed = lists.pop(bucket)
            index.update(zip(listed, range(len(index), len(index) + len(listed))))
            coded = np.frombuffer(inflate.decompress(coded), np.int32)
            lengths.append(coded[: len(listed)])
            tokens.append(coded[len(listed) :])
        lengths = np.concatenate(lengths or [np.zeros(0, np.int32)]).astype(np.int64)
        tokens = np.concatenate(tokens or [np.zeros(0, np.int32)])
        starts = np.cumsum(lengths) - lengths
        chunks = []
        for packed in texts["packed"].to_pylist():
            spots = np.array([index[word] for word in inflate.decompress(packed).split()], np.int64)
            here = lengths[spots]
            ends = np.cumsum(here)
            chunks.append(tokens[np.repeat(starts[spots] - ends + here, here) + np.arange(ends[-1] if len(ends) else 0)])
        offsets = np.concatenate([[0], np.cumsum([len(c) for c in chunks])]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(chunks), pa.int32()))
        return pa.table([texts["others"], *results_of(ids)], ["others", *made.names])

    coded = (
        blocks.groupBy("block_of_texts")
        .applyInArrow(list_words, "block_of_texts long, bucket int, words binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(encode_words, "block_of_texts long, bucket int, ids binary")
    )
    schema = T.StructType([T.StructField("others", kept if others else T.IntegerType()), *made])
    placed = blocks.groupBy("block_of_texts").cogroup(coded.groupBy("block_of_texts")).applyInArrow(place_ids, schema)
    return placed.select(*[F.col("others")[c].alias(c) for c in others], *made.names)


def joined(rows: pa.ListArray, strings_of: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """For every list of ids their strings, joined by single spaces; some rows at a time, to bound memory."""
    for start in range(0, len(rows), ROWS_AT_ONCE):
        some = rows.slice(start, ROWS_AT_ONCE)
        offsets = pc.subtract(some.offsets, some.offsets[0]).cast(pa.int64())
        lists = pa.LargeListArray.from_arrays(offsets, strings_of(some.flatten()).cast(pa.large_string()))
        yield pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def decoded(ids: Column, definition: str) -> Column:
    """The text of a column of ids: the vocabulary's pieces joined by single spaces."""
    pieces = pieces_of(definition)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *joined(rows, pieces.take)])

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def digest_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    definition = read_tokenizer()
    pieces = pieces_of(definition)

    def digests(rows: pa.ListArray, strings_of: Callable[[pa.Array], pa.Array]) -> pa.Array:
        return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for some in joined(rows, strings_of) for text in some], pa.string())

    def results_of(rows: pa.ListArray) -> list[pa.Array]:
        lengths = rows.value_lengths().cast(pa.int64())
        return [lengths, digests(rows, lambda ids: ids.cast(pa.string())), digests(rows, pieces.take)]

    results = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode(documents(spark, folder).select("doc_id", "text"), definition, results=results, results_of=results_of)
