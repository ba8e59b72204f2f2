"""Token ids of a corpus as binary files with compressed document boundaries.

A file holds the ids of many documents, one after another, as 16-bit numbers (32-bit
for vocabularies beyond 65,536), so a training job can map it into memory and cut samples anywhere. Where documents
end and which doc_ids they have are two rising sequences, each kept in Elias-Fano
form: the lower bits of all values packed side by side, the upper bits as gaps in a
string of bits. That takes about two bits a value more than the lower bits, where a
plain table takes 64. Positions of every ``SAMPLED``-th set bit let ``select`` find one
value without reading those before it.

Layout; the header's numbers are big-endian, so that SQL can read them, all others little-endian::

    magic (8 bytes) | documents, documents without an id, ids, bytes of an id, bytes of ends, bytes of doc_ids (6 x 64 bits)
    ends in Elias-Fano form | doc_ids in Elias-Fano form | padding to 4 bytes | ids | line feed

Files follow one another in ascending doc_id order, as do the documents in them.
They are written and read by Spark's own sources, so they can lie in any store that
Spark reaches, and a lost executor repeats its own files alone. A table beside them
says at which document and id of the whole corpus each file starts.

Odd input: a null or empty text has only the end id. Documents without a doc_id come
first; rows that share a doc_id follow one another in an order fixed by their texts.
Repeated rows are written as often as they occur. A document longer than
``IDS_PER_FILE`` has a file of its own. Without documents there are no files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_folder
from .bpe import pieces_of, read_tokenizer, tokenizer_of
from .texts import documents

END_ID = 1
#: A file ends after the document that brings it to this many ids (32 MB).
IDS_PER_FILE = 1 << 24
DOCUMENTS_AT_ONCE = 1000
SAMPLED = 512
MAGIC = b"TOKENS01"
HEADER = len(MAGIC) + 6 * 8
#: Distinct words whose ids a worker process remembers before it forgets half of them (about 200 MB).
KNOWN_WORDS = 1_000_000
WORDS_AT_ONCE = 2000
TEXTS_AT_ONCE = 100
WORD_END = "</w>"
PUNCTUATION = b".,;:!?"


def _packed_bits(values: np.ndarray, width: int) -> bytes:
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


class EliasFano:
    """A rising sequence of unsigned 64-bit numbers in near-minimal space.

    Parts in order: count, first value, width of the lower bits and length of the upper
    bits in bytes (4 x 64 bits), positions of sampled set bits (32 bits each), lower bits, upper bits.
    """

    def __init__(self, data: memoryview | bytes):
        count, self.first, width, upper = np.frombuffer(data, np.uint64, 4)
        self.count, self.width = int(count), int(width)
        samples = -(-self.count // SAMPLED)
        self.samples = np.frombuffer(data, np.uint32, samples, 32)
        lower = 32 + 4 * samples
        self.lower = np.frombuffer(data, np.uint8, -(-self.count * self.width // 8), lower)
        self.upper = np.frombuffer(data, np.uint8, int(upper), lower + len(self.lower))

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        first = values[0] if len(values) else np.uint64(0)
        values = values - first
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1) if len(values) else 0
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        upper = np.zeros(int(ones[-1]) + 1 if len(values) else 0, np.uint8)
        upper[ones] = 1
        upper = np.packbits(upper, bitorder="little").tobytes()
        head = np.array([len(values), first, width, len(upper)], np.uint64).tobytes()
        return head + ones[::SAMPLED].astype(np.uint32).tobytes() + _packed_bits(values, width) + upper

    def _joined(self, numbers: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """The values whose numbers and set bits are given."""
        upper = (ones - numbers).astype(np.uint64) << np.uint64(self.width)
        if not self.width:
            return self.first + upper
        spots = numbers[:, None] * self.width + np.arange(self.width)
        bits = (self.lower[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1
        return self.first + upper + (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def select(self, number: int) -> int:
        """One value of the sequence, by its number from 0."""
        block, rest = divmod(number, SAMPLED)
        start = int(self.samples[block])
        at = start >> 3
        bits = np.unpackbits(self.upper[at : at + 1], bitorder="little")
        bits[: start & 7] = 0
        base, found = at * 8, np.flatnonzero(bits)
        while rest >= len(found):
            rest -= len(found)
            base, at = base + len(bits), at + len(bits) // 8
            bits = np.unpackbits(self.upper[at : at + SAMPLED // 8], bitorder="little")
            found = np.flatnonzero(bits)
        return int(self._joined(np.array([number]), np.array([base + found[rest]]))[0])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))
        return self._joined(np.arange(self.count), ones)


def _order_of(doc_ids: np.ndarray) -> np.ndarray:
    """Signed ids as unsigned numbers in the same order."""
    return doc_ids.view(np.uint64) ^ np.uint64(1 << 63)


class TokenFile:
    """One file's documents: their number, doc_ids and ids."""

    def __init__(self, data: pa.Buffer | bytes):
        data = memoryview(data)
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        counts = np.frombuffer(data, ">u8", 6, len(MAGIC)).astype(np.int64).tolist()
        self.n_documents, self.n_unnamed, self.n_ids, width, ends, names = counts
        self.ends = EliasFano(data[HEADER : HEADER + ends])
        self.names = EliasFano(data[HEADER + ends : HEADER + ends + names])
        self.ids = np.frombuffer(data, f"<u{width}", self.n_ids, -(-(HEADER + ends + names) // 4) * 4)

    @staticmethod
    def encode(doc_ids: list[int | None], chunks: list[bytes], width: int) -> bytes:
        named = np.array([i for i in doc_ids if i is not None], np.int64)
        lengths = np.cumsum([len(c) // width for c in chunks]).astype(np.uint64)
        ends, names = EliasFano.encode(lengths), EliasFano.encode(_order_of(named))
        counts = np.array([len(doc_ids), len(doc_ids) - len(named), lengths[-1], width, len(ends), len(names)], ">u8")
        head = MAGIC + counts.tobytes() + ends + names
        return b"".join([head, bytes(-len(head) % 4), *chunks])

    def doc_ids(self) -> list[int | None]:
        named = (self.names.values() ^ np.uint64(1 << 63)).view(np.int64)
        return [None] * self.n_unnamed + named.tolist()

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, by its number in the file from 0."""
        start = self.ends.select(number - 1) if number else 0
        return self.ids[start : self.ends.select(number)]


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Gives what the tokenizers library gives for a whole text if no merge of the
    vocabulary crosses white space, letters and other characters of a word are
    encoded apart, and the last piece of each such part ends in ``WORD_END``.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known = tokenizer_of(definition), {}
        self.is_last = np.array([piece.endswith(WORD_END) for piece in pieces_of(definition).to_pylist()])
        #: Bytes of an id.
        self.width = 2 if len(self.is_last) <= 1 << 16 else 4

    def _ids(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of any words, one by one."""
        for found in self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False):
            yield np.array(found.ids, f"<u{self.width}").tobytes()

    def _ids_of_letters(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of words of letters, encoded as one text and parted after each word's last piece."""
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, f"<u{self.width}")
        ends = (np.flatnonzero(self.is_last[ids]) + 1) * self.width
        if len(ends) != len(words):
            yield from self._ids(words)
            return
        ids, start = ids.tobytes(), 0
        for end in ends.tolist():
            yield ids[start:end]
            start = end

    def learn(self, words: list[bytes]) -> None:
        """Adds new words, those of letters and final punctuation by their two parts."""
        parts, others = {}, set()
        for word in words:
            letters = word.lower().rstrip(PUNCTUATION)
            if letters and letters.decode().isalpha():
                parts[word] = letters, word[len(letters) :]
                others.add(word[len(letters) :])
            else:
                others.add(word)
        for new, encode in (({letters for letters, _ in parts.values()}, self._ids_of_letters), (others, self._ids)):
            new = [word for word in new if word not in self.known]
            for start in range(0, len(new), WORDS_AT_ONCE):
                some = new[start : start + WORDS_AT_ONCE]
                self.known.update(zip(some, encode(some)))
        self.known.update((word, self.known[letters] + self.known[rest]) for word, (letters, rest) in parts.items())

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """For each text the bytes of its ids and of the end id."""
        end = np.array([end_id], f"<u{self.width}").tobytes()
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = [(text or "").encode() for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
            # Lower case makes fewer words, but may turn other text into a special token.
            some = [(text if b"<|" in text else text.lower()).split() for text in some]
            if len(self.known) > KNOWN_WORDS:
                # Common words come first in any text, so the older half is worth more.
                self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
            self.learn([word for word in set().union(*some) if word not in self.known])
            for words in some:
                yield b"".join([*map(self.known.__getitem__, words), end])


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder that the tasks of a worker process share, with the words it knows."""
    return WordEncoder(definition)


def file_order() -> tuple[Column, Column]:
    """The numbers by which written files follow one another, from their names."""
    return tuple(F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("int").alias(name) for i, name in ((1, "part"), (2, "number")))


def header_field(number: int) -> Column:
    """One number of a file's header, read without Python."""
    return F.conv(F.hex(F.substring("content", len(MAGIC) + 1 + 8 * number, 8)), 16, 10).cast("long")


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID, ids_per_file: int = IDS_PER_FILE) -> None:
    """Writes the ids of ``doc_id`` and ``text`` below a new folder: the files and the table of their starts."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, chunks, size = encoder_of(definition), [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"], end_id)):
                doc_ids.append(doc_id)
                chunks.append(ids)
                size += len(ids) // encoder.width
                if size >= ids_per_file:
                    yield pa.RecordBatch.from_pydict({"content": [TokenFile.encode(doc_ids, chunks, encoder.width)]})
                    doc_ids, chunks, size = [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_pydict({"content": [TokenFile.encode(doc_ids, chunks, encoder.width)]})

    # The text's hash is part of the order, so that rows sharing a doc_id can be parted too.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    content = ordered.mapInArrow(files, "content binary")
    # Spark's text writer puts the bytes of a string into the file as they are, with a line feed after each row.
    content.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{path}/files")
    heads = spark.read.format("binaryFile").load(f"{path}/files").where(F.length("content") > 0)
    heads = heads.select(*file_order(), header_field(0).alias("n_documents"), header_field(2).alias("n_ids"))
    # One row for each file, however many documents it holds.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = [F.coalesce(F.sum(n).over(before), F.lit(0)).alias(name) for n, name in (("n_documents", "first_document"), ("n_ids", "first_id"))]
    heads.select("part", "number", *starts, "n_documents", "n_ids").write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and token_ids.

    The checksum is that of the ids as little-endian 32-bit numbers. The ids themselves may be left out.
    """

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(batch["part"].to_pylist(), batch["number"].to_pylist(), batch["content"]):
                file = TokenFile(content.as_buffer())
                bounds = np.append(0, file.ends.values().astype(np.int64))
                doc_ids = file.doc_ids()
                for i in range(0, file.n_documents, DOCUMENTS_AT_ONCE):
                    some = bounds[i : i + DOCUMENTS_AT_ONCE + 1]
                    n, ids = len(some) - 1, file.ids[some[0] : some[-1]].astype("<u4")
                    some, first = some - some[0], some[0]
                    columns = {
                        "part": pa.array([part] * n, pa.int32()),
                        "number": pa.array([number] * n, pa.int32()),
                        "doc_id": pa.array(doc_ids[i : i + n], pa.int64()),
                        "start": first + some[:-1],
                        "n_tokens": np.diff(some),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(some[:-1], some[1:])], pa.int64()),
                    }
                    if with_ids:
                        columns["token_ids"] = pa.ListArray.from_arrays(some.astype(np.int32), ids.view(np.int32))
                    yield pa.RecordBatch.from_pydict(columns)

    files = spark.read.format("binaryFile").load(f"{path}/files").where(F.length("content") > 0).select(*file_order(), "content")
    schema = "part int, number int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids
    found = files.mapInArrow(documents_of, schema)
    # 16 bytes for each file: 25 MB for the files of 100 TB.
    starts = F.broadcast(spark.read.parquet(f"{path}/starts").select("part", "number", "first_id"))
    return found.join(starts, ["part", "number"]).withColumn("start", F.col("first_id") + F.col("start")).drop("part", "number", "first_id")


def digest_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents' ids to files and returns start, length and checksum of every document found there."""
    path = new_run_folder(spark, "token-files")
    write_token_files(documents(spark, folder), read_tokenizer(), path)
    return read_token_files(spark, path, with_ids=False)
