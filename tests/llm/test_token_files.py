"""Token files against the tokenizers library and plain sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from estatepulse.llm import bpe, token_files

SEQUENCES = [
    [],
    [0],
    [5, 5, 5],
    [2**64 - 1],
    [0, 2**64 - 1],
    sorted(np.random.default_rng(1).integers(0, 10**6, 5000).tolist()),
    sorted([7] * 1500 + [10**12, 10**12 + 1]),
    list(range(10**15, 10**15 + 3000)),
]


@pytest.mark.parametrize("values", SEQUENCES, ids=range(len(SEQUENCES)))
def test_sequences_come_back(values):
    packed = token_files.EliasFano.encode(np.array(values, np.uint64))
    found = token_files.EliasFano(packed)
    assert found.values().tolist() == values
    assert [found.select(i) for i in range(0, len(values), 7)] == values[::7]


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(2).integers(1, 2000, 20_000)).astype(np.uint64)
    assert len(token_files.EliasFano.encode(ends)) * 8 < 13 * len(ends)


def wanted_documents(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return [(i, tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]) for i, text in texts]


@pytest.mark.parametrize("ids_per_file", [300, token_files.IDS_PER_FILE])
def test_files_give_every_document_back_in_order(spark, docs, texts, tmp_path, ids_per_file):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, bpe.read_tokenizer(), path, ids_per_file=ids_per_file)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    got = [(r.doc_id, r.token_ids) for r in rows]
    wanted = wanted_documents(texts)
    assert sorted(got, key=str) == sorted(wanted, key=str)
    places = [(i is not None, i or 0) for i, _ in got]
    assert places == sorted(places)
    assert [r.n_tokens for r in rows] == [len(ids) for _, ids in got]
    assert [r.start for r in rows] == np.cumsum([0] + [len(ids) for _, ids in got])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in rows)


def test_words_are_encoded_as_the_library_encodes_texts():
    odd = ["It's THE end. The end?!", "ΣΑΣ. σας Σ", "a<|endoftext|>b <|ENDOFTEXT|> A<|endoftext|>.", "x'll. Don't, I'D", "e\u0301t\u00c9. E\u0301", "...", "a.b. c1. 1. ½", "漢字。 ﬁn. İI.", "\x1cA.\x85b"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    encoder = token_files.WordEncoder(bpe.read_tokenizer())
    for _ in range(2):
        found = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(odd), 7)]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in odd]


def test_one_document_is_read_alone():
    chunks = [np.arange(n, dtype="<u4").tobytes() for n in (3, 1, 0, 2000)]
    file = token_files.TokenFile(token_files.TokenFile.encode([None, -4, 9, 2**40], chunks, 4))
    assert file.doc_ids() == [None, -4, 9, 2**40]
    assert [len(file.document(i)) for i in range(4)] == [3, 1, 0, 2000]
    assert file.document(3)[-1] == 1999


def test_no_documents_give_no_rows(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, bpe.read_tokenizer(), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
