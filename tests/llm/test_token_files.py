"""Packed token ids: exact round trips, random access and files in document order."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tallyspark.llm import token_files
from tallyspark.session import work_folder


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_pack_and_random_access(bits):
    rng = np.random.default_rng(bits)
    ids = [rng.integers(0, 1 << bits, n).astype(np.uint32) for n in (0, 1, 63, 5000, 9000)]
    file = token_files.TokenFile(token_files.file_bytes([5, None, -7, 8, 9], ids, 1 << bits))
    assert file.bits == bits and file.doc_ids == [5, None, -7, 8, 9]
    for i, own in enumerate(ids):
        assert (file.document(i) == own).all() and len(file.document(i)) == len(own)
    every = np.concatenate(ids)
    for a, b in ((0, 1), (4095, 4097), (4096, 8192), (9999, len(every)), (7, 7)):
        assert (file.ids(a, b) == every[a:b]).all()
    assert token_files.TokenFile(token_files.file_bytes([], [], 10)).n_ids == 0


TEXTS = [
    "", " ", "a", " a", "a  b", "a \n b\n\n c ", "it's. don't!!  x", "tab\t\tx \u00a0y\u2003 z", "\x1c \x85 a", "<|endoftext|> a<|endoftext|>",
    "word, word. word### WORD!! é, ²x x² ½.", "a.b a.'s 's' s'", "x " * 3000, "\n\nline\nbreak", "漢字 かな. ☃ ",
]


def test_word_by_word_encoding_equals_that_of_whole_texts(tokenizer_json, monkeypatch):
    whole, encoder = Tokenizer.from_str(tokenizer_json), token_files.Encoder(tokenizer_json)
    assert encoder.by_word
    want = [whole.encode(t, add_special_tokens=False).ids for t in TEXTS]
    assert [e.tolist() for e in encoder.encode(TEXTS)] == want
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    assert [encoder.encode([t])[0].tolist() for t in TEXTS] == want


def test_documents_encode_like_whole_texts(tokenizer_json, sf0001):
    texts = [t or "" for t in pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()]
    whole = Tokenizer.from_str(tokenizer_json).encode_batch(texts, add_special_tokens=False)
    assert [e.tolist() for e in token_files.Encoder(tokenizer_json).encode(texts)] == [e.ids for e in whole]


def test_files_hold_all_documents_in_order(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 300)
    rows = [(i * 7 % 200, f"text number {i} " * (i % 9)) for i in range(200)] + [(3, None), (3, "a"), (None, "b"), (150, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    folder = work_folder(spark, "token-files-test", fresh=True)
    files = token_files.write_token_files(docs, folder, tokenizer_json, 50_257)
    assert files.count() > 5
    found = token_files.read_token_files(files, folder).orderBy("start").collect()
    whole, start = Tokenizer.from_str(tokenizer_json), 0
    digest = lambda t: 42 if t is None else (xxhash.xxh64(t.encode(), seed=42).intdigest() + (1 << 63)) % (1 << 64) - (1 << 63)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(r[1])))
    for row, (name, text) in zip(found, want, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.ids) == (name, start, ids)
        start += len(ids)


def test_no_documents(spark, tokenizer_json):
    folder = work_folder(spark, "token-files-test", fresh=True)
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_json, 50_257)
    assert token_files.read_token_files(files, folder).collect() == []
