"""Token counts against the tokenizer itself."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tallyspark.llm.token_counts import TokenCounter, count_tokens

ODD = [
    None, "", "  ", "aaa aaaaaaaaaaaa", "a\x1cb c  x y", "ÉCOLE É İstanbul ΣΑΣ ſ ﬁ", "\x00\x01", "漢字漢字 ไทย हिन्दी 👩‍👩‍👧",
    "<|endoftext|>x<|startoftext|><|ENDOFTEXT|> <|endoftext |>", "don't DON'T we'll''s", "-" * 1000, "1234567890 ½²", "á ́e",
    "ab" * 3000, "﻿x​", "x", "x", "word " * 50_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def test_counts_equal_the_tokenizer(spark, tokenizer):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab -'.1éA<|") for _ in range(60)) for _ in range(2000)]
    texts += ["".join(chr(rng.randrange(1, 0xD7FF)) for _ in range(500)) for _ in range(20)]
    want = [len(e.ids) for e in Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    table = spark.createDataFrame(list(enumerate(texts)), "count int, text string")
    found = dict(table.select("count", count_tokens("text", tokenizer)).collect())
    assert [found[i] for i in range(len(texts))] == want
    assert table.limit(0).select(count_tokens("text", tokenizer)).collect() == []


def test_words_are_forgotten_and_counted_again(tokenizer, monkeypatch):
    monkeypatch.setattr("tallyspark.llm.token_counts.REMEMBERED", 3)
    counter = TokenCounter(tokenizer)
    assert [counter.count([t]) for t in (b"one two three four", b"one five", b"one two")] == [[4], [2], [2]]


def test_other_tokenizers_are_refused(tokenizer):
    spec = json.loads(tokenizer)
    with pytest.raises(ValueError):
        TokenCounter(json.dumps(spec | {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}}))
    with pytest.raises(ValueError):
        TokenCounter(json.dumps(spec | {"model": spec["model"] | {"ignore_merges": True}}))
