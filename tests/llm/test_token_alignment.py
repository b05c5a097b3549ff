"""Aligned tokens against walking through both lists of tokens, and counts against all pairs."""

import functools
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyspark.llm import token_alignment
from tallyspark.llm.token_alignment import Aligner, Alignment, byte_alphabet

ODD = [
    None, "", " ", "  ", "\n", " x", "x ", "  x  y", "x \n y", "x\n  y", "a\x1cb  x y", "ÉCOLE É  İstanbul", "a▁b", "▁", "\x00",
    "<|endoftext|>x<s> </s>", "漢字漢字 ไทย हिन्दी 👩‍👩‍👧", "don't DON'T", "-" * 700, "ab" * 900, "1234567890 ½²", "x", "x",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@functools.cache
def loaded(files):
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    return a, b, {i: t for t, i in a.get_vocab().items()}


def slow_groups(text, files):
    """Groups of a text as lists of ids, by walking through both tokenizers' tokens."""
    (a, b, names), alphabet = loaded(files), byte_alphabet()
    spelt = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
    left = [(i, bytes(map(alphabet.get, names[i]))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, spelt(b.id_to_piece(i))) for i in b.encode(text)]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (left, right)):
        return []
    ends = []
    for side in (left, right):
        ends.append({sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))})
    groups, cuts = [], sorted(ends[0] & ends[1])
    for start, end in zip([0, *cuts], cuts, strict=False):
        group = []
        for side in (left, right):
            at, own = 0, []
            for i, t in side:
                at += len(t)
                if start < at <= end:
                    own.append(i)
            group.append(own)
        groups.append(group)
    return groups


def want(texts, files):
    groups = [slow_groups(t or "", files) for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    count = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    rows = []
    for g, found in zip(groups, links, strict=True):
        digest = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        rows.append((
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(found.values()),
            hashlib.sha256(digest.encode()).hexdigest() if digest else "",
            sum(n for p, n in found.items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in found.items()),
        ))
    return rows, count


@pytest.mark.parametrize("small_blocks", [False, True])
def test_alignment_equals_all_pairs(spark, files, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 100)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("ab  -'.1é\n\t<a ") for _ in range(40)) for _ in range(150)]
    rows, count = want(texts, files)
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, block int").repartition(3)
    alignment = Alignment(table, *files, id_col="id")
    assert {r[0]: tuple(r[1:]) for r in alignment.documents().collect()} == dict(enumerate(rows))
    assert {(r.a, r.b): r.documents for r in alignment.pairs().collect()} == count


def test_wide_groups_count_repeated_ids(files, monkeypatch):
    text = "".join(random.Random(5).choice("-=_*") * n for n in range(1, 60))
    whole = next(Aligner(*files).align([text]))
    monkeypatch.setattr(token_alignment, "WIDE", 1)
    counted = next(Aligner(*files).align([text]))
    assert whole[:2] == counted[:2]
    assert dict(zip(*map(list, whole[2:]), strict=True)) == dict(zip(*map(list, counted[2:]), strict=True))


def test_no_documents(spark, files):
    alignment = Alignment(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.documents().collect() == [] and alignment.pairs().collect() == []
