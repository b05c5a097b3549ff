"""Piece segmentation against the enumeration of all segmentations, and round trips."""

import os

import pytest

from tallyspark.llm import pieces
from tallyspark.llm.pieces import SCALE, PieceModel, Spelling, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def proto():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def every_segmentation(model, text):
    if not text:
        return [(0, ())]
    found = []
    for end in range(1, len(text) + 1):
        edge = model.edges.get(text[:end])
        if edge:
            found += [(edge[1] + s, (edge[0], *ids)) for s, ids in every_segmentation(model, text[end:])]
    if not model.edges.get(text[0]):
        own, score = model.fallback(text[0])
        found += [(score + s, own + ids) for s, ids in every_segmentation(model, text[1:])]
    return found


def edited(ids, edits):
    for at, drop, new in sorted(edits, reverse=True):
        ids = ids[:at] + list(new) + ids[at + drop :]
    return ids


@pytest.mark.parametrize("text", ["the cat", "aaaa aa", "a  b ", " x", "né ☃𓀀", "in.\tOn", "banana"])
def test_n_best_are_the_best_of_all(proto, text):
    model = PieceModel(proto)
    every = sorted(every_segmentation(model, model.processor.normalize(text)), key=lambda s: -s[0])
    ids, score, others = model.encode(text, 6)
    found = [(score, ids.tolist()), *((s, edited(ids.tolist(), e)) for s, e in others)]
    assert [s for s, _ in found] == [s for s, _ in every[:6]]
    assert len({tuple(i) for _, i in found}) == len(found)
    assert all((s, tuple(i)) in every for s, i in found)
    assert all(Spelling(proto).decode(i) == text for _, i in found)


def test_words_solved_together_are_those_solved_alone(proto, sf0001):
    import pyarrow.parquet as pq

    together, alone = PieceModel(proto), PieceModel(proto)
    words = {w for t in pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()[:40] for w in together.split("▁" + (t or "").replace(" ", "▁"))}
    words = sorted(w for w in words | {"", "a", "☃x", "aaaaaa", "x" * 29, "x" * 30} if len(w) < 31)
    together.learn(words)
    assert len(together) > 0.95 * len(words)
    for word in words:
        a, b = together[word], alone[word]
        assert together.ids[together.first[a] : together.first[a + 1]] == alone.ids[alone.first[b] : alone.first[b + 1]]
        assert (together.score[a], together.gap[a]) == (alone.score[b], alone.gap[b])


def test_full_memory_keeps_only_words_that_came_again(proto, monkeypatch):
    """Rare words fill a worker's memory in any large corpus; frequent ones aren't solved again for them."""
    monkeypatch.setattr(pieces, "REMEMBERED", 300)
    model = PieceModel(proto)
    texts = [" ".join(["often", *(f"x{i}y{k}" for k in range(100))]) for i in range(9)]
    for text in [*texts, "later"]:
        ids, score, others = model.encode(text, 4)
        alone = PieceModel(proto).encode(text, 4)
        assert (ids.tolist(), score, others) == (alone[0].tolist(), *alone[1:])
        assert len(model) <= 300 + 101
    assert "often" in model and "x0y0" not in model


def test_ids_of_long_words_do_not_pile_up(proto, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_IDS", 5000, raising=False)
    model = PieceModel(proto)
    sizes = [len(model.encode("☃" * 1000 + str(i), 1)[0]) for i in range(20)]
    assert sum(sizes) > 10_000 and len(model.ids) <= 5000 + max(sizes)


def test_columns_and_round_trip(spark, proto, sf0001):
    texts = [None, "", " ", "  two  spaces ", "line\n\nbreak\r\n", "\0\x07", "x" * 200_000, "a b " * 50_000]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", encode_pieces("text", proto, decoded=True).alias("p"))
    rows = table.select("text", "p", decode_pieces("p.ids", proto).alias("back")).collect()
    for r in rows:
        assert r.back == (r.text or "") and r.p.round_trip
        scores = [r.p.score, *(o.score for o in r.p.others)]
        assert scores == sorted(scores, reverse=True) and len(r.p.others) <= 3
    assert table.limit(0).collect() == []
    assert abs(rows[3].p.score * SCALE - round(rows[3].p.score * SCALE)) < 1e-6
