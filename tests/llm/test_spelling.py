"""Neighbouring words against comparing all pairs, and the forms that follow from them."""

import random

import pytest

from tallyspark.llm.spelling import group_spellings, neighbours


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_groups(counts, factor=10):
    found = {}
    for word, n in counts.items():
        near = [o for o in counts if one_edit(word, o)]
        best = min(near, key=lambda o: (-counts[o], o), default=None)
        found[word] = [best if best and counts[best] >= factor * n else None, n, len(near)]
    rows = set()
    for word, (form, n, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, n, n_near, counts[form] if form else None))
    return rows


def edits(rng, word, letters):
    i, letter = rng.randrange(len(word) + 1), rng.choice(letters)
    return rng.choice([word[:i] + letter + word[i:], word[:i] + word[i + 1 :], word[:i] + letter + word[i + 1 :]])


@pytest.mark.parametrize(("seed", "letters", "lengths"), [(1, "ab", range(1, 9)), (2, "aé𝄞z", range(5, 40)), (3, "xyz", (15, 16, 17, 31, 32, 33, 64, 65, 300))])
def test_neighbours_equal_all_pairs(spark, seed, letters, lengths):
    rng, words = random.Random(seed), set()
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.choice(list(lengths))))
        words |= {word, edits(rng, word, letters), edits(rng, word, letters), edits(rng, edits(rng, word, letters), letters)}
    counts = {w: rng.randrange(1, 50) for w in words if w}
    found = [tuple(r) for r in neighbours(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, counts[a], b, counts[b]) for a in counts for b in counts if one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = {"spelling": 1000, "speling": 100, "spelin": 10, "spelinn": 10, "spellings": 99, "spellingz": 101, "unrelated": 5, "spelxin": 1}
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0), ("", 0), ("short", 1), ("short", 1)]
    table = spark.createDataFrame(rows, "use string, word int").repartition(4)
    want = slow_groups({w: n for w, n in counts.items() if n > 1})
    assert {r[2] for r in want if r[0] == "spelin"} == {"spelling"}
    found = group_spellings(table, "use", least_length=6)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert group_spellings(table.limit(0), "use").collect() == []
