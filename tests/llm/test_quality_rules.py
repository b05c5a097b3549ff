"""Quality measures against slow counting, and what the votes decide."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import quality_rules as rules


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_measures():
    rng = random.Random(2)
    texts = [None, "", " \n", "é# *", "a b c d e f g h a b c d e f g h i", "x\x1cy \u00a0 z", "same\nsame\n \n \nsame "]
    texts += [" ".join(rng.choice("abc") for _ in range(60)) for _ in range(20)]
    for text in texts:
        assert rules.measures(text)[:5] == slow_measures(text)


def test_word_variety_does_not_fall_with_length():
    rng = random.Random(4)
    weights = [1 / rank for rank in range(1, 30_001)]
    words = [f"w{i}" for i in rng.choices(range(30_000), weights, k=300_000)]
    share = lambda n: n / rules.measures(" ".join(words[:n]))[rules.MEASURES.index("n_distinct_words")]
    assert len(words) / len(set(words)) > 8
    assert abs(share(300_000) - share(5000)) < 0.2 and share(300_000) < 4
    assert share(5000) == 5000 / len(set(words[:5000]))


def test_capitals_are_a_share_of_the_letters_of_all_scripts():
    counts = lambda text: rules.measures(text)[7:9]
    assert counts("Die Größe Ä") == (3, 9)
    assert counts("Страны НАТО и NATO") == (9, 15)
    assert counts("يستخدم الجهاز منفذ USB") == (3, 19)
    assert counts("यह USB है") == (3, 6)  # vowel signs are no letters
    assert counts("漢字 12 ½") == (0, 2)


def test_votes_find_the_bad_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = rules.judge_quality(docs.withColumn("votes", F.lit("clash")))
    assert judged.count() == docs.count()
    rows = judged.select("row.doc_id", "kept", "base_failed", "measures").join(labels, "doc_id").where("measures.n_words >= 20").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.kept for r in good) >= 0.99 * len(good)
    assert sum(not r.kept for r in bad) >= 0.9 * len(bad)


def test_sentences_outweigh_a_single_fault(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    lines = [f"Part{i} of the book{i} is not in the ship{i} but it went with the crew{i}." for i in range(12)]
    refrain = "So they went on to sea."
    made_up = {
        "refrain": "\n".join(f"{line}\n{refrain}" for line in lines),
        "acronyms": " ".join(f"The {a} and the {b} met with the {a}{b}." for a in ("NATOUNESCO", "OPECUNICEF") for b in ("INTERPOL", "EURATOM", "CERNESA")),
        "symbols": " ".join(f"w{i}$$$" for i in range(60)),
    }
    judged = rules.judge_quality(docs.unionByName(spark.createDataFrame([(t,) for t in made_up.values()], "text string")))
    kept = {r.text: r.kept for r in judged.select("row.text", "kept").where(F.col("text").isin(*made_up.values())).collect()}
    assert {name: kept[text] for name, text in made_up.items()} == {"refrain": True, "acronyms": True, "symbols": False}


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "word " * 500)]
    found = rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.kept for r in found.collect()] == [False] * 3
    assert rules.judge_quality(spark.createDataFrame([], "text string")).collect() == []


def slow_votes(patterns, rounds=60_000):
    """The estimate one text pattern and one rule at a time, for far more rounds than it needs."""
    accuracy = [0.9] * 3
    for _ in range(rounds):
        good = {}
        for pattern in patterns:
            odds = 1.0
            for a, vote in zip(accuracy, pattern, strict=True):
                odds *= {"g": a / (1 - a), "b": (1 - a) / a, "-": 1}[vote]
            good[pattern] = odds / (1 + odds)
        for i in range(3):
            votes = [(n, good[p] if p[i] == "g" else 1 - good[p]) for p, n in patterns.items() if p[i] != "-"]
            accuracy[i] = max(0.5, (sum(n * right for n, right in votes) + 9) / (sum(n for n, _ in votes) + 10))
    return good


def test_a_rule_that_others_contradict_adds_nothing():
    patterns = {"--g": 7000, "---": 500, "b--": 900, "bb-": 300, "-b-": 100, "-bg": 600}
    found = rules.fit_votes(sorted(patterns.items()))
    assert found == pytest.approx(slow_votes(patterns), abs=1e-6)
    assert found["--g"] > 0.8 and found["---"] == 0.5
    # The second rule is outvoted 600 to 400, so its vote changes no probability.
    assert found["bb-"] == pytest.approx(found["b--"], abs=1e-6) and found["-b-"] == pytest.approx(0.5, abs=1e-6)
    assert found["b--"] == pytest.approx(0.1, abs=1e-3) and found["-bg"] == pytest.approx(found["--g"], abs=1e-6)
    assert rules.fit_votes([]) == {}
