"""Importance resampling: the exact limit, the share drawn, and what is preferred."""

import random

from pyspark.sql import functions as F

from tallyspark.llm.importance import kth_largest, resample


def test_kth_largest(spark):
    rng = random.Random(6)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 500 + [1e300, -1e300]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 1500, len(values)):
        assert kth_largest(table, k, few=50) == sorted(values, reverse=True)[k - 1]


def test_trusted_texts_are_preferred(spark):
    rng = random.Random(7)
    words = {True: ["sun", "sea", "sky", "the", "and"], False: ["buy", "now", "win", "the", "and"]}
    rows = [(i, " ".join(rng.choice(words[i % 4 > 0]) for _ in range(50)), i % 4 > 0 and i < 400 or None) for i in range(1000)]
    rows += [(None, None, None), (5000, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    found = resample(docs, "doc_id", "text", "trusted", share=0.75)
    assert found.count() == 1002 and found.where("kept").count() == 752 - (752 - round(0.75 * 1002))
    kept = found.where("kept AND doc_id < 1000").collect()
    assert sum(r.doc_id % 4 > 0 for r in kept) >= 0.98 * len(kept)
    assert sorted(map(str, found.collect())) == sorted(map(str, resample(docs.repartition(3, F.rand(2)), "doc_id", "text", "trusted", 0.75).collect()))
    assert resample(docs.limit(0), "doc_id", "text", "trusted", 0.5).collect() == []
