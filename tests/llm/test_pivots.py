"""Top-k search against scoring every pair."""

import random

import pytest

from tallyspark.llm import pivots


def test_quantised(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), ([],), (None,)]
    found = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(pivots.quantised("v")).collect()]
    assert found == [[128, -1], None, None, None, None, None]


@pytest.mark.parametrize("spread", [3, 300])
def test_top_k_is_exact(spark, monkeypatch, spread):
    monkeypatch.setattr(pivots, "CANDIDATES", 150)
    monkeypatch.setattr(pivots, "QUERIES", 7)
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(6)]) for i in range(400)]
    rows += [(i, [spread] * 6) for i in range(400, 460)] + [rows[3], (999, None), (None, [1] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = pivots.top_k(table, table.where("vec_id % 20 = 0"), k=5).collect()
    sound = [(i, v) for i, v in rows if i is not None and v]
    want = []
    for query, vector in sound:
        if query % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, v in sound if i != query]
            want += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1, 2]), (20, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, pivots.top_k(table, table).collect())) == [(0, 1, 20, 11), (20, 1, 0, 11)]
    assert pivots.top_k(table.limit(0), table).collect() == []
