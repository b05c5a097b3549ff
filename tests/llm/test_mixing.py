"""Mixing: targets, copies and repeated runs."""

import random

from pyspark.sql import functions as F

from tallyspark.llm import mixing


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets([100, 100, 100], [1, 1, 2]) == [75.0, 75.0, 150.0]
    found = mixing.source_targets([10, 500, 490], [3, 1, 1])
    assert found == [30.0, 485.0, 485.0]
    assert mixing.source_targets([], []) == [] and mixing.source_targets([0, 5], [1, 1]) == [0.0, 5.0]


def test_word_count(spark):
    rows = [(None,), ("",), (" a b \n\x1cc\td",)]
    assert [r[0] for r in spark.createDataFrame(rows, "t string").select(mixing.word_count("t")).collect()] == [0, 0, 3]


def documents(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "É", None]), " ".join("w" * rng.choice([0, 1, 5, 60]))) for i in range(900)]
    return spark.createDataFrame(rows + [rows[5]] * 3, "doc_id long, source string, text string")


def test_copies_follow_the_targets(spark):
    docs = documents(spark).withColumn("size", mixing.word_count("text"))
    found = mixing.mix(docs, ["doc_id"], "source", "size").collect()
    again = mixing.mix(docs.repartition(5, F.rand(1)), ["doc_id"], "source", "size").collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == 903
    for source in ("a", "b", "É", None):
        rows = [r for r in found if r.source == source]
        expected = rows[0].target / rows[0].source_size
        assert rows[0].source_size == sum(r.size for r in rows)
        assert {r.copies for r in rows} <= {int(expected), int(expected) + 1}
        assert abs(sum(r.copies for r in rows) - expected * len(rows)) <= 1
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= 3 * 60


def test_rows_come_as_often_as_they_have_copies(spark):
    docs = documents(spark).withColumn("copies", F.lit("clash"))
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    sized = docs.withColumn("size", mixing.word_count("text"))
    total = mixing.mix(sized.select("doc_id", "source", "size"), ["doc_id"], "source", "size").agg(F.sum("copies")).first()[0]
    assert abs(mixed.count() - total) <= 4
    assert mixing.mixed_rows(docs.limit(0)).collect() == []
