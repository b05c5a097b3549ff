"""The corpus pipeline's stages on odd documents: nulls, copies, no rows, and columns with unlucky names."""

import corpus_pipeline as pipeline
import pytest

STORY = "The river was high in spring and the people of the town went to see it from the old bridge . "
STORY += "They had heard that it would fall again before the end of the week , but nobody was sure of that ."


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents; the key isn't a real one.
    rows = [
        (1, STORY, "a"),
        (2, STORY, "a"),
        (3, f"{STORY} His password = abc123456 was on a note , as the mayor said to all who asked .", None),
        (4, None, "b"),
        (5, "", "b"),
        (None, STORY, "b"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.selectExpr("*", "'en' AS lang", "length(text) AS n_chars", "1 AS row", "2 AS kept", "3 AS size", "4 AS copies", "5 AS fingerprint")


def test_each_stage_keeps_the_columns_and_works_without_rows(spark, docs):
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
        assert stage(spark, docs.limit(0), "").collect() == [], name
    assert pipeline.encode_documents(spark, docs.limit(0), "").collect() == []


def test_decisions_take_effect(spark, docs):
    kept = {r.doc_id for r in pipeline.filter_quality(spark, docs, "").collect()}
    assert {1, 2, 3} <= kept and kept.isdisjoint({4, 5})
    once = [r.doc_id for r in pipeline.drop_near_duplicates(spark, docs.where("doc_id < 4"), "").collect()]
    assert sorted(once) == [1, 3]
    clean = {r.doc_id: r for r in pipeline.remove_secrets(spark, docs, "").collect()}
    assert clean[1].text == STORY and clean[4].text is None
    assert "abc123456" not in clean[3].text and clean[3].n_chars == len(clean[3].text)
    assert {r.doc_id for r in pipeline.encode_documents(spark, docs, "").collect()} == {1, 2, 3, 4, 5, None}
