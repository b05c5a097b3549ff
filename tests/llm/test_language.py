"""Language identification: accuracy on documents that it didn't learn from, and odd texts."""

from pyspark.sql import functions as F

from tallyspark.llm.language import fit_languages, sample_texts


def test_held_out_accuracy_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where("doc_id % 2 = 0").select("text", "lang"), texts_per_language=60)
    assert set(model.languages) == {"de", "en", "es", "fr"} and len(model.languages) > 4
    held_out = docs.where("doc_id % 2 = 1 AND length(text) > 100").select("lang", model.predict("text").alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in held_out) >= 0.98 * len(held_out)
    assert sum(r.p.rejected for r in held_out) <= 0.1 * len(held_out)
    odd = spark.createDataFrame([(None,), ("",), ("12 %&!",), ("漢字かな交じり文",), ("the " * 100_000,)], "t string")
    found = [r[0] for r in odd.select(model.predict("t")).collect()]
    assert [tuple(r) for r in found[:3]] == [("und", 0.0, True)] * 3
    assert found[3].rejected and found[3].lang != "und" and found[4].lang == "en"
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    model = fit_languages(spark.createDataFrame([(None, "en"), ("a text", None)], "text string, lang string"))
    assert spark.range(1).select(model.predict(F.lit("some text"))).first()[0].lang == "und"


def test_copies_take_one_place_in_the_sample(spark):
    texts = spark.range(60_000).selectExpr("if(id % 2 = 0, 'the same text', concat('text ', id)) AS text", "if(id % 3 = 0, 'en', 'fr') AS lang")
    found = sample_texts(texts, 200).groupBy("lang").count().collect()
    assert len(found) == 2 and all(140 < r["count"] < 260 for r in found)
    few = texts.where("text = 'the same text'")
    assert sorted(map(tuple, sample_texts(few, 200).collect())) == [("en", "the same text"), ("fr", "the same text")]
    assert len(fit_languages(few).languages) == 2
