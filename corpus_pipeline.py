"""From raw documents to a training corpus: filter, deduplicate, clean, mix, encode.

``run`` applies the stages in order. Each one's result is written and read again, so a stage
never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import stored
from tallyspark.llm.mixing import mixed_rows
from tallyspark.llm.pieces import encode_pieces
from tallyspark.llm.quality_rules import judge_quality
from tallyspark.llm.queries import tokenizer_file
from tallyspark.llm.secrets import redact_secrets
from tallyspark.llm.simhash import keep_one_of_each
from tallyspark.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret and ``n_chars`` to match."""
    clean = docs.withColumn("text", redact_secrets("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_rows(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with the three next best segmentations."""
    pieces = encode_pieces("text", tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "source", pieces.alias("pieces")).select("doc_id", "source", "pieces.*")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a warehouse folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
