"""The corpus operators applied to the tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.importance import resample
from tallyspark.llm.language import fit_languages
from tallyspark.llm.mixing import mix, word_count
from tallyspark.llm.pieces import encode_pieces
from tallyspark.llm.pivots import quantised, top_k
from tallyspark.llm.quality_rules import judge_quality
from tallyspark.llm.secrets import find_secrets
from tallyspark.llm.simhash import near_duplicates
from tallyspark.llm.site_style import extract_main_text
from tallyspark.llm.token_alignment import Alignment
from tallyspark.llm.token_counts import count_tokens
from tallyspark.llm.token_files import read_token_files, write_token_files
from tallyspark.session import work_folder
from tallyspark.sources.tables import table_path

#: Tokens that a training example holds; longer documents have to be cut.
TOKEN_LIMIT = 2048
#: Trusted texts that the importance model learns from, at most about this many.
TRUSTED = 20_000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> bytes:
    """Content of a file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: counts of the plain kinds, their digest, and all spans."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", find_secrets("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    span = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    joined = lambda spans: F.array_join(F.transform(spans, span), ",")
    plain = F.filter("found", lambda s: s.kind.isin("assign", "access", "hex"))
    return docs.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined("found").alias("spans"),
        "found",
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best segmentation of each document with the next three, and whether it decodes to the text."""
    pieces = encode_pieces("text", tokenizer_file("piece_bpe_32k.model"), decoded=True)
    docs = _table(spark, sf_dir, "documents").select("doc_id", pieces.alias("pieces"))
    return docs.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learnt from two thirds of the labelled documents."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each web page."""
    found = extract_main_text(_table(spark, sf_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures, probability of being good, and verdict for each document."""
    judged = judge_quality(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *[f"measures.{m}" for m in measures], "base_failed", "kept", "quality")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back and describe each document."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    folder = work_folder(spark, "token-files", fresh=True)
    files = write_token_files(_table(spark, sf_dir, "documents"), folder, tokenizer, vocabulary=50_257)
    return read_token_files(files, folder, with_ids=False)


def document_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw documents in proportion to their likeness to those labelled good and not toxic.

    The share drawn is the share of good documents among the labelled ones.
    """
    labels = _table(spark, sf_dir, "labels").where("doc_id IS NOT NULL").groupBy("doc_id")
    labels = labels.agg((F.coalesce(F.min("quality"), F.lit(0)) - F.coalesce(F.max("toxic"), F.lit(1)) == 1).alias("good"))
    labelled, good = labels.agg(F.count("*"), F.count_if("good")).first()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    trusted = labels.where(F.col("good") & (chance < TRUSTED / max(good, 1))).select("doc_id", F.lit(True).alias("trusted"))
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    docs = docs.join(F.broadcast(trusted), "doc_id", "left")
    return resample(docs, "doc_id", "text", "trusted", share=good / labelled if labelled else 1.0)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", quantised("embedding").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix(docs, ["doc_id"], "source", "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates(_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return Alignment(_table(spark, sf_dir, "documents"), tokenizer, tokenizer_file("piece_bpe_32k.model")).documents()


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training example."""
    tokens = count_tokens("text", tokenizer_file("word_bpe_49k.json").decode())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = _table(spark, sf_dir, "documents").select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
