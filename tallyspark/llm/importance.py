"""Quality selection by importance resampling.

Two generative models of hashed word n-grams, one of trusted texts and one of the whole
corpus, say how much likelier a text is among the trusted ones. Documents are then drawn
without replacement in proportion to that ratio: each log ratio gets Gumbel noise, and the
largest sums are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import stored

BUCKETS = 1 << 16
#: A text's log ratio is its mean for an n-gram times this number, so that long texts don't
#: outweigh everything else.
TYPICAL_GRAMS = 200


def gram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the single words and word pairs of ``text``, letters A-Z in lower case."""
    words = (text or "").encode().lower().split()
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = ids[:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[1:]
    return np.concatenate([ids, pairs ^ (pairs >> np.uint64(31))]) % np.uint64(BUCKETS)


def fit_log_ratio(texts: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share in trusted texts to its share in all texts.

    ``texts`` has a text and whether it is trusted. All texts are counted; a task sends one
    row for each bucket it has seen, and the driver gets one for each bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                found = [gram_buckets(t).astype(np.int64) for t in some.column(0).to_pylist()]
                trusted = [f for f, t in zip(found, some.column(1).to_pylist(), strict=True) if t]
                for into, grams in zip(seen, (found, trusted), strict=True):
                    if grams:
                        into += np.bincount(np.concatenate(grams), minlength=BUCKETS)
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], names=["bucket", "n", "trusted"])

    counted = texts.mapInArrow(count, "bucket long, n long, trusted long")
    totals = np.zeros((2, BUCKETS))
    for bucket, n, trusted in counted.groupBy("bucket").agg(F.sum("n"), F.sum("trusted")).collect():
        totals[:, bucket] = n, trusted
    share = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True)
    return np.log(share[1]) - np.log(share[0])


def log_weight(text: Column | str, log_ratio: np.ndarray) -> Column:
    """Log importance weight of each text; 0 without a word."""

    def weigh(texts: pa.Array) -> pa.Array:
        means = [log_ratio[b.astype(np.int64)].mean() if len(b := gram_buckets(t)) else 0.0 for t in texts.to_pylist()]
        return pa.array(TYPICAL_GRAMS * np.array(means, np.float64))

    return arrow_udf(weigh, T.DoubleType())(text)


def kth_largest(values: DataFrame, k: int, few: int = 4096) -> float:
    """The ``k``-th largest of a column of finite numbers, exactly.

    Counts the values in ranges and goes on in the range that holds the result until ``few``
    different values are left, so neither the driver nor a task gets them all.
    """
    (name,) = values.columns
    low, high = values.agg(F.min(name), F.max(name)).first()
    while True:
        inside = values.where(F.col(name).between(low, high))
        step = (high - low) / few
        if step > 0 and low + step > low and inside.agg(F.approx_count_distinct(name)).first()[0] > few:
            cut = F.least(F.floor((F.col(name) - low) / step), F.lit(few - 1)).alias("cut")
            for _, n, least, most in inside.groupBy(cut).agg(F.count("*"), F.min(name), F.max(name)).orderBy(F.desc("cut")).collect():
                if n >= k:
                    low, high = least, most
                    break
                k -= n
        else:
            for value, n in inside.groupBy(name).count().orderBy(F.desc(name)).collect():
                if n >= k:
                    return value
                k -= n


def resample(docs: DataFrame, id_col: str, text_col: str, trusted_col: str, share: float, seed: int = 42) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` in proportion to their importance weights.

    Returns ``id_col, log_weight, kept`` for every row. The noise of a row comes from its id
    and text, so reruns agree; equal rows are kept or dropped together, which may exceed the
    share by as many. A null ``trusted_col`` means no.
    """
    log_ratio = fit_log_ratio(docs.select(text_col, F.coalesce(trusted_col, F.lit(False))))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    weighed = docs.select(F.col(id_col).alias("id"), log_weight(text_col, log_ratio).alias("log_weight"), uniform.alias("u"))
    drawn = stored(weighed.select("id", "log_weight", (F.col("log_weight") - F.log(-F.log("u"))).alias("key")), "importance")
    k = round(share * drawn.count())
    least = kth_largest(drawn.select("key"), k) if k else float("inf")
    return drawn.select(F.col("id").alias(id_col), "log_weight", (F.col("key") >= least).alias("kept"))
