"""Language identification by the nearest of several centroids for each language.

A text becomes a normalised TF-IDF vector of hashed letter n-grams. For each language, a
bounded sample of labelled texts is clustered, so that prose, headlines or tables of one
language can have centroids of their own. The most similar centroid by cosine names the
language; a text farther from it than nearly all texts that formed it is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import worker_state

#: Hashed features, and the longest n-gram.
FEATURES_LOG2, LONGEST = 13, 3
UNKNOWN = "und"


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of letters in ``text``; None if it has no letter.

    Case doesn't matter; everything between two words counts as one boundary character.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    letter = worker_state("letters", _letters)[points]
    if not letter.any():
        return None
    points = np.where(letter, points, 0)
    points = np.concatenate([[0], points[letter | np.append(letter[1:], False)], [0]]).astype(np.uint32)
    counts, key = np.zeros(1 << FEATURES_LOG2, np.int64), np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        key = key[: len(points) - n] * np.uint32(0x01000193) + points[n:] + np.uint32(1)
        mixed = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES_LOG2)
        counts += np.bincount(mixed, minlength=len(counts))
    return counts


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times inverse document frequency."""
    found = np.sqrt(counts, dtype=np.float32) * idf.astype(np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def cluster(points: np.ndarray, count: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` unit centroids of unit vectors, and the least similarity of their members.

    Starts from points far apart. The least similarity leaves out the farthest hundredth.
    """
    centres = points.mean(axis=0, keepdims=True)
    while len(centres) < min(count, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    near = points @ centres.T
    best = near.argmax(axis=1)
    least = [np.quantile(near[best == i, i], 0.01) if (best == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(least)


@dataclass
class LanguageModel:
    """Languages, one for each centroid, with the centroids and what rejection needs."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Struct ``lang, score, rejected`` for each text.

        ``score`` is the cosine similarity from 0 to 1. Null texts and texts without a letter
        are ``und`` with score 0, and rejected.
        """

        def nearest(texts: pa.Array) -> pa.Array:
            rows = []
            for at in range(0, len(texts), 256):
                counts = [gram_counts(t) for t in texts[at : at + 256].to_pylist()]
                known = [i for i, c in enumerate(counts) if c is not None]
                found = [(UNKNOWN, 0.0, True)] * len(counts)
                if known and self.languages:
                    near = vectors(np.stack([counts[i] for i in known]), self.idf) @ self.centroids.T
                    for i, k, s in zip(known, near.argmax(axis=1).tolist(), near.max(axis=1).tolist(), strict=True):
                        found[i] = self.languages[k], min(max(s, 0.0), 1.0), s < 0.8 * self.least[k]
                rows += found
            lang, score, rejected = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(map(bool, rejected), pa.bool_())]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

        kind = [("lang", T.StringType()), ("score", T.DoubleType()), ("rejected", T.BooleanType())]
        return arrow_udf(nearest, T.StructType([T.StructField(n, t) for n, t in kind]))(text)


def sample_texts(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """About ``texts_per_language`` different texts of each language, as ``lang, text``.

    They are chosen by a hash of the text, and repeated texts count once, so a text with a
    million copies takes one place. ``labelled`` has a text and a language column; rows with a
    null in either take no part.
    """
    text, lang = labelled.columns
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    different = F.approx_count_distinct(F.xxhash64("text"), 0.02)
    share = rows.groupBy("lang").agg((F.lit(texts_per_language) / different).alias("share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.join(F.broadcast(share), "lang").where(chance < F.col("share")).select("lang", "text").distinct()


def fit_languages(labelled: DataFrame, texts_per_language: int = 400, centroids: int = 4) -> LanguageModel:
    """Learn from ``labelled``, a table of text and language.

    Only the texts of ``sample_texts`` are used. The model that reaches the driver has a few
    centroids for each language, whatever the size of the table.
    """
    sample = sample_texts(labelled, texts_per_language)

    def counted(texts: list) -> np.ndarray:
        found = [c for t in texts if (c := gram_counts(t)) is not None]
        return np.stack(found) if found else np.zeros((0, 1 << FEATURES_LOG2), np.int64)

    def frequencies(table: pa.Table) -> pa.Table:
        counts = counted(table["text"].to_pylist())
        return pa.table({"texts": pa.array([len(counts)], pa.int64()), "having": pa.array([(counts > 0).sum(axis=0)], pa.list_(pa.int64()))})

    seen = sample.groupBy("lang").applyInArrow(frequencies, "texts long, having array<long>").collect()
    if not seen:
        return LanguageModel([], np.zeros((0, 1)), np.zeros(0), np.ones(1 << FEATURES_LOG2))
    idf = 1 + np.log((1 + sum(r.texts for r in seen)) / (1 + np.sum([r.having for r in seen], axis=0)))

    def centres(table: pa.Table) -> pa.Table:
        points = vectors(counted(table["text"].to_pylist()), idf)
        found, least = cluster(points, centroids) if len(points) else (np.zeros((0, len(idf))), [])
        kind = pa.schema([("lang", pa.string()), ("least", pa.float64()), ("centroid", pa.list_(pa.float32()))])
        names = [table["lang"][0].as_py()] * len(found)
        return pa.table([pa.array(names, pa.string()), pa.array(least, pa.float64()), pa.array(list(found.astype(np.float32)), kind[2].type)], schema=kind)

    found = sample.groupBy("lang").applyInArrow(centres, "lang string, least double, centroid array<float>").collect()
    found.sort(key=lambda r: (r.lang, r.centroid))
    matrix = np.array([r.centroid for r in found], np.float32).reshape(-1, len(idf))
    return LanguageModel([r.lang for r in found], matrix, np.array([r.least for r in found]), idf)
