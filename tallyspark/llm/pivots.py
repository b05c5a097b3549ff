"""Exact top-k search by inner product, with candidates eliminated through pivots.

Inner products become distances when every candidate gets one more component that brings all
to the same length. A table holds each candidate's distance to a few dozen pivots; by the
triangle inequality, the largest difference to the query's own distances is a lower bound.
Candidates are then scored in order of that bound until no later one can reach the results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import stored

PIVOTS = 32
#: Pivots are chosen, far from each other, among this many rows at most.
PIVOT_SAMPLE = 1024
#: Candidates and queries that one task compares.
CANDIDATES, QUERIES = 8192, 2048


def quantised(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as integers.

    Null if the vector is null or empty or holds a null, NaN or infinite component.
    """
    x = lambda v: v.cast("double")
    sound = F.forall(vector, lambda v: F.coalesce(F.abs(x(v)) < float("inf"), F.lit(False)))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda v: F.floor(x(v) * scale)))


def _matrix(vectors: pa.Array, dtype=np.float64) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), dtype)
    return flat.reshape(len(vectors), -1)


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of ``sample`` far from each other: each next one is the farthest from those so far."""
    chosen = [0]
    away = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def pivot_distances(vector: Column | str, pivots: np.ndarray, longest: float) -> Column:
    """Distances of each candidate to the pivots, all lengthened to squared length ``longest``."""

    def distances(vectors: pa.Array) -> pa.Array:
        rows = _lengthened(_matrix(vectors), longest)
        found = np.sqrt(_squares(rows, _lengthened(pivots, longest)))
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(pivots), pa.array(found.ravel()))

    return arrow_udf(distances, T.ArrayType(T.DoubleType()))(vector)


def _lengthened(rows: np.ndarray, longest: float) -> np.ndarray:
    missing = np.sqrt(np.maximum(0, longest - (rows**2).sum(axis=1)))
    return np.hstack([rows, missing[:, None]])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)


def search_block(queries, ids, vectors, table, pivots, longest, k):
    """Best ``k`` candidates for each of ``queries``, a list of id and integer vector.

    Yields query id, candidate id and score. ``table`` holds the candidates' distances to
    the pivots. A candidate with the query's own id doesn't count.
    """
    points = np.array([v for _, v in queries], np.float64)
    to_pivots = np.sqrt(_squares(np.hstack([points, np.zeros((len(points), 1))]), _lengthened(pivots, longest)))
    for (query, vector), own, square in zip(queries, to_pivots, (points**2).sum(axis=1), strict=True):
        bound = np.abs(table - own).max(axis=1)
        order = np.argsort(bound, kind="stable")
        reach = (square + longest - np.maximum(0, bound[order] - 1e-6 * (1 + bound[order])) ** 2) / 2 + 1
        best, at, step = [], 0, 64
        while at < len(order) and (len(best) < k or reach[at] >= -best[-1][0]):
            chosen = order[at : at + step]
            scores = vectors[chosen] @ np.asarray(vector, np.int64)
            fits = ids[chosen] != query
            if len(best) == k:
                fits &= scores >= -best[-1][0]
            best = sorted([*best, *zip((-scores[fits]).tolist(), ids[chosen][fits].tolist(), strict=True)])[:k]
            at, step = at + step, 2 * step
        for score, candidate in best:
            yield query, candidate, -score


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, exactly.

    Both inputs have an integer id and an array of integers, in this order; all arrays have
    the same length and products must fit 63 bits. Rows with a null take no part. Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, and a repeated candidate
    row counts each time. Of queries with the same id, the smallest vector is used.

    Blocks of queries meet shards of candidates, so a task holds a bounded number of either.
    Only the pivots and one number, the largest length, reach the driver.
    """
    a, b = candidates.columns, queries.columns
    candidates = candidates.select(F.col(a[0]).alias("id"), F.col(a[1]).alias("vector")).dropna()
    queries = queries.select(F.col(b[0]).alias("id"), F.col(b[1]).alias("vector")).dropna().groupBy("id").agg(F.min("vector").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    rows, longest = candidates.agg(F.count("*"), F.max(square)).first()
    asked = queries.count()
    result = "query_id long, vec_id long, score long"
    if not rows or not asked:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    some = candidates.where(F.pmod(F.xxhash64("id"), F.lit(rows)) < PIVOT_SAMPLE).limit(PIVOT_SAMPLE)
    sample = sorted(r.vector for r in some.select("vector").collect()) or [candidates.first().vector]
    pivots = choose_pivots(np.array(sample, np.float64))

    shards, blocks = -(-rows // CANDIDATES), -(-asked // QUERIES)
    everywhere = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    table = stored(candidates.withColumn("distances", pivot_distances("vector", pivots, longest)), "pivot-table")
    table = table.withColumn("shard", F.pmod(F.xxhash64("id", "vector", F.monotonically_increasing_id()), F.lit(shards)))
    table = table.withColumn("block", everywhere(blocks))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    queries = queries.withColumn("shard", everywhere(shards))

    def search(near: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(near) and len(asked):
            near = near.combine_chunks()
            columns = [near[c].combine_chunks() for c in ("id", "vector", "distances")]
            wanted = list(zip(asked["id"].to_pylist(), asked["vector"].to_pylist(), strict=True))
            held = np.asarray(columns[0]), _matrix(columns[1], np.int64), _matrix(columns[2])
            found = list(search_block(wanted, *held, pivots, longest, k))
        names = ("query_id", "vec_id", "score")
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(names)})

    met = table.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
