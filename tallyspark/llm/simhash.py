"""Near duplicates by SimHash, found exactly with vantage-point trees over Hamming distance.

Two 64-bit fingerprints within ``4 r + 3`` bits of each other are within ``r`` bits on at
least one of their four 16-bit quarters. So there is one vantage-point tree for each
quarter: it splits the quarter's values by their distance to a vantage value until a shard
holds few fingerprints. A fingerprint lives in one shard of each tree and visits the shards
that the triangle inequality can't rule out, those with a boundary within ``r`` of it. In a
shard, whole fingerprints are compared, so links are exact and none is missed. The trees
route at most 65,536 values each, whatever the size of the corpus.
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
from tallyspark.llm.graph import connected_components

QUARTERS, QUARTER_BITS = 4, 16
#: Fingerprints that live in one shard, unless they share all bits of a quarter.
SHARD = 1024
#: Fingerprints that visit one task's share of a shard.
VISITORS = 32768


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of the words of ``text``, A-Z in lower case, as an unsigned integer.

    Each run of ``shingle_words`` words is hashed with XXH64; a bit is set if it is set in
    over half of the hashes. A shorter text is one shingle; without a word the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    ends, starts = ends[shingle_words - 1 :], np.concatenate([[0], ends[:-1] + 1])
    if not len(ends):
        ends = [len(joined)]
    count, of = len(ends), xxhash.xxh64_intdigest
    spans = zip(starts[:count].tolist(), np.asarray(ends).tolist(), strict=True)
    hashes = np.fromiter((of(joined[a:b], seed) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 4096):
        bits = np.unpackbits(hashes[i : i + 4096].astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist())


def simhash(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Fingerprint of each text as a signed 64-bit integer; null and wordless texts have 0."""

    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle_words, seed) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return arrow_udf(prints, T.LongType())(text)


def quarter(prints: np.ndarray, k: int) -> np.ndarray:
    """Bits ``16 k`` to ``16 k + 15`` of unsigned fingerprints."""
    return (prints >> np.uint64(QUARTER_BITS * k)).astype(np.uint16)


class VantagePointTree:
    """Shards of 16-bit values by Hamming distance, and the shards each value must visit.

    ``counts`` says how many fingerprints have each value. A node splits its values at the
    distance from a vantage value that best halves them while leaving few on the boundary.
    """

    def __init__(self, counts: np.ndarray, radius: int, shard: int = SHARD):
        self.home = np.zeros(len(counts), np.int32)
        self.lives: list[int] = []
        self.visits: list[int] = []
        visited, shards = [], []
        values = np.flatnonzero(counts).astype(np.uint16)
        todo = [(values, values)] if len(values) else []
        while todo:
            inside, near = todo.pop()
            total = int(counts[inside].sum())
            if total <= shard or len(inside) == 1:
                self.home[inside] = len(self.lives)
                shards.append(np.full(len(near), len(self.lives), np.int32))
                visited.append(near)
                self.lives.append(total)
                self.visits.append(int(counts[near].sum()))
                continue
            vantage, cut = self._split(inside, counts, radius)
            own, far = np.bitwise_count(inside ^ vantage), np.bitwise_count(near ^ vantage).astype(int)
            todo.append((inside[own <= cut], near[far - radius <= cut]))
            todo.append((inside[own > cut], near[far + radius > cut]))
        values = np.concatenate(visited) if visited else np.zeros(0, np.uint16)
        order = np.argsort(values, kind="stable")
        self.shards = np.concatenate(shards)[order] if shards else np.zeros(0, np.int32)
        self.first = np.searchsorted(values[order], np.arange(len(counts) + 1))

    @staticmethod
    def _split(inside: np.ndarray, counts: np.ndarray, radius: int) -> tuple[np.uint16, int]:
        best = None
        for vantage in inside[np.linspace(0, len(inside) - 1, 6).astype(int)]:
            by_distance = np.bincount(np.bitwise_count(inside ^ vantage), counts[inside], QUARTER_BITS + 1)
            below = np.cumsum(by_distance)
            for cut in range(QUARTER_BITS):
                if 0 < below[cut] < below[-1]:
                    edge = by_distance[max(0, cut - radius + 1) : cut + radius + 1].sum()
                    cost = max(below[cut], below[-1] - below[cut]) + edge / 2
                    if best is None or cost < best[0]:
                        best = cost, vantage, cut
        return best[1], best[2]


def _cells(trees: list[VantagePointTree]):
    """Sends each fingerprint to the shards where it lives and to those that it visits.

    A shard whose fingerprints share a whole quarter can't be split by distance there. It is
    laid out as a grid: those that live in it are dealt over rows, its visitors over columns,
    and each cell compares one share with another.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 8192):
                prints = np.asarray(batch.column(0)[at : at + 8192]).view(np.uint64)
                mix = (prints * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
                for k, tree in enumerate(trees):
                    rows = -(-np.array(tree.lives, np.int64) // SHARD)
                    columns = -(-np.array(tree.visits, np.int64) // VISITORS)
                    value = quarter(prints, k).astype(np.int64)
                    count = tree.first[value + 1] - tree.first[value]
                    who = np.repeat(np.arange(len(prints)), count)
                    start = np.repeat(tree.first[value] - np.cumsum(count) + count, count)
                    for lives, who, shard in (
                        (True, np.arange(len(prints)), tree.home[value]),
                        (False, who, tree.shards[start + np.arange(len(who))]),
                    ):
                        shard = shard.astype(np.int64)
                        own = mix[who].astype(np.int64) % (rows if lives else columns)[shard]
                        across = (columns if lives else rows)[shard]
                        again = np.repeat(np.arange(len(who)), across)
                        other = np.arange(len(again)) - np.repeat(np.cumsum(across) - across, across)
                        row, column = (own[again], other) if lives else (other, own[again])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(shard[again] * QUARTERS + k),
                                pa.array((row << 24) + column),
                                pa.array(prints[who[again]].view(np.int64)),
                                pa.array(np.full(len(again), lives)),
                            ],
                            names=["shard", "cell", "print", "lives"],
                        )

    return send


def _links_in_cell(max_distance: int):
    """Links between the fingerprints of one cell, as one star for each group they form."""

    def links(table: pa.Table) -> pa.Table:
        prints = np.asarray(table["print"].combine_chunks()).view(np.uint64)
        lives = np.asarray(table["lives"].combine_chunks().to_numpy(zero_copy_only=False), bool)
        here, all_prints = np.unique(prints[lives]), np.unique(prints)
        group = np.arange(len(all_prints))
        for at in range(0, len(here), 64):
            near = np.bitwise_count(here[at : at + 64, None] ^ all_prints[None, :]) <= max_distance
            for row in np.flatnonzero(near.sum(axis=1) > 1):
                joined = np.unique(group[near[row]])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        linked = np.flatnonzero(group != np.arange(len(group)))
        ends = all_prints[linked].view(np.int64), all_prints[group[linked]].view(np.int64)
        return pa.table({"a": ends[0], "b": ends[1]})

    return links


def link_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Component of every fingerprint that has another within ``max_distance`` bits.

    ``prints`` has one column of distinct signed 64-bit fingerprints without nulls. Returns
    ``node, component``, the component being its smallest fingerprint.
    """
    (name,) = prints.columns
    radius = max_distance // QUARTERS
    values = F.explode(
        F.array(*[F.shiftrightunsigned(name, QUARTER_BITS * k).bitwiseAND(0xFFFF) + (k << QUARTER_BITS) for k in range(QUARTERS)])
    )
    counts = np.zeros(QUARTERS << QUARTER_BITS, np.int64)
    for value, count in prints.select(values.alias("value")).groupBy("value").count().collect():
        counts[value] = count
    trees = [VantagePointTree(c, radius) for c in counts.reshape(QUARTERS, -1)]
    sent = prints.mapInArrow(_cells(trees), "shard long, cell long, print long, lives boolean")
    links = sent.groupBy("shard", "cell").applyInArrow(_links_in_cell(max_distance), "a long, b long")
    return connected_components(links)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``id_col, fingerprint, component_id``: the group's smallest id that isn't null.
    Rows link if their fingerprints differ in at most ``max_distance`` bits, and groups are
    what such links connect. Repeated rows stay repeated; null and wordless texts all have
    fingerprint 0. Other columns are ignored.
    """
    hashed = stored(docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("print")), "simhash")
    distinct = stored(hashed.groupBy("print").agg(F.min("id").alias("first_id")), "fingerprints")
    groups = link_fingerprints(distinct.select("print"), max_distance)
    grouped = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")
    )
    first = stored(grouped, "grouped-fingerprints")
    linked = first.where("root != print").select("root").distinct()
    smallest = first.join(linked, "root", "left_semi").groupBy("root").agg(F.min("first_id").alias("smallest"))
    ids = first.join(smallest, "root", "left").select("print", F.coalesce("smallest", "first_id").alias("component_id"))
    ids = stored(ids, "fingerprint-groups")
    return hashed.join(ids, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of several rows with that id, one stays; a group without any id keeps one row too.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(row.alias("row"), F.xxhash64(F.lit(0), row).alias("k0"), F.xxhash64(F.lit(1), row).alias("k1"))
    named = packed.select("k0", "k1", F.struct(F.col(f"row.{id_col}").isNull(), f"row.{id_col}", "k0", "k1").alias("id"), f"row.{text_col}")
    groups = near_duplicates(named, "id", text_col, **options)
    kept = groups.where(F.col("id") == F.col("component_id")).select("id.k0", "id.k1").distinct()
    return packed.join(kept, ["k0", "k1"], "left_semi").dropDuplicates(["k0", "k1"]).select("row.*")
