"""Mixing sources to target weights by systematic sampling.

Each document is expected in as many copies as its source's target has words for every word
of the source. Within a source, the documents stand in order of size; their expected copies
are summed up from the first on, and a document is emitted once for each integer that the
running sum, moved by one random offset for the source, crosses. So a source gets its number
of copies to within one, spread evenly over small and large documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import stored

#: Expected copies are summed exactly, as integers of this fraction of a copy.
UNITS = 1 << 24


def word_count(text: Column | str) -> Column:
    """Words of a text, the runs of characters other than ASCII white space; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the total of ``sizes`` by weight, no source above ``most`` times its own size.

    What a source can't take is shared again among the others by weight.
    """
    targets, left, total = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        weight = sum(weights[i] for i in left)
        full = {i for i in left if total * weights[i] / weight > most * sizes[i]}
        for i in full or left:
            targets[i] = most * sizes[i] if full else total * weights[i] / weight
        total -= sum(targets[i] for i in full)
        left = left - full if full else set()
    return targets


def mix(
    docs: DataFrame,
    keys: Sequence[str],
    source: str,
    size: str,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 42,
) -> DataFrame:
    """Copies that the mix takes of every row of ``docs``.

    ``keys`` are the columns that tell rows apart. Sources in order of their names, null
    last, get ``weights`` in turn; only one number for each source reaches the driver.
    Returns the keys, ``source, size, source_size, target, copies``. Rows of size 0 take
    part like others. The same rows give the same copies, in whatever order and partitions
    they come; fully equal rows may trade places.
    """
    rows = stored(docs.select(F.struct(*keys).alias("key"), F.col(source).alias("source"), F.col(size).alias("size")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source))
    turns = [weights[i % len(weights)] for i in range(len(totals))]
    targets = source_targets([r.size for r in totals], turns, most)
    rates = [
        (r.source, r.size, target, int(round(target / r.size * UNITS)) if r.size else UNITS)
        for r, target in zip(totals, targets, strict=True)
    ]
    kind = rows.schema["source"].dataType.simpleString()
    rates = docs.sparkSession.createDataFrame(rates, f"name {kind}, source_size long, target double, units long")

    ordered = rows.repartitionByRange("source", "size", "key").withColumn("part", F.spark_partition_id())
    ordered = stored(ordered, "sizes-in-order")
    parts = ordered.groupBy("source", "part").count()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    placed = ordered.withColumn("place", F.row_number().over(Window.partitionBy("part", "source").orderBy("size", "key")))
    placed = placed.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("name")))
    placed = placed.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNITS))
    place = F.col("before") + F.col("place")
    copies = F.shiftright(place * F.col("units") + offset, 24) - F.shiftright((place - 1) * F.col("units") + offset, 24)
    return placed.select("key.*", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_rows(docs: DataFrame, source: str = "source", text: str = "text", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, possibly never.

    Sizes are words of the text. Rows that are equal in every column count as one document
    with the copies of all of them.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(F.xxhash64(F.lit(0), row).alias("k0"), F.xxhash64(F.lit(1), row).alias("k1"), row.alias("row"))
    sized = packed.select("k0", "k1", F.col(f"row.{source}").alias("source"), word_count(f"row.{text}").alias("size"))
    copies = mix(sized, ["k0", "k1"], "source", "size", **options)
    copies = copies.groupBy("k0", "k1").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    taken = packed.dropDuplicates(["k0", "k1"]).join(copies, ["k0", "k1"])
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
