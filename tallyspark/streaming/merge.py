"""Running totals kept by a stream: each batch adds a version, and a published list says which count.

A batch writes its totals to a folder of their own and then publishes that folder with one
small file, which appears whole or not at all. Readers add up the published folders only, so
a run that dies before publishing leaves the table as it was, and a batch that is replayed
after publishing is skipped. Nothing already written is ever changed.

Every ``FOLD_EVERY`` batches the totals so far are folded into one folder, which bounds what
a reader has to add up.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED = "batch long, version string, whole boolean"
FOLD_EVERY = 50


def ensure_merged_table(spark: SparkSession, target: str) -> None:
    """Create the list of published versions unless it exists (appending no rows)."""
    spark.createDataFrame([], PUBLISHED).write.mode("append").parquet(f"{target}/published")


def _published(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(PUBLISHED).parquet(f"{target}/published")


def _publish(spark: SparkSession, target: str, batch_id: int, version: str, whole: bool) -> None:
    row = spark.createDataFrame([(batch_id, version, whole)], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(f"{target}/published")


def _add_up(rows: DataFrame, schema: T.StructType, keys: Sequence[str], mins: Sequence[str]) -> DataFrame:
    """One row per key: totals add, ``mins`` take the smallest, other columns are null."""
    sums = [c for c in schema.fieldNames() if c.startswith("total_")]
    added = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in mins])
    return added.select(*[F.col(f.name) if f.name in added.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def _versions(spark: SparkSession, target: str, schema: T.StructType) -> list[DataFrame]:
    """The published folders since the last one that holds all totals, at most ``FOLD_EVERY``."""
    published = _published(spark, target)
    last = published.where("whole").agg(F.max("batch")).first()[0]
    names = [r.version for r in published.where(F.col("batch") >= (-1 if last is None else last)).collect()]
    return [spark.read.schema(schema).parquet(f"{target}/{name}").select(*schema.fieldNames()) for name in names]


def read_merged_table(
    spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str], mins: Sequence[str] = ()
) -> DataFrame:
    """The totals of all published batches, one row per key."""
    versions = _versions(spark, target, schema)
    if not versions:
        return spark.createDataFrame([], schema)
    return _add_up(reduce(DataFrame.unionByName, versions), schema, keys, mins)


def merge_into_day_table(
    batch_totals: DataFrame,
    batch_id: int,
    target: str,
    schema: T.StructType,
    keys: Sequence[str],
    mins: Sequence[str] = (),
    day_col: str = "event_partition_date",
) -> None:
    """Add ``batch_totals`` to the totals in ``target``, once per batch id.

    They are written as they come, in a folder for each day: their sums have just been shuffled
    by key, and readers add up rows of the same key anyway.

    ``day_col`` must never be NULL in ``batch_totals``. A target belongs to one stream
    checkpoint: batch ids restart with a new checkpoint, so a new checkpoint needs a new
    target.
    """
    spark = batch_totals.sparkSession
    ensure_merged_table(spark, target)
    if not _published(spark, target).where(F.col("batch") == batch_id).isEmpty():
        return
    whole = batch_id % FOLD_EVERY == FOLD_EVERY - 1
    rows = batch_totals.select(*schema.fieldNames())
    if whole:
        rows = _add_up(reduce(DataFrame.unionByName, _versions(spark, target, schema), rows), schema, keys, mins)
    version = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(day_col).parquet(f"{target}/{version}")
    _publish(spark, target, batch_id, version, whole)
