"""Writers: day-partitioned tables that are safe to re-run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyspark.session import work_folder

# Most files a single day partition may receive from one write.
MAX_FILES_PER_DAY = 200


def write_day_partitions(
    df: DataFrame,
    path: str,
    day_col: str = "event_partition_date",
    max_files_per_day: int = MAX_FILES_PER_DAY,
    days: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as Parquet partitioned by ``day_col``, replacing only the days it holds.

    Rows get a bucket from a hash of the row (``max_files_per_day`` buckets) and are
    range-partitioned on (day, bucket): each writer task holds a contiguous run of days and
    buckets, so no two tasks share a (day, bucket) pair and a day never spreads over more
    than ``max_files_per_day`` tasks, hence files. Small days end up in one file each, a
    large one-day run still uses up to ``max_files_per_day`` tasks, and adaptive execution
    merges ranges that are too small.

    Dynamic partition overwrite stages the new files and swaps in whole day folders at job
    commit: days not in ``df`` are untouched, and a stopped run leaves nothing visible.

    ``days`` names all days that ``df`` can hold, when the caller knows them. The rows are then
    hashed on day and bucket, which bounds the files the same way without the sampling pass
    that range partitioning needs; and since a dynamic overwrite cannot replace a day with
    nothing, the days that turn out to have no rows (counted while writing) get an empty
    folder in place of their old one, so stale rows of an earlier run do not survive.
    """
    others = [c for c in df.columns if c != day_col]
    bucket = F.pmod(F.xxhash64(*others), F.lit(max_files_per_day))
    written = Observation("written")
    spread = df.repartition(F.col(day_col), bucket) if days else df.repartitionByRange(F.col(day_col), bucket)
    (
        spread.observe(written, F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(day_col) == d, 1)).alias(d) for d in days or ()])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
    for day in days or ():
        if written.get[day] == 0:
            empty = df.sparkSession.createDataFrame([], df.drop(day_col).schema)
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day_col}={day}")


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole Parquet table."""
    df.write.mode("overwrite").parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared work space and read it back.

    Steps that use a result several times then compute it once, even if executors are lost.
    """
    path = work_folder(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
