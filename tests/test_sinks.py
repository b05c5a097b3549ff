"""Day-partitioned writes: re-runs replace one day, keep the others, cap files per day."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tallyspark.sources.sinks import write_day_partitions


def _folder() -> str:
    return tempfile.mkdtemp(prefix="sink-test-")


def _rows(spark, day, n, value):
    return spark.createDataFrame([(f"k{i}", value, day) for i in range(n)], "k string, v bigint, event_partition_date string")


def test_rerun_replaces_only_its_day(spark):
    out = _folder()
    write_day_partitions(_rows(spark, "2024-01-15", 5, 1).unionByName(_rows(spark, "2024-01-16", 3, 1)), out)
    write_day_partitions(_rows(spark, "2024-01-15", 2, 7), out)
    back = spark.read.schema("k string, v bigint, event_partition_date string").parquet(out)
    per_day = {r[0]: (r[1], r[2]) for r in back.groupBy("event_partition_date").agg(F.count("*"), F.sum("v")).collect()}
    assert per_day == {"2024-01-15": (2, 14), "2024-01-16": (3, 3)}


def test_files_per_day_are_capped(spark):
    out = _folder()
    df = spark.range(0, 5000).select(
        F.col("id").cast("string").alias("k"), F.col("id").alias("v"), F.lit("2024-01-15").alias("event_partition_date")
    ).repartition(16)
    for days in (None, ["2024-01-15"]):
        out = _folder()
        write_day_partitions(df, out, max_files_per_day=3, days=days)
        files = glob.glob(os.path.join(out, "event_partition_date=2024-01-15", "*.parquet"))
        assert 1 <= len(files) <= 3
        assert spark.read.parquet(out).count() == 5000


def test_day_text_survives_the_round_trip(spark):
    out = _folder()
    write_day_partitions(_rows(spark, "2024-01-15", 1, 1), out)
    back = spark.read.schema("k string, v bigint, event_partition_date string").parquet(out)
    assert back.schema["event_partition_date"].dataType.simpleString() == "string"
    assert back.first().event_partition_date == "2024-01-15"


def test_empty_rerun_clears_its_day(spark):
    out = _folder()
    write_day_partitions(_rows(spark, "2024-01-15", 5, 1).unionByName(_rows(spark, "2024-01-16", 3, 1)), out)
    write_day_partitions(_rows(spark, "2024-01-15", 0, 1), out, days=["2024-01-15"])
    back = spark.read.schema("k string, v bigint, event_partition_date string").parquet(out)
    assert {r[0]: r[1] for r in back.groupBy("event_partition_date").count().collect()} == {"2024-01-16": 3}
