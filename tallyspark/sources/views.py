"""Named views: let users run their own SQL text over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql``.

    The views live in the session, so later SQL in the same session can use them too.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
