"""Relational databases over JDBC: parallel ingestion and attaching every table as a view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Queries that list base tables (views left out), by JDBC URL prefix.
BASE_TABLE_QUERIES = {
    "jdbc:derby:": "SELECT TABLENAME AS TABLE_NAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'",
    "jdbc:sqlite:": "SELECT name AS TABLE_NAME FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite_%'",
    "jdbc:": "SELECT TABLE_NAME FROM INFORMATION_SCHEMA.TABLES WHERE TABLE_TYPE = 'BASE TABLE'",
}


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of a numeric column, computed by the database."""
    row = (
        _reader(spark, url, properties)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = row[0], row[1]
    return (0, 0) if lo is None else (int(lo), int(hi))


def scan_database(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_slices: int,
    lower: int | None = None,
    upper: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table in ``num_slices`` parallel range queries over a numeric column.

    Bounds only shape the slices: the first slice also takes values below ``lower`` and
    NULLs, the last everything from its start up, so every row is read exactly once
    whatever the bounds. Missing bounds are asked of the database.
    """
    if num_slices < 1:
        raise ValueError("num_slices must be at least 1")
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    return (
        _reader(spark, url, properties)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(max(upper, lower + 1)))
        .option("numPartitions", str(num_slices))
        .load()
    )


def base_tables(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> list[str]:
    """Names of the database's base tables; views are left out."""
    query = next(q for prefix, q in BASE_TABLE_QUERIES.items() if url.startswith(prefix))
    rows = _reader(spark, url, properties).option("query", query).load().collect()
    return sorted(r[0].strip() for r in rows)


def attach_database(spark: SparkSession, url: str, prefix: str = "", properties: dict[str, str] | None = None) -> DataFrame:
    """Register every base table as a temporary view named ``prefix + table`` and report
    ``(table_name, row_count)`` for what was attached, counted through the views."""
    counts = []
    for name in base_tables(spark, url, properties):
        view = f"{prefix}{name}"
        _reader(spark, url, properties).option("dbtable", name).load().createOrReplaceTempView(view)
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts)
