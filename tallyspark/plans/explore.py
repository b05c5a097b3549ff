"""Quick looks at tables, as an analyst does before writing a job, and the databases that stores send in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.sources.database_files import attach_tables, scan_table
from tallyspark.sources.tables import Warehouse


def preview_frame(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` rows without an order, the first ``n`` in order with one.

    Spark reads only as many files and rows as it needs for an unordered limit; an ordered
    one keeps a top-``n`` per task before a single small merge.
    """
    return (df.orderBy(order_by) if order_by else df).limit(n)


def preview(spark: SparkSession, root: str, n: int = 5, order_by: str | None = None) -> DataFrame:
    """A few rows of the category master."""
    return preview_frame(Warehouse(spark, root).category_master(), n, order_by)


def scan_store_bills(spark: SparkSession, root: str, slices: int = 16) -> DataFrame:
    """The checkout bills in all stores' database files, read in ``slices`` by bill number."""
    return scan_table(Warehouse(spark, root).store_databases(), "checkout_bills", schemas.CHECKOUT_BILLS, slices)


def attach_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Make each table in the stores' database files a view over all stores, and count its rows."""
    return attach_tables(spark, Warehouse(spark, root).store_databases())
