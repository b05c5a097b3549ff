"""Named Parquet tables read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a warehouse folder holding ``<name>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns in declared order and types; reject missing columns."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet and conform it to ``schema``; only the footer is read up front."""
    return conform(spark.read.parquet(path), schema, path)


def read_sessions(spark: SparkSession, path: str, raw_feed: bool = False) -> DataFrame:
    """Raw sessions with the upload counter under its landed name ``ul_kbyte``.

    A feed that already calls it ``ul_byte`` is accepted; one with both names is ambiguous
    and rejected. With ``raw_feed``, only ``ul_kbyte`` is accepted.
    """
    raw = spark.read.parquet(path)
    if "ul_kbyte" in raw.columns and "ul_byte" in raw.columns:
        raise ValueError(f"{path} holds both ul_kbyte and ul_byte")
    if "ul_byte" in raw.columns and not raw_feed:
        raw = raw.withColumnRenamed("ul_byte", "ul_kbyte")
    return conform(raw, schemas.APP_SESSIONS, path)


class Warehouse:
    """The input tables of the jobs, read from one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def sessions(self) -> DataFrame:
        return read_sessions(self.spark, self.path("app_sessions"))

    def usage_daily(self) -> DataFrame:
        return read_declared(self.spark, self.path("app_usage_daily"), schemas.APP_USAGE_DAILY)

    def category_master(self) -> DataFrame:
        return read_declared(self.spark, self.path("app_category_master"), schemas.APP_CATEGORY_MASTER)

    def sales_detail(self) -> DataFrame:
        return read_declared(self.spark, self.path("sales_detail"), schemas.SALES_DETAIL)

    def sales_promotion(self) -> DataFrame:
        return read_declared(self.spark, self.path("sales_promotion"), schemas.SALES_PROMOTION)

    def checkout_bills(self) -> DataFrame:
        return read_declared(self.spark, self.path("checkout_bills"), schemas.CHECKOUT_BILLS)

    def image_files(self) -> DataFrame:
        return read_declared(self.spark, self.path("image_files"), schemas.IMAGE_FILES)

    def store_databases(self) -> DataFrame:
        return read_declared(self.spark, self.path("store_databases"), schemas.STORE_DATABASES)

    def image_features(self) -> DataFrame:
        return read_declared(self.spark, self.path("image_features"), schemas.IMAGE_FEATURES)

    def classifier_head(self) -> DataFrame:
        return read_declared(self.spark, self.path("classifier_head"), schemas.CLASSIFIER_HEAD)
