"""Landing jobs: raw feeds into curated, typed tables, with unparsable rows set aside.

Every landing job reads with a declared schema and rejects input that lacks a column.
Rows that cannot be typed go to a quarantine table instead of stopping the job, so
curated plus quarantined rows always equal the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import safe_bigint, safe_money, valid_compact_day, valid_iso_day
from tallyspark.functions.parsing import INTEGER_TEXT, NUMBER_TEXT
from tallyspark.operators.reshape import rename_upload_column
from tallyspark.session import work_folder
from tallyspark.sources.sinks import write_day_partitions, write_table
from tallyspark.sources.tables import Warehouse, read_sessions, table_path

QUARANTINE_COLUMNS = ("source", "location_id", "sales_date", "running_no", "product_code", "amount", "reason")


def write_load(df: DataFrame, path: str, load: str) -> DataFrame:
    """Write one load's rows beside those of other loads and return them read back.

    Repeating a load under the same name replaces its rows.
    """
    folder = f"{path}/load={load}"
    write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_load() -> str:
    """A name for a load that has none."""
    return uuid.uuid4().hex[:12]


def _typed_sales(df: DataFrame, amount_col: str, source: str) -> DataFrame:
    rn = safe_bigint(F.col("running_no"))
    amount = safe_money(F.col(amount_col))
    reason = F.when(rn.isNull(), F.lit("bad_running_no")).when(amount.isNull(), F.lit("bad_amount"))
    return df.select(
        F.lit(source).alias("source"),
        "location_id",
        "sales_date",
        F.col("running_no").alias("running_no_text"),
        rn.alias("running_no"),
        "product_code",
        F.col(amount_col).alias("amount_text"),
        amount.alias(amount_col),
        reason.alias("reason"),
    )


def split_sales(df: DataFrame, amount_col: str, source: str) -> tuple[DataFrame, DataFrame]:
    """(curated rows with parsed types, quarantined rows with raw texts and a reason)."""
    typed = _typed_sales(df, amount_col, source)
    curated = typed.where(F.col("reason").isNull()).select("location_id", "sales_date", "running_no", "product_code", amount_col)
    quarantine = typed.where(F.col("reason").isNotNull()).select(
        "source",
        "location_id",
        "sales_date",
        F.col("running_no_text").alias("running_no"),
        "product_code",
        F.col("amount_text").alias("amount"),
        "reason",
    )
    return curated, quarantine


def ingest_sales(spark: SparkSession, root: str, output: str | None = None, load: str | None = None) -> DataFrame:
    """Curate sales lines and promotions; return the rows that this load set aside.

    Writes ``<output>/sales_detail``, ``<output>/sales_promotion`` and ``<output>/quarantine``,
    each with one partition per load, so later loads keep the rows of earlier ones.
    """
    wh = Warehouse(spark, root)
    output = output or work_folder(spark, "ingest_sales", fresh=True)
    load = load or new_load()
    detail, detail_bad = split_sales(wh.sales_detail(), "total_amount", "detail")
    promo, promo_bad = split_sales(wh.sales_promotion(), "discount_amount", "promotion")
    write_load(detail, f"{output}/sales_detail", load)
    write_load(promo, f"{output}/sales_promotion", load)
    return write_load(detail_bad.unionByName(promo_bad).select(*QUARANTINE_COLUMNS), f"{output}/quarantine", load)


def split_sessions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sessions with a real start day and their usage day, every other session)."""
    sessions = rename_upload_column(raw)
    day = valid_compact_day(F.col("starttime"))
    curated = sessions.where(day.isNotNull()).withColumn("event_partition_date", F.date_format(day, "yyyy-MM-dd"))
    return curated, sessions.where(day.isNull())


def ingest_app_sessions(spark: SparkSession, root: str, output: str | None = None, load: str | None = None) -> DataFrame:
    """Land raw sessions into ``<output>/curated`` partitioned by usage day.

    Sessions without a real start day go to ``<output>/quarantine`` with all their columns,
    in a partition for each load.
    Returns the curated table read back. A feed without ``ul_kbyte`` is rejected.
    """
    output = output or work_folder(spark, "ingest_app_sessions", fresh=True)
    curated, rejected = split_sessions(read_sessions(spark, table_path(root, "app_sessions"), raw_feed=True))
    write_day_partitions(curated, f"{output}/curated")
    write_load(rejected, f"{output}/quarantine", load or new_load())
    return spark.read.schema(schemas.CURATED_SESSIONS).parquet(f"{output}/curated").select(*schemas.CURATED_SESSIONS.fieldNames())


def split_usage_days(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose partition_date is a real yyyy-MM-dd date, every other row)."""
    valid = valid_iso_day(F.col("partition_date")).isNotNull()
    return usage.where(valid), usage.where(~F.coalesce(valid, F.lit(False)))


def ingest_usage_daily(spark: SparkSession, root: str, output: str | None = None, load: str | None = None) -> DataFrame:
    """Land daily usage into ``<output>/curated`` partitioned by ``partition_date``.

    Loading a day again replaces only that day. Rows with an invalid day go to
    ``<output>/quarantine``, in a partition for each load. Returns the curated table read back.
    """
    output = output or work_folder(spark, "ingest_usage_daily", fresh=True)
    curated, rejected = split_usage_days(Warehouse(spark, root).usage_daily())
    write_day_partitions(curated, f"{output}/curated", day_col="partition_date")
    write_load(rejected, f"{output}/quarantine", load or new_load())
    return spark.read.schema(schemas.APP_USAGE_DAILY).parquet(f"{output}/curated").select(*schemas.APP_USAGE_DAILY.fieldNames())


# DuckDB statements of what the landing jobs return.
INGEST_SALES_SQL = f"""
WITH d AS (
  SELECT 'detail' AS source, location_id, sales_date, running_no, product_code, total_amount AS amount FROM sales_detail
  UNION ALL
  SELECT 'promotion', location_id, sales_date, running_no, product_code, discount_amount FROM sales_promotion
),
t AS (
  SELECT *,
    CASE WHEN regexp_matches(running_no, '{INTEGER_TEXT}') THEN TRY_CAST(running_no AS BIGINT) END AS rn,
    CASE WHEN regexp_matches(amount, '{NUMBER_TEXT}') THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amt
  FROM d
)
SELECT source, location_id, sales_date, running_no, product_code, amount,
       CASE WHEN rn IS NULL THEN 'bad_running_no' ELSE 'bad_amount' END AS reason
FROM t WHERE rn IS NULL OR amt IS NULL
"""

INGEST_APP_SESSIONS_SQL = """
SELECT msisdn, application, starttime, ld_hour, time_cnt, duration_sec, dw_byte, ul_kbyte AS ul_byte, load_ts,
       strftime(try_strptime(substr(starttime, 1, 8), '%Y%m%d'), '%Y-%m-%d') AS event_partition_date
FROM app_sessions
WHERE regexp_matches(substr(starttime, 1, 8), '^[0-9]{8}$') AND try_strptime(substr(starttime, 1, 8), '%Y%m%d') IS NOT NULL
"""

INGEST_USAGE_DAILY_SQL = """
SELECT * FROM app_usage_daily
WHERE regexp_matches(partition_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL
"""
