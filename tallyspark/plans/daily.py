"""Daily category job: usage totals per subscriber, subscription, category level and name.

Each kept usage row counts once at each of the four category levels, so summing one
level gives the day's total, while summing across levels gives four times it. Equal
names under different parents merge, because a level is not a rollup of the one above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import parse_run_day, valid_iso_day
from tallyspark.operators.filters import filter_positive
from tallyspark.operators.reshape import unpivot_levels
from tallyspark.session import work_folder
from tallyspark.sources.sinks import write_day_partitions
from tallyspark.sources.tables import Warehouse

# Output measure and the daily-usage column it sums.
DAILY_MEASURES = {
    "total_visit_count": "count_trans",
    "total_visit_duration": "duration",
    "total_volume_byte": "total_byte",
    "total_download_byte": "download_byte",
    "total_upload_byte": "upload_byte",
}
DAILY_KEYS = ("mobile_no", "subscription_identifier", "category_level", "category_name", "event_partition_date")
LEVEL_COLUMNS = ("category_level_1", "category_level_2", "category_level_3", "category_level_4")


def daily_category_totals(usage: DataFrame) -> DataFrame:
    """Sum the five measures per subscriber, subscription, level, name and day.

    A row is kept only when all five measures are above zero. NULL keys form their own
    groups and ``priority`` is always NULL. The aggregate is partial per task before the
    shuffle, so a subscriber holding a large share of the rows is combined map-side.
    """
    kept = filter_positive(usage, list(DAILY_MEASURES.values())).withColumnRenamed("partition_date", "event_partition_date")
    by_level = unpivot_levels(
        kept,
        LEVEL_COLUMNS,
        ids=["mobile_no", "subscription_identifier", "event_partition_date", *DAILY_MEASURES.values()],
    )
    totals = by_level.groupBy(*DAILY_KEYS).agg(*[F.sum(src).alias(dst) for dst, src in DAILY_MEASURES.items()])
    return totals.select(
        "mobile_no",
        "subscription_identifier",
        "category_level",
        "category_name",
        F.lit(None).cast("string").alias("priority"),
        "event_partition_date",
        *DAILY_MEASURES,
    )


def usage_for_day(usage: DataFrame, *day: str) -> DataFrame:
    """Rows of one usage day, or of several; the filter reaches the Parquet scan or prunes partitions."""
    return usage.where(F.col("partition_date").isin([parse_run_day(d) for d in day]))


def usage_valid_days(usage: DataFrame) -> DataFrame:
    """Rows whose ``partition_date`` is a real ``yyyy-MM-dd`` date."""
    return usage.where(valid_iso_day(F.col("partition_date")).isNotNull())


def latest_usage_day(usage: DataFrame) -> str:
    """The most recent valid usage day."""
    day = usage_valid_days(usage).agg(F.max("partition_date")).first()[0]
    if day is None:
        raise ValueError("the usage table holds no valid day")
    return day


def read_daily_output(spark: SparkSession, output: str, day: str | None = None) -> DataFrame:
    """The daily output table, or one day of it, with the day kept as text."""
    df = spark.read.schema(schemas.DAILY_CATEGORY_TOTALS).parquet(output)
    if day is not None:
        df = df.where(F.col("event_partition_date") == F.lit(day))
    return df.select(*schemas.DAILY_CATEGORY_TOTALS.fieldNames())


def run_daily_job(spark: SparkSession, usage: DataFrame, day: str, output: str) -> DataFrame:
    """Compute one day, replace that day's partition of ``output`` and return it read back."""
    day = parse_run_day(day)
    write_day_partitions(daily_category_totals(usage_for_day(usage, day)), output, days=[day])
    return read_daily_output(spark, output, day)


def app_category_daily(spark: SparkSession, root: str, day: str, output: str | None = None) -> DataFrame:
    """Daily job for ``day`` (``yyyy-MM-dd`` or ``yyyyMMdd``)."""
    usage = Warehouse(spark, root).usage_daily()
    return run_daily_job(spark, usage, day, output or work_folder(spark, "app_category_daily", fresh=True))


def app_category_daily_backfill(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Daily job over every valid day of the usage table in one pass, one partition per day."""
    usage = Warehouse(spark, root).usage_daily()
    output = output or work_folder(spark, "app_category_daily_backfill", fresh=True)
    write_day_partitions(daily_category_totals(usage_valid_days(usage)), output)
    return read_daily_output(spark, output)


def weekly_category_totals(days: DataFrame) -> DataFrame:
    """Daily category totals summed per week, Monday to Sunday, with the days that have any."""
    day = F.to_date("event_partition_date")
    totals = [c for c in days.columns if c.startswith("total_")]
    return (
        days.withColumn("week_start", F.date_format(F.date_trunc("week", day), "yyyy-MM-dd"))
        .groupBy("mobile_no", "subscription_identifier", "category_level", "category_name", "week_start")
        .agg(F.countDistinct("event_partition_date").alias("active_days"), *[F.sum(c).alias(c) for c in totals])
    )


def app_category_weekly(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Weekly rollup of the daily category totals, written with one partition per week."""
    weeks = weekly_category_totals(daily_category_totals(usage_valid_days(Warehouse(spark, root).usage_daily())))
    output = output or work_folder(spark, "app_category_weekly", fresh=True)
    write_day_partitions(weeks, output, day_col="week_start")
    return spark.read.schema(weeks.schema).parquet(output).select(*weeks.columns)


# DuckDB statement of the daily job for the latest valid day, written as a union of the
# four levels rather than an unpivot.
APP_CATEGORY_DAILY_SQL = """
WITH run AS (
  SELECT max(partition_date) AS d FROM app_usage_daily
  WHERE regexp_matches(partition_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL
),
kept AS (
  SELECT * FROM app_usage_daily
  WHERE partition_date = (SELECT d FROM run)
    AND count_trans > 0 AND duration > 0 AND total_byte > 0 AND download_byte > 0 AND upload_byte > 0
),
lv AS (
  SELECT mobile_no, subscription_identifier, 'level_1' AS category_level, category_level_1 AS category_name, partition_date,
         count_trans, duration, total_byte, download_byte, upload_byte FROM kept
  UNION ALL SELECT mobile_no, subscription_identifier, 'level_2', category_level_2, partition_date,
         count_trans, duration, total_byte, download_byte, upload_byte FROM kept
  UNION ALL SELECT mobile_no, subscription_identifier, 'level_3', category_level_3, partition_date,
         count_trans, duration, total_byte, download_byte, upload_byte FROM kept
  UNION ALL SELECT mobile_no, subscription_identifier, 'level_4', category_level_4, partition_date,
         count_trans, duration, total_byte, download_byte, upload_byte FROM kept
)
SELECT mobile_no, subscription_identifier, category_level, category_name,
       CAST(NULL AS VARCHAR) AS priority, partition_date AS event_partition_date,
       CAST(sum(count_trans) AS BIGINT) AS total_visit_count,
       CAST(sum(duration) AS BIGINT) AS total_visit_duration,
       CAST(sum(total_byte) AS BIGINT) AS total_volume_byte,
       CAST(sum(download_byte) AS BIGINT) AS total_download_byte,
       CAST(sum(upload_byte) AS BIGINT) AS total_upload_byte
FROM lv
GROUP BY mobile_no, subscription_identifier, category_level, category_name, partition_date
"""

# DuckDB statement of the backfill: the daily job over every valid day.
APP_CATEGORY_DAILY_BACKFILL_SQL = APP_CATEGORY_DAILY_SQL.replace(
    "WHERE partition_date = (SELECT d FROM run)",
    "WHERE regexp_matches(partition_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL",
)
