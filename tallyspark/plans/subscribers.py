"""Subscriber behaviour over weeks and months: online periods, monthly features, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import valid_compact_day, valid_iso_day
from tallyspark.functions.usage import volume_bytes
from tallyspark.operators.filters import filter_positive
from tallyspark.operators.reshape import rename_upload_column
from tallyspark.plans.daily import DAILY_MEASURES, usage_valid_days
from tallyspark.plans.timeband import ALL_DAY_USAGE_SQL, SESSION_MEASURES
from tallyspark.sources.tables import Warehouse

CLOCK_TEXT = "^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def start_second(starttime):
    """Seconds from 1970 to the local time that ``yyyyMMddHHmmss...`` spells, else NULL."""
    part = lambda at: F.substring(starttime, at, 2).cast("long")
    days = F.unix_date(valid_compact_day(starttime)).cast("long")
    return F.when(starttime.rlike(CLOCK_TEXT), days * 86400 + part(9) * 3600 + part(11) * 60 + part(13))


def online_periods(sessions: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Continuous online periods of each number: starts at most ``idle_seconds`` apart.

    Starts within one stretch of ``idle_seconds`` always belong together. So only the first
    and last start of each stretch are put in order, however many sessions and applications
    a shared number has; what happened in a stretch is summed apart and meets its period after.
    """
    kept = filter_positive(rename_upload_column(sessions), SESSION_MEASURES).select(
        F.col("msisdn").alias("mobile_no"),
        "application",
        start_second(F.col("starttime")).alias("start"),
        volume_bytes(F.col("dw_byte"), F.col("ul_byte")).alias("volume"),
    )
    stretch = F.expr(f"start div {max(idle_seconds, 1)}")
    timed = kept.where("mobile_no IS NOT NULL AND start IS NOT NULL").withColumn("stretch", stretch)
    sums = timed.groupBy("mobile_no", "stretch", "application").agg(
        F.max("start").alias("last"), F.count("*").alias("n"), F.sum("volume").alias("volume")
    )
    in_order = Window.partitionBy("mobile_no").orderBy("stretch")
    begins = F.when(F.col("before").isNull() | (F.col("first") - F.col("before") > idle_seconds), F.col("first"))
    stretches = (
        timed.groupBy("mobile_no", "stretch")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .withColumn("before", F.lag("last").over(in_order))
        .select("mobile_no", "stretch", F.max(begins).over(in_order).alias("begin"))
    )
    periods = sums.join(stretches, ["mobile_no", "stretch"])
    at = lambda c: F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {c})")
    return (
        periods.groupBy("mobile_no", "begin")
        .agg(
            F.max("last").alias("end"),
            F.sum("n").alias("sessions"),
            F.countDistinct("application").alias("applications"),
            F.sum("volume").alias("total_volume_byte"),
        )
        .select("mobile_no", at("begin").alias("period_start"), at("end").alias("period_end"), "sessions", "applications", "total_volume_byte")
    )


def subscriber_online_periods(spark: SparkSession, root: str, idle_seconds: int = 1800) -> DataFrame:
    """How long and how often people are online: raw sessions joined into periods."""
    return online_periods(Warehouse(spark, root).sessions(), idle_seconds)


def _kept_usage(spark: SparkSession, root: str) -> DataFrame:
    return filter_positive(usage_valid_days(Warehouse(spark, root).usage_daily()), list(DAILY_MEASURES.values()))


def subscriber_month_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly features per subscriber for customer models.

    Usage is summed per top-level category first; the days of a month are the bits of a
    number, so that counting different days needs no second pass.
    """
    keys = ["mobile_no", "subscription_identifier", "month"]
    day_bit = F.expr("shiftleft(1, int(substr(partition_date, 9, 2)) - 1)")
    per_category = (
        _kept_usage(spark, root)
        .groupBy("mobile_no", "subscription_identifier", F.substring("partition_date", 1, 7).alias("month"), "category_level_1")
        .agg(
            F.bit_or(day_bit).alias("days"),
            F.sum("count_trans").alias("visits"),
            F.sum("duration").alias("duration"),
            F.sum("total_byte").alias("volume"),
        )
    )
    ranked = F.struct((-F.col("visits")).alias("visits"), F.col("category_level_1").alias("name"))
    months = per_category.groupBy(*keys).agg(
        F.bit_count(F.bit_or("days")).cast("long").alias("active_days"),
        F.sum("visits").alias("total_visit_count"),
        F.sum("duration").alias("total_visit_duration"),
        F.sum("volume").alias("total_volume_byte"),
        F.count("category_level_1").alias("categories"),
        F.array_min(F.collect_list(F.when(F.col("category_level_1").isNotNull(), ranked))).alias("top"),
    )
    share = -F.col("top.visits").cast("double") / F.col("total_visit_count").cast("double")
    return months.withColumns({"top_category": F.col("top.name"), "top_category_share": share}).drop("top")


def subscriber_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the subscribers first seen in a week, how many are active in each later week."""
    monday = F.trunc(valid_iso_day(F.col("partition_date")), "week")
    weeks = (
        _kept_usage(spark, root)
        .where(F.col("mobile_no").isNotNull())
        .groupBy("mobile_no")
        .agg(F.collect_set(monday).alias("weeks"))
    )
    active = (
        weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
        .groupBy("cohort", "week")
        .agg(F.count("*").alias("active_subscribers"))
    )
    # Everyone of a cohort is active in its first week, so no later week has more.
    size = F.max("active_subscribers").over(Window.partitionBy("cohort"))
    return active.select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"),
        F.expr("datediff(week, cohort) div 7").cast("int").alias("weeks_after"),
        "active_subscribers",
        (F.col("active_subscribers").cast("double") / size.cast("double")).alias("retention"),
    )


# DuckDB statement of the online periods: every session compared with the one before it.
SUBSCRIBER_ONLINE_PERIODS_SQL = """
WITH s AS (
  SELECT msisdn, application, dw_byte + ul_kbyte AS volume, try_strptime(substr(starttime, 1, 14), '%Y%m%d%H%M%S') AS t
  FROM app_sessions
  WHERE msisdn IS NOT NULL AND regexp_matches(starttime, '^[0-9]{14}')
    AND dw_byte > 0 AND ul_kbyte > 0 AND time_cnt > 0 AND duration_sec > 0
),
g AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY msisdn ORDER BY t) > INTERVAL 30 MINUTE, true) AS begins
  FROM s WHERE t IS NOT NULL
),
p AS (SELECT *, sum(begins::INT) OVER (PARTITION BY msisdn ORDER BY t ROWS UNBOUNDED PRECEDING) AS period FROM g)
SELECT msisdn, min(t), max(t), count(*), count(DISTINCT application), CAST(sum(volume) AS BIGINT)
FROM p GROUP BY msisdn, period
"""

_KEPT_USAGE_SQL = f"""
u AS (
  SELECT * FROM app_usage_daily
  WHERE {ALL_DAY_USAGE_SQL}
    AND count_trans > 0 AND duration > 0 AND total_byte > 0 AND download_byte > 0 AND upload_byte > 0
)"""

# DuckDB statement of the monthly features, with the favourite category from a ranking.
SUBSCRIBER_MONTH_FEATURES_SQL = f"""
WITH {_KEPT_USAGE_SQL},
m AS (
  SELECT mobile_no, subscription_identifier AS sub, partition_date[1:7] AS month, count(DISTINCT partition_date) AS days,
         sum(count_trans)::BIGINT AS visits, sum(duration)::BIGINT AS duration, sum(total_byte)::BIGINT AS volume,
         count(DISTINCT category_level_1) AS categories
  FROM u GROUP BY ALL
),
c AS (
  SELECT mobile_no, subscription_identifier AS sub, partition_date[1:7] AS month, category_level_1 AS name, sum(count_trans) AS n
  FROM u WHERE category_level_1 IS NOT NULL GROUP BY ALL
),
top AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY mobile_no, sub, month ORDER BY n DESC, name) = 1)
SELECT m.mobile_no, m.sub, m.month, days, visits, duration, volume, categories, name, n::DOUBLE / visits
FROM m LEFT JOIN top ON m.mobile_no IS NOT DISTINCT FROM top.mobile_no AND m.sub IS NOT DISTINCT FROM top.sub AND m.month = top.month
"""

# DuckDB statement of the retention table, with cohort sizes counted on their own.
SUBSCRIBER_RETENTION_SQL = f"""
WITH {_KEPT_USAGE_SQL},
w AS (SELECT DISTINCT mobile_no, date_trunc('week', partition_date::DATE)::DATE AS week FROM u WHERE mobile_no IS NOT NULL),
f AS (SELECT mobile_no, min(week) AS cohort FROM w GROUP BY mobile_no),
sizes AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m-%d'), ((week - cohort) // 7)::INT, count(*), count(*)::DOUBLE / any_value(size)
FROM w JOIN f USING (mobile_no) JOIN sizes USING (cohort) GROUP BY cohort, week
"""
