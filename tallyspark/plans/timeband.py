"""Time-band job: usage per subscriber number, category and part of day, beside the daily totals.

Sessions of the run day are labelled with a time band, joined to the category master,
counted once per category level and summed. Each band row then meets the subscriber's
daily category totals. By default the daily join compares number, category name and
day only, so a name used at two levels matches twice and several subscriptions on one
number repeat rows; ``match_level=True`` also compares the level.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import iso_day, parse_compact_day, timeband, valid_compact_day, volume_bytes
from tallyspark.operators.filters import filter_day_prefix, filter_positive
from tallyspark.operators.joins import join_categories
from tallyspark.operators.reshape import rename_upload_column, unpivot_levels
from tallyspark.plans.daily import DAILY_MEASURES, daily_category_totals, usage_for_day, usage_valid_days
from tallyspark.session import work_folder
from tallyspark.sources.sinks import write_day_partitions
from tallyspark.sources.tables import Warehouse

BAND_KEYS = ("mobile_no", "category_level", "category_name", "timeband", "event_partition_date")
SESSION_MEASURES = ("dw_byte", "ul_byte", "time_cnt", "duration_sec")
MASTER_LEVELS = ("level_1", "level_2", "level_3", "level_4")


def label_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``timeband`` from the hour and ``event_partition_date`` sliced from ``starttime``."""
    return sessions.withColumns(
        {"timeband": timeband(F.col("ld_hour")), "event_partition_date": iso_day(F.col("starttime"))}
    )


def sessions_for_day(sessions: DataFrame, *yyyymmdd: str) -> DataFrame:
    """Sessions whose start time begins with the run day, or with one of several."""
    return filter_day_prefix(sessions, "starttime", *[parse_compact_day(d) for d in yyyymmdd])


def sessions_valid_days(sessions: DataFrame) -> DataFrame:
    """Sessions whose start time begins with eight digits forming a real date."""
    return sessions.where(valid_compact_day(F.col("starttime")).isNotNull())


def session_level_rows(sessions: DataFrame, master: DataFrame) -> DataFrame:
    """Kept sessions joined to the master, one row per category level.

    A session is kept when download, upload, visits and duration are all above zero. It
    joins every master row of its application (broadcast when the master is small) and
    counts once per category level, NULL names included.
    """
    kept = filter_positive(rename_upload_column(sessions), SESSION_MEASURES)
    labelled = label_sessions(kept).withColumnRenamed("msisdn", "mobile_no")
    joined = join_categories(labelled, master)
    return unpivot_levels(
        joined,
        MASTER_LEVELS,
        ids=["mobile_no", "timeband", "event_partition_date", "priority", *SESSION_MEASURES],
    )


def band_totals_by_priority(sessions: DataFrame, master: DataFrame) -> DataFrame:
    """Per-band totals of the given sessions, apart for each master priority."""
    totals = session_level_rows(sessions, master).groupBy(*BAND_KEYS, "priority").agg(
        F.sum("time_cnt").alias("total_visit_count"),
        F.sum("duration_sec").alias("total_visit_duration"),
        F.sum(volume_bytes(F.col("dw_byte"), F.col("ul_byte"))).alias("total_volume_byte"),
        F.sum("dw_byte").alias("total_download_byte"),
        F.sum("ul_byte").alias("total_upload_byte"),
    )
    return totals.select(*schemas.BAND_TOTALS.fieldNames())


def band_totals(sessions: DataFrame, master: DataFrame) -> DataFrame:
    """Per-band totals of the given sessions (already restricted to the days to run).

    ``priority`` is the smallest non-NULL master priority of the group, whatever order rows
    arrive in. The minimum of a text column needs a sort, so the sessions are first summed
    for each priority, which hashes, and only those sums meet the minimum.
    """
    per_priority = band_totals_by_priority(sessions, master)
    sums = [c for c in per_priority.columns if c.startswith("total_")]
    totals = per_priority.groupBy(*BAND_KEYS).agg(F.min("priority").alias("priority"), *[F.sum(c).alias(c) for c in sums])
    return totals.select(*schemas.BAND_TOTALS.fieldNames())


def attach_daily_totals(bands: DataFrame, daily: DataFrame, match_level: bool = False) -> DataFrame:
    """Inner join of band rows to daily totals; one output row per matching pair.

    ``subscription_identifier`` and the ``*_daily`` columns come from the daily row, the rest
    from the band row. NULL keys never match.
    """
    keys = ["mobile_no", "category_name", "event_partition_date"] + (["category_level"] if match_level else [])
    daily_side = daily.select(
        *keys,
        "subscription_identifier",
        *[F.col(m).alias(f"{m}_daily") for m in DAILY_MEASURES],
    )
    return bands.join(daily_side, keys, "inner").select(*schemas.TIMEBAND_TOTALS.fieldNames())


def timeband_for_day(sessions: DataFrame, master: DataFrame, usage: DataFrame, yyyymmdd: str, match_level: bool = False) -> DataFrame:
    """Band totals of one day beside that day's daily category totals."""
    day = parse_compact_day(yyyymmdd)
    bands = band_totals(sessions_for_day(sessions, day), master)
    iso = datetime.datetime.strptime(day, "%Y%m%d").date().isoformat()
    daily = daily_category_totals(usage_for_day(usage, iso))
    return attach_daily_totals(bands, daily, match_level)


def latest_session_day(sessions: DataFrame) -> str:
    """The most recent real start day of the sessions, as ``yyyyMMdd``."""
    day = sessions.select(valid_compact_day(F.col("starttime")).alias("d")).agg(F.max("d")).first()[0]
    if day is None:
        raise ValueError("the sessions hold no valid start day")
    return day.strftime("%Y%m%d")


def read_timeband_output(spark: SparkSession, output: str, yyyymmdd: str | None = None) -> DataFrame:
    """The time-band output table, or one day of it, with the day kept as text."""
    df = spark.read.schema(schemas.TIMEBAND_TOTALS).parquet(output)
    if yyyymmdd is not None:
        iso = datetime.datetime.strptime(yyyymmdd, "%Y%m%d").date().isoformat()
        df = df.where(F.col("event_partition_date") == F.lit(iso))
    return df.select(*schemas.TIMEBAND_TOTALS.fieldNames())


def run_timeband_job(spark: SparkSession, sessions: DataFrame, master: DataFrame, usage: DataFrame, yyyymmdd: str, output: str, match_level: bool = False) -> DataFrame:
    """Compute one day, replace that day's partition of ``output`` and return it read back."""
    day = parse_compact_day(yyyymmdd)
    iso = datetime.datetime.strptime(day, "%Y%m%d").date().isoformat()
    write_day_partitions(timeband_for_day(sessions, master, usage, day, match_level), output, days=[iso])
    return read_timeband_output(spark, output, day)


def _inputs(spark: SparkSession, root: str):
    wh = Warehouse(spark, root)
    return wh.sessions(), wh.category_master(), wh.usage_daily()


def app_category_timeband(spark: SparkSession, root: str, day: str, output: str | None = None) -> DataFrame:
    """Time-band job for ``day`` (``yyyyMMdd``)."""
    sessions, master, usage = _inputs(spark, root)
    return run_timeband_job(spark, sessions, master, usage, day, output or work_folder(spark, "app_category_timeband", fresh=True))


def app_category_timeband_by_level(spark: SparkSession, root: str, day: str, output: str | None = None) -> DataFrame:
    """Time-band job that also matches the category level when attaching daily totals."""
    sessions, master, usage = _inputs(spark, root)
    out = output or work_folder(spark, "app_category_timeband_by_level", fresh=True)
    return run_timeband_job(spark, sessions, master, usage, day, out, match_level=True)


def app_category_timeband_bands(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Band totals of one day's sessions, before daily totals are attached."""
    sessions, master, _ = _inputs(spark, root)
    return band_totals(sessions_for_day(sessions, parse_compact_day(day)), master)


def app_category_timeband_bands_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Band totals of every real session day in one pass.

    The batch equivalent of the band stream: rebuilding its table from scratch, or
    checking it, needs exactly this result.
    """
    sessions, master, _ = _inputs(spark, root)
    return band_totals(sessions_valid_days(sessions), master)


def app_category_timeband_backfill(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Time-band job for every real start day of the sessions at once.

    Joining on the day as well makes this the union of the one-day runs, computed in a
    single pass with one partition per day.
    """
    sessions, master, usage = _inputs(spark, root)
    bands = band_totals(sessions_valid_days(sessions), master)
    daily = daily_category_totals(usage_valid_days(usage))
    output = output or work_folder(spark, "app_category_timeband_backfill", fresh=True)
    write_day_partitions(attach_daily_totals(bands, daily), output)
    return read_timeband_output(spark, output)


# DuckDB pieces shared by the time-band statements: the run day (latest real start day),
# the band totals of a session selection, and the daily totals of a usage selection.
_RUN_DAY_SQL = """
run AS (
  SELECT strftime(max(try_strptime(substr(starttime, 1, 8), '%Y%m%d')), '%Y%m%d') AS d
  FROM app_sessions WHERE regexp_matches(substr(starttime, 1, 8), '^[0-9]{8}$')
)"""

_BANDS_SQL = """
s AS (
  SELECT msisdn AS mobile_no, application, starttime, time_cnt, duration_sec, dw_byte, ul_kbyte AS ul_byte,
         CASE WHEN ld_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN ld_hour BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN ld_hour BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS timeband,
         substr(starttime, 1, 4) || '-' || substr(starttime, 5, 2) || '-' || substr(starttime, 7, 2) AS event_partition_date
  FROM app_sessions
  WHERE {session_filter}
    AND dw_byte > 0 AND ul_kbyte > 0 AND time_cnt > 0 AND duration_sec > 0
),
j AS (SELECT s.*, m.level_1, m.level_2, m.level_3, m.level_4, m.priority
      FROM s JOIN app_category_master m ON s.application = m.application_id),
u AS (
  SELECT mobile_no, 'level_1' AS category_level, level_1 AS category_name, timeband, event_partition_date, priority, time_cnt, duration_sec, dw_byte, ul_byte FROM j
  UNION ALL SELECT mobile_no, 'level_2', level_2, timeband, event_partition_date, priority, time_cnt, duration_sec, dw_byte, ul_byte FROM j
  UNION ALL SELECT mobile_no, 'level_3', level_3, timeband, event_partition_date, priority, time_cnt, duration_sec, dw_byte, ul_byte FROM j
  UNION ALL SELECT mobile_no, 'level_4', level_4, timeband, event_partition_date, priority, time_cnt, duration_sec, dw_byte, ul_byte FROM j
),
bands AS (
  SELECT mobile_no, category_level, category_name, timeband, event_partition_date,
         min(priority) AS priority,
         CAST(sum(time_cnt) AS BIGINT) AS total_visit_count,
         CAST(sum(duration_sec) AS BIGINT) AS total_visit_duration,
         CAST(sum(dw_byte + ul_byte) AS BIGINT) AS total_volume_byte,
         CAST(sum(dw_byte) AS BIGINT) AS total_download_byte,
         CAST(sum(ul_byte) AS BIGINT) AS total_upload_byte
  FROM u GROUP BY mobile_no, category_level, category_name, timeband, event_partition_date
)"""

_DAILY_SQL = """
k AS (
  SELECT * FROM app_usage_daily
  WHERE {usage_filter}
    AND count_trans > 0 AND duration > 0 AND total_byte > 0 AND download_byte > 0 AND upload_byte > 0
),
dl AS (
  SELECT mobile_no, subscription_identifier, 'level_1' AS category_level, category_level_1 AS category_name, partition_date, count_trans, duration, total_byte, download_byte, upload_byte FROM k
  UNION ALL SELECT mobile_no, subscription_identifier, 'level_2', category_level_2, partition_date, count_trans, duration, total_byte, download_byte, upload_byte FROM k
  UNION ALL SELECT mobile_no, subscription_identifier, 'level_3', category_level_3, partition_date, count_trans, duration, total_byte, download_byte, upload_byte FROM k
  UNION ALL SELECT mobile_no, subscription_identifier, 'level_4', category_level_4, partition_date, count_trans, duration, total_byte, download_byte, upload_byte FROM k
),
daily AS (
  SELECT mobile_no, subscription_identifier, category_level, category_name, partition_date AS event_partition_date,
         CAST(sum(count_trans) AS BIGINT) AS total_visit_count_daily,
         CAST(sum(duration) AS BIGINT) AS total_visit_duration_daily,
         CAST(sum(total_byte) AS BIGINT) AS total_volume_byte_daily,
         CAST(sum(download_byte) AS BIGINT) AS total_download_byte_daily,
         CAST(sum(upload_byte) AS BIGINT) AS total_upload_byte_daily
  FROM dl GROUP BY mobile_no, subscription_identifier, category_level, category_name, partition_date
)"""

ONE_DAY_SESSIONS_SQL = "starts_with(starttime, (SELECT d FROM run))"
ONE_DAY_USAGE_SQL = "partition_date = (SELECT strftime(strptime(d, '%Y%m%d'), '%Y-%m-%d') FROM run)"
ALL_DAY_SESSIONS_SQL = "regexp_matches(substr(starttime, 1, 8), '^[0-9]{8}$') AND try_strptime(substr(starttime, 1, 8), '%Y%m%d') IS NOT NULL"
ALL_DAY_USAGE_SQL = "regexp_matches(partition_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL"

JOINED_SELECT_SQL = """
SELECT d.subscription_identifier, b.mobile_no, b.category_level, b.category_name, b.priority,
       b.total_visit_count, b.total_visit_duration, b.total_volume_byte, b.total_download_byte, b.total_upload_byte,
       d.total_visit_count_daily, d.total_visit_duration_daily, d.total_volume_byte_daily,
       d.total_download_byte_daily, d.total_upload_byte_daily, b.timeband, b.event_partition_date
FROM bands b JOIN daily d
  ON b.mobile_no = d.mobile_no AND b.category_name = d.category_name AND b.event_partition_date = d.event_partition_date{extra}
"""


def timeband_statement(session_filter: str, usage_filter: str | None, tail: str) -> str:
    """A DuckDB statement: the band CTEs over the selected sessions, the daily CTEs over the
    selected usage rows when given, then ``tail``."""
    parts = [_RUN_DAY_SQL, _BANDS_SQL.format(session_filter=session_filter)]
    if usage_filter is not None:
        parts.append(_DAILY_SQL.format(usage_filter=usage_filter))
    return "WITH " + ",".join(parts) + tail


# DuckDB statement of the band totals of the latest session day.
APP_CATEGORY_TIMEBAND_BANDS_SQL = timeband_statement(ONE_DAY_SESSIONS_SQL, None, "\nSELECT * FROM bands\n")
# DuckDB statement of the time-band job for the latest session day.
APP_CATEGORY_TIMEBAND_SQL = timeband_statement(ONE_DAY_SESSIONS_SQL, ONE_DAY_USAGE_SQL, JOINED_SELECT_SQL.format(extra=""))
# DuckDB statement of the level-matched time-band job for the latest session day.
APP_CATEGORY_TIMEBAND_BY_LEVEL_SQL = timeband_statement(
    ONE_DAY_SESSIONS_SQL, ONE_DAY_USAGE_SQL, JOINED_SELECT_SQL.format(extra=" AND b.category_level = d.category_level")
)
# DuckDB statement of the band totals of every real session day.
APP_CATEGORY_TIMEBAND_BANDS_BACKFILL_SQL = timeband_statement(ALL_DAY_SESSIONS_SQL, None, "\nSELECT * FROM bands\n")
# DuckDB statement of the time-band job over every real session day.
APP_CATEGORY_TIMEBAND_BACKFILL_SQL = timeband_statement(ALL_DAY_SESSIONS_SQL, ALL_DAY_USAGE_SQL, JOINED_SELECT_SQL.format(extra=""))
