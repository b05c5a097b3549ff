"""Checks and reports around the usage jobs: feed quality, master gaps and usage profiles."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import parse_compact_day, valid_compact_day
from tallyspark.operators.filters import all_positive, filter_positive
from tallyspark.operators.joins import join_categories
from tallyspark.operators.ranking import top_k_per_group
from tallyspark.operators.reshape import rename_upload_column, unpivot_levels
from tallyspark.plans.daily import APP_CATEGORY_DAILY_BACKFILL_SQL, DAILY_MEASURES, LEVEL_COLUMNS, usage_valid_days
from tallyspark.plans.timeband import (
    JOINED_SELECT_SQL,
    ONE_DAY_SESSIONS_SQL,
    ONE_DAY_USAGE_SQL,
    MASTER_LEVELS,
    SESSION_MEASURES,
    label_sessions,
    latest_session_day,
    session_level_rows,
    sessions_for_day,
    sessions_valid_days,
    timeband_statement,
    timeband_for_day,
)
from tallyspark.schemas import APP_CATEGORY_MASTER, APP_USAGE_DAILY
from tallyspark.sources.tables import Warehouse

# Why the time-band job drops a session.
REJECT_REASONS = ("non_positive_measure", "unknown_application")
SESSION_COLUMNS = ("msisdn", "application", "starttime", "ld_hour", "time_cnt", "duration_sec", "dw_byte", "ul_kbyte")


def _day(sessions: DataFrame, day: str | None) -> str:
    return parse_compact_day(day) if day is not None else latest_session_day(sessions)


def session_timebands(spark: SparkSession, root: str) -> DataFrame:
    """Every session with its part of day and its usage day sliced from ``starttime``."""
    s = label_sessions(Warehouse(spark, root).sessions())
    return s.select("msisdn", "starttime", "ld_hour", "timeband", "event_partition_date")


def session_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every session paired with each master row of its application; unknown ones drop out."""
    wh = Warehouse(spark, root)
    joined = join_categories(wh.sessions(), wh.category_master())
    return joined.select(*SESSION_COLUMNS, *MASTER_LEVELS, "priority")


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    """The master as one row per application and level, NULL names kept."""
    master = Warehouse(spark, root).category_master()
    return unpivot_levels(master, MASTER_LEVELS, ids=["application_id", "priority"]).select(
        "application_id", "category_level", "category_name", "priority"
    )


def master_duplicate_apps(spark: SparkSession, root: str) -> DataFrame:
    """Application ids listed more than once in the master, with how many rows differ.

    Rows are first counted per distinct full row (NULLs equal), then per id, so exact copies
    are combined before any id is regrouped.
    """
    master = Warehouse(spark, root).category_master()
    copies = master.groupBy(*APP_CATEGORY_MASTER.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    per_id = copies.groupBy("application_id").agg(
        F.sum("n").alias("master_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("master_rows") > 1)


def unknown_applications(spark: SparkSession, root: str) -> DataFrame:
    """Session application ids missing from the master, with their sessions and subscribers."""
    wh = Warehouse(spark, root)
    known = wh.category_master().select(F.col("application_id").alias("application")).distinct()
    unknown = wh.sessions().where(F.col("application").isNotNull()).join(known, "application", "left_anti")
    return unknown.groupBy("application").agg(
        F.count(F.lit(1)).alias("session_rows"), F.countDistinct("msisdn").alias("subscribers")
    )


def usage_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per usage day: rows, distinct rows (all columns, NULLs equal) and exact repeats."""
    usage = Warehouse(spark, root).usage_daily()
    copies = usage.groupBy(*APP_USAGE_DAILY.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    per_day = copies.groupBy("partition_date").agg(
        F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def shared_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber numbers carrying two or more distinct subscriptions over the whole table."""
    usage = Warehouse(spark, root).usage_daily().where(F.col("mobile_no").isNotNull())
    subs = usage.groupBy("mobile_no").agg(F.countDistinct("subscription_identifier").alias("subscriptions"))
    return subs.where(F.col("subscriptions") >= 2)


def fold_name(c):
    """A category name with surrounding white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def category_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Master names that differ only in case or surrounding white space.

    The usage jobs compare names exactly, so each spelling is a separate category there.
    """
    master = Warehouse(spark, root).category_master()
    names = unpivot_levels(master, MASTER_LEVELS, ids=[]).where(F.col("category_name").isNotNull())
    folded = names.withColumn("folded_name", fold_name(F.col("category_name")))
    per_form = folded.groupBy("folded_name").agg(
        F.countDistinct("category_name").alias("spellings"), F.count(F.lit(1)).alias("occurrences")
    )
    return per_form.where(F.col("spellings") >= 2)


def late_days(sessions: DataFrame, cutoff: str) -> DataFrame:
    """Usage days that received sessions after ``cutoff`` (a timestamp without time zone)."""
    day = valid_compact_day(F.col("starttime"))
    late = sessions.where(F.col("load_ts") > F.lit(cutoff).cast("timestamp_ntz")).withColumn("d", day).where(F.col("d").isNotNull())
    return late.groupBy(F.date_format("d", "yyyy-MM-dd").alias("event_partition_date")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("load_ts").alias("last_load_ts")
    )


def late_days_to_rerun(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Days to re-run because rows landed after ``cutoff``.

    By default the cutoff is midnight starting the latest session day, the moment the last
    daily run would have closed the day before it.
    """
    sessions = Warehouse(spark, root).sessions()
    if cutoff is None:
        cutoff = datetime.datetime.strptime(latest_session_day(sessions), "%Y%m%d").strftime("%Y-%m-%d 00:00:00")
    return late_days(sessions, cutoff)


def session_rejects(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Sessions of one day that the time-band job drops, each with its reason.

    ``non_positive_measure`` comes first; otherwise ``unknown_application`` when no master row
    has the application id (a NULL application is unknown).
    """
    wh = Warehouse(spark, root)
    sessions = wh.sessions()
    s = rename_upload_column(sessions_for_day(sessions, _day(sessions, day)))
    cols = ["msisdn", "application", "starttime", "ld_hour", "time_cnt", "duration_sec", "dw_byte", "ul_byte"]
    return with_reject_reason(s, wh.category_master()).where(F.col("reason").isNotNull()).select(*cols, "reason")


def with_reject_reason(sessions: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``reason``: why the time-band job drops a session, NULL if it keeps it."""
    known = master.select("application_id").distinct().withColumn("known", F.lit(True))
    joined = sessions.join(known, sessions["application"] == known["application_id"], "left")
    reason = F.when(~F.coalesce(all_positive(SESSION_MEASURES), F.lit(False)), F.lit("non_positive_measure")).when(
        F.col("known").isNull(), F.lit("unknown_application")
    )
    return joined.withColumn("reason", reason)


def session_reject_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each usage day's sessions that the time-band job drops, by reason.

    Every day with a session has one row for each reason, also where no session has it, so
    that a feed's quality can be followed from day to day. Sessions without a real start
    day are left out.
    """
    wh = Warehouse(spark, root)
    sessions = sessions_valid_days(rename_upload_column(wh.sessions()))
    day = F.date_format(valid_compact_day(F.col("starttime")), "yyyy-MM-dd").alias("event_partition_date")
    rejected = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    per_day = with_reject_reason(sessions, wh.category_master()).groupBy(day).agg(F.count(F.lit(1)).alias("sessions"), *rejected)
    rows = per_day.unpivot(["event_partition_date", "sessions"], list(REJECT_REASONS), "reason", "rejected_sessions")
    return rows.select(
        "event_partition_date", "reason", "sessions", "rejected_sessions",
        (F.col("rejected_sessions").cast("double") / F.col("sessions").cast("double")).alias("reject_share"),
    )


def _by_level_for_day(spark: SparkSession, root: str, day: str | None) -> DataFrame:
    wh = Warehouse(spark, root)
    sessions = wh.sessions()
    return timeband_for_day(sessions, wh.category_master(), wh.usage_daily(), _day(sessions, day), match_level=True)


def _share(part: str, whole: str):
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def timeband_share_of_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Share of the daily visits and volume of each category that falls in each band."""
    rows = _by_level_for_day(spark, root, day)
    return rows.select(
        "subscription_identifier",
        "mobile_no",
        "category_level",
        "category_name",
        "timeband",
        "event_partition_date",
        _share("total_visit_count", "total_visit_count_daily").alias("visit_share"),
        _share("total_volume_byte", "total_volume_byte_daily").alias("volume_share"),
    )


def timeband_daily_gap(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Band totals summed per subscriber category next to the daily totals, and their gap."""
    rows = _by_level_for_day(spark, root, day)
    keys = ["subscription_identifier", "mobile_no", "category_level", "category_name", "event_partition_date"]
    per_key = rows.groupBy(*keys).agg(
        F.sum("total_visit_count").alias("band_visit_count"),
        F.max("total_visit_count_daily").alias("daily_visit_count"),
        F.sum("total_volume_byte").alias("band_volume_byte"),
        F.max("total_volume_byte_daily").alias("daily_volume_byte"),
    )
    return per_key.select(
        *keys,
        "band_visit_count",
        "daily_visit_count",
        (F.col("band_visit_count") - F.col("daily_visit_count")).alias("visit_gap"),
        "band_volume_byte",
        "daily_volume_byte",
        (F.col("band_volume_byte") - F.col("daily_volume_byte")).alias("volume_gap"),
    )


def timeband_pivot(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Visits per subscriber number and category with one column per time band.

    Summed straight from the per-level session rows in one aggregation; a band without
    sessions gives 0.
    """
    wh = Warehouse(spark, root)
    sessions = wh.sessions()
    rows = session_level_rows(sessions_for_day(sessions, _day(sessions, day)), wh.category_master())

    def band(name: str):
        return F.sum(F.when(F.col("timeband") == name, F.col("time_cnt")).otherwise(F.lit(0)))

    return rows.groupBy("mobile_no", "category_level", "category_name", "event_partition_date").agg(
        band("Morning").alias("morning_visits"),
        band("Afternoon").alias("afternoon_visits"),
        band("Evening").alias("evening_visits"),
        band("Night").alias("night_visits"),
    )


def _kept_levels(spark: SparkSession, root: str) -> DataFrame:
    usage = filter_positive(usage_valid_days(Warehouse(spark, root).usage_daily()), list(DAILY_MEASURES.values()))
    return unpivot_levels(
        usage.withColumnRenamed("partition_date", "event_partition_date"),
        LEVEL_COLUMNS,
        ids=["mobile_no", "event_partition_date", "count_trans", "total_byte"],
    )


def category_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per day and category: distinct subscriber numbers, visits and volume.

    Summing the daily job's totals over a category equals summing the kept rows directly,
    so this aggregates the usage rows once instead of aggregating twice.
    """
    return _kept_levels(spark, root).groupBy("event_partition_date", "category_level", "category_name").agg(
        F.countDistinct("mobile_no").alias("subscribers"),
        F.sum("count_trans").alias("total_visit_count"),
        F.sum("total_byte").alias("total_volume_byte"),
    )


def subscriber_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's daily visits per top-level category and their share of the day.

    Built from the kept daily usage rows at ``level_1`` (the daily job's filter), per mobile
    number, subscription and day. The window sums one subscriber-day's categories, a
    handful of rows however many usage rows stand behind them.
    """
    usage = filter_positive(usage_valid_days(Warehouse(spark, root).usage_daily()), list(DAILY_MEASURES.values()))
    keys = ["mobile_no", "subscription_identifier", "partition_date"]
    per_category = usage.groupBy(*keys, "category_level_1").agg(F.sum("count_trans").alias("total_visit_count"))
    day_total = F.sum("total_visit_count").over(Window.partitionBy(*keys))
    return per_category.select(
        "mobile_no",
        "subscription_identifier",
        F.col("partition_date").alias("event_partition_date"),
        F.col("category_level_1").alias("category_name"),
        "total_visit_count",
        (F.col("total_visit_count").cast("double") / day_total.cast("double")).alias("visit_share"),
    )


def category_visit_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits per category with the change from that category's previous usage day.

    ``previous_day`` is the category's latest earlier day with visits, NULL on its first
    day. The window groups one category's days, so each task holds one row per day of
    history, never the subscribers behind them.
    """
    per_day = _kept_levels(spark, root).groupBy("category_level", "category_name", "event_partition_date").agg(
        F.sum("count_trans").alias("total_visit_count")
    )
    w = Window.partitionBy("category_level", "category_name").orderBy("event_partition_date")
    previous = F.lag("total_visit_count").over(w)
    return per_day.select(
        "category_level",
        "category_name",
        "event_partition_date",
        "total_visit_count",
        F.lag("event_partition_date").over(w).alias("previous_day"),
        (F.col("total_visit_count") - previous).alias("visit_change"),
    )


# log2 of the number of hashes that the sketch behind the approximate reach keeps.
REACH_LG_K = 12


def category_daily_reach_approx(spark: SparkSession, root: str, lg_k: int = REACH_LG_K) -> DataFrame:
    """Like `category_daily_reach`, counting subscribers with a mergeable theta sketch.

    The sketch keeps the smallest hashes of a group, which don't depend on the order or the
    partitions of the rows. Groups below its size are counted exactly. The same sketches
    (``theta_sketch_agg``) can be stored per day and united for any range of days.
    """
    return _kept_levels(spark, root).groupBy("event_partition_date", "category_level", "category_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("mobile_no", lg_k)).alias("subscribers_approx"),
        F.sum("count_trans").alias("total_visit_count"),
        F.sum("total_byte").alias("total_volume_byte"),
    )


def top_subscribers_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` subscriber numbers with the most daily volume per day, ties by number."""
    usage = filter_positive(Warehouse(spark, root).usage_daily(), list(DAILY_MEASURES.values()))
    per_number = (
        usage.where(F.col("mobile_no").isNotNull())
        .groupBy("partition_date", "mobile_no")
        .agg(F.sum("total_byte").alias("total_volume_byte"))
    )
    ranked = top_k_per_group(per_number, ["partition_date"], [F.desc("total_volume_byte"), F.asc("mobile_no")], k)
    return ranked.select(
        F.col("partition_date").alias("event_partition_date"), "rank", "mobile_no", "total_volume_byte"
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the reports, over tables registered as views under their names.
# ---------------------------------------------------------------------------------------

_TIMEBAND_CASE = (
    "CASE WHEN ld_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN ld_hour BETWEEN 12 AND 17 THEN 'Afternoon' "
    "WHEN ld_hour BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END"
)
_SLICED_DAY = "substr(starttime, 1, 4) || '-' || substr(starttime, 5, 2) || '-' || substr(starttime, 7, 2)"
_SESSION_RUN_DAY = """
WITH run AS (
  SELECT max(try_strptime(substr(starttime, 1, 8), '%Y%m%d')) AS t FROM app_sessions
  WHERE regexp_matches(substr(starttime, 1, 8), '^[0-9]{8}$')
)"""

# Sessions labelled with part of day and sliced usage day.
SESSION_TIMEBANDS_SQL = f"""
SELECT msisdn, starttime, ld_hour, {_TIMEBAND_CASE} AS timeband, {_SLICED_DAY} AS event_partition_date
FROM app_sessions
"""

# Sessions paired with every master row of their application.
SESSION_CATEGORIES_SQL = """
SELECT s.msisdn, s.application, s.starttime, s.ld_hour, s.time_cnt, s.duration_sec, s.dw_byte, s.ul_kbyte,
       m.level_1, m.level_2, m.level_3, m.level_4, m.priority
FROM app_sessions s JOIN app_category_master m ON s.application = m.application_id
"""

# The master as four rows per master row.
CATEGORY_LEVELS_SQL = """
SELECT application_id, 'level_1' AS category_level, level_1 AS category_name, priority FROM app_category_master
UNION ALL SELECT application_id, 'level_2', level_2, priority FROM app_category_master
UNION ALL SELECT application_id, 'level_3', level_3, priority FROM app_category_master
UNION ALL SELECT application_id, 'level_4', level_4, priority FROM app_category_master
"""

# Ids with several master rows and their number of distinct rows.
MASTER_DUPLICATE_APPS_SQL = """
SELECT application_id, count(*) AS master_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM app_category_master x WHERE x.application_id = m.application_id)) AS distinct_rows
FROM app_category_master m GROUP BY application_id HAVING count(*) > 1
"""

# Session applications missing from the master.
UNKNOWN_APPLICATIONS_SQL = """
SELECT application, count(*) AS session_rows, count(DISTINCT msisdn) AS subscribers
FROM app_sessions s
WHERE application IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM app_category_master m WHERE m.application_id = s.application)
GROUP BY application
"""

# Rows, distinct rows and repeats per usage day.
USAGE_DUPLICATE_REPORT_SQL = """
WITH t AS (SELECT partition_date, count(*) AS total_rows FROM app_usage_daily GROUP BY partition_date),
d AS (SELECT partition_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM app_usage_daily) GROUP BY partition_date)
SELECT t.partition_date, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows
FROM t JOIN d ON t.partition_date = d.partition_date
"""

# Numbers with two or more subscriptions.
SHARED_NUMBERS_SQL = """
SELECT mobile_no, count(DISTINCT subscription_identifier) AS subscriptions
FROM app_usage_daily WHERE mobile_no IS NOT NULL
GROUP BY mobile_no HAVING count(DISTINCT subscription_identifier) >= 2
"""

# Master names that fold to the same trimmed lower-case form.
CATEGORY_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT level_1 AS name FROM app_category_master UNION ALL SELECT level_2 FROM app_category_master
  UNION ALL SELECT level_3 FROM app_category_master UNION ALL SELECT level_4 FROM app_category_master
),
f AS (SELECT name, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS folded_name FROM n WHERE name IS NOT NULL)
SELECT folded_name, count(DISTINCT name) AS spellings, count(*) AS occurrences
FROM f GROUP BY folded_name HAVING count(DISTINCT name) >= 2
"""

# Days with sessions landed after midnight of the latest session day.
LATE_DAYS_TO_RERUN_SQL = _SESSION_RUN_DAY + """,
l AS (
  SELECT load_ts, try_strptime(substr(starttime, 1, 8), '%Y%m%d') AS d FROM app_sessions
  WHERE regexp_matches(substr(starttime, 1, 8), '^[0-9]{8}$') AND load_ts > (SELECT t FROM run)
)
SELECT strftime(d, '%Y-%m-%d') AS event_partition_date, count(*) AS late_rows, max(load_ts) AS last_load_ts
FROM l WHERE d IS NOT NULL GROUP BY 1
"""

# Dropped sessions of the latest session day with their reason.
SESSION_REJECTS_SQL = _SESSION_RUN_DAY + """,
s AS (SELECT * FROM app_sessions WHERE starts_with(starttime, (SELECT strftime(t, '%Y%m%d') FROM run))),
r AS (
  SELECT msisdn, application, starttime, ld_hour, time_cnt, duration_sec, dw_byte, ul_kbyte AS ul_byte,
         CASE WHEN NOT coalesce(dw_byte > 0 AND ul_kbyte > 0 AND time_cnt > 0 AND duration_sec > 0, false) THEN 'non_positive_measure'
              WHEN NOT EXISTS (SELECT 1 FROM app_category_master m WHERE m.application_id = s.application) THEN 'unknown_application'
         END AS reason
  FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_BY_LEVEL_CTE = ",\nbl AS (" + JOINED_SELECT_SQL.format(extra=" AND b.category_level = d.category_level") + ")\n"

# Band shares of the daily totals for the latest session day.
TIMEBAND_SHARE_OF_DAY_SQL = timeband_statement(
    ONE_DAY_SESSIONS_SQL,
    ONE_DAY_USAGE_SQL,
    _BY_LEVEL_CTE
    + """SELECT subscription_identifier, mobile_no, category_level, category_name, timeband, event_partition_date,
       CASE WHEN total_visit_count_daily <> 0 THEN total_visit_count::DOUBLE / total_visit_count_daily END AS visit_share,
       CASE WHEN total_volume_byte_daily <> 0 THEN total_volume_byte::DOUBLE / total_volume_byte_daily END AS volume_share
FROM bl
""",
)

# Band totals against daily totals for the latest session day.
TIMEBAND_DAILY_GAP_SQL = timeband_statement(
    ONE_DAY_SESSIONS_SQL,
    ONE_DAY_USAGE_SQL,
    _BY_LEVEL_CTE
    + """SELECT subscription_identifier, mobile_no, category_level, category_name, event_partition_date,
       CAST(sum(total_visit_count) AS BIGINT) AS band_visit_count, max(total_visit_count_daily) AS daily_visit_count,
       CAST(sum(total_visit_count) - max(total_visit_count_daily) AS BIGINT) AS visit_gap,
       CAST(sum(total_volume_byte) AS BIGINT) AS band_volume_byte, max(total_volume_byte_daily) AS daily_volume_byte,
       CAST(sum(total_volume_byte) - max(total_volume_byte_daily) AS BIGINT) AS volume_gap
FROM bl GROUP BY subscription_identifier, mobile_no, category_level, category_name, event_partition_date
""",
)

# Visits per band as columns, from the band totals of the latest session day.
TIMEBAND_PIVOT_SQL = timeband_statement(
    ONE_DAY_SESSIONS_SQL,
    None,
    """
SELECT mobile_no, category_level, category_name, event_partition_date,
       CAST(coalesce(sum(CASE WHEN timeband = 'Morning' THEN total_visit_count END), 0) AS BIGINT) AS morning_visits,
       CAST(coalesce(sum(CASE WHEN timeband = 'Afternoon' THEN total_visit_count END), 0) AS BIGINT) AS afternoon_visits,
       CAST(coalesce(sum(CASE WHEN timeband = 'Evening' THEN total_visit_count END), 0) AS BIGINT) AS evening_visits,
       CAST(coalesce(sum(CASE WHEN timeband = 'Night' THEN total_visit_count END), 0) AS BIGINT) AS night_visits
FROM bands GROUP BY mobile_no, category_level, category_name, event_partition_date
""",
)

# Reach per day and category, summed from the daily job's output over every day.
CATEGORY_DAILY_REACH_SQL = f"""
SELECT event_partition_date, category_level, category_name, count(DISTINCT mobile_no) AS subscribers,
       CAST(sum(total_visit_count) AS BIGINT) AS total_visit_count, CAST(sum(total_volume_byte) AS BIGINT) AS total_volume_byte
FROM ({APP_CATEGORY_DAILY_BACKFILL_SQL}) GROUP BY event_partition_date, category_level, category_name
"""

# Each subscriber's daily visits per top-level category and their share of the day.
SUBSCRIBER_CATEGORY_MIX_SQL = """
WITH k AS (
  SELECT * FROM app_usage_daily
  WHERE regexp_matches(partition_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL
    AND count_trans > 0 AND duration > 0 AND total_byte > 0 AND download_byte > 0 AND upload_byte > 0
),
c AS (
  SELECT mobile_no, subscription_identifier, partition_date, category_level_1, sum(count_trans) AS visits
  FROM k GROUP BY mobile_no, subscription_identifier, partition_date, category_level_1
)
SELECT mobile_no, subscription_identifier, partition_date AS event_partition_date, category_level_1 AS category_name,
       CAST(visits AS BIGINT) AS total_visit_count,
       CAST(visits AS DOUBLE) / CAST(sum(visits) OVER (PARTITION BY mobile_no, subscription_identifier, partition_date) AS DOUBLE) AS visit_share
FROM c
"""

# Daily category visits with the change from the category's previous day.
CATEGORY_VISIT_TREND_SQL = f"""
WITH r AS ({CATEGORY_DAILY_REACH_SQL})
SELECT category_level, category_name, event_partition_date, total_visit_count,
       lag(event_partition_date) OVER w AS previous_day,
       total_visit_count - lag(total_visit_count) OVER w AS visit_change
FROM r
WINDOW w AS (PARTITION BY category_level, category_name ORDER BY event_partition_date)
"""

# Ten largest numbers by volume per usage day.
TOP_SUBSCRIBERS_BY_VOLUME_SQL = """
WITH v AS (
  SELECT partition_date, mobile_no, sum(total_byte) AS vol FROM app_usage_daily
  WHERE mobile_no IS NOT NULL AND count_trans > 0 AND duration > 0 AND total_byte > 0 AND download_byte > 0 AND upload_byte > 0
  GROUP BY partition_date, mobile_no
),
r AS (SELECT *, row_number() OVER (PARTITION BY partition_date ORDER BY vol DESC, mobile_no ASC) AS rk FROM v)
SELECT partition_date AS event_partition_date, CAST(rk AS INTEGER) AS rank, mobile_no, CAST(vol AS BIGINT) AS total_volume_byte
FROM r WHERE rk <= 10
"""
