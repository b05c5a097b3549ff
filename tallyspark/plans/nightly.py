"""Nightly run: both usage jobs for a day and for the earlier days that got late sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import parse_compact_day, parse_run_day
from tallyspark.operators.filters import all_positive
from tallyspark.operators.reshape import rename_upload_column
from tallyspark.plans.daily import DAILY_MEASURES, daily_category_totals, read_daily_output, usage_for_day
from tallyspark.plans.timeband import attach_daily_totals, band_totals, iso_day, read_timeband_output, sessions_for_day
from tallyspark.plans.usage_reports import late_days, with_reject_reason
from tallyspark.session import work_folder
from tallyspark.sources.sinks import write_day_partitions
from tallyspark.sources.tables import Warehouse


def days_to_run(sessions: DataFrame, day: str, since: str) -> list[str]:
    """``day`` and the earlier days with sessions that landed after ``since``, oldest first."""
    late = late_days(sessions, since).where(F.col("event_partition_date") < day)
    return sorted([day, *(r.event_partition_date for r in late.select("event_partition_date").collect())])


def nightly_usage_run(spark: SparkSession, root: str, day: str, since: str, output: str | None = None) -> DataFrame:
    """Run both usage jobs for ``day`` (``yyyyMMdd``) and the days that are late since the last run.

    Each day's partition is replaced in ``<output>/app_category_daily`` and then, from its
    new rows, in ``<output>/app_category_timeband``. All days run together, so the inputs are
    read equally often for one late day and for thirty. Returns the run report: rows read,
    dropped and written for each day and table.
    """
    day = parse_run_day(parse_compact_day(day))
    wh = Warehouse(spark, root)
    sessions, master, usage = wh.sessions(), wh.category_master(), wh.usage_daily()
    output = output or work_folder(spark, "nightly_usage_run", fresh=True)
    daily_table, band_table = f"{output}/app_category_daily", f"{output}/app_category_timeband"
    days = days_to_run(sessions, day, since)
    date = F.col("event_partition_date")
    write_day_partitions(daily_category_totals(usage_for_day(usage, *days)), daily_table, days=days)
    totals = read_daily_output(spark, daily_table).where(date.isin(days))
    bands = band_totals(sessions_for_day(sessions, *[d.replace("-", "") for d in days]), master)
    write_day_partitions(attach_daily_totals(bands, totals), band_table, days=days)

    used = usage.withColumnRenamed("partition_date", "event_partition_date")
    started = rename_upload_column(sessions).withColumn("event_partition_date", iso_day(F.col("starttime")))
    kept = F.coalesce(all_positive(list(DAILY_MEASURES.values())), F.lit(False))
    read = {
        "app_category_daily": used.where(date.isin(days)).withColumn("dropped", ~kept),
        "app_category_timeband": with_reject_reason(started.where(date.isin(days)), master).withColumn("dropped", F.col("reason").isNotNull()),
    }
    written = {"app_category_daily": read_daily_output(spark, daily_table), "app_category_timeband": read_timeband_output(spark, band_table)}
    report = None
    for table in read:
        rows = read[table].groupBy(date).agg(F.count("*").alias("input_rows"), F.count_if("dropped").alias("dropped_rows"))
        out = written[table].where(date.isin(days)).groupBy(date).agg(F.count("*").alias("output_rows"))
        run = spark.createDataFrame([(d, table) for d in days], "event_partition_date string, output_table string")
        part = run.join(rows, "event_partition_date", "left").join(out, "event_partition_date", "left").fillna(0)
        report = part if report is None else report.unionByName(part)
    return report
