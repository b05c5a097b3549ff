"""Invariants the jobs promise, checked on the test warehouse."""

from pyspark.sql import functions as F

from tallyspark.plans import daily, timeband, usage_reports
from tallyspark.sources.tables import Warehouse
from tests.conftest import normalized

DAY = "20260315"


def test_level_matched_rows_have_unique_keys_and_band_totals(spark, sf001):
    keys = ["subscription_identifier", "mobile_no", "category_level", "category_name", "timeband", "event_partition_date"]
    wh = Warehouse(spark, sf001)
    rows = timeband.timeband_for_day(wh.sessions(), wh.category_master(), wh.usage_daily(), DAY, match_level=True)
    assert rows.groupBy(*keys).count().where("count > 1").count() == 0
    bands = timeband.app_category_timeband_bands(spark, sf001, day=DAY)
    band_keys = ["mobile_no", "category_level", "category_name", "timeband", "event_partition_date"]
    joined = rows.select(*band_keys, "total_visit_count").join(
        bands.select(*band_keys, F.col("total_visit_count").alias("band_visits")), band_keys
    )
    assert joined.where(F.col("total_visit_count") != F.col("band_visits")).count() == 0
    assert joined.count() == rows.count()


def test_pivot_columns_add_up(spark, sf001):
    pivot = usage_reports.timeband_pivot(spark, sf001, day=DAY)
    bands = timeband.app_category_timeband_bands(spark, sf001, day=DAY)
    keys = ["mobile_no", "category_level", "category_name", "event_partition_date"]
    totals = bands.groupBy(*keys).agg(F.sum("total_visit_count").alias("visits"))
    summed = pivot.select(*keys, (F.col("morning_visits") + F.col("afternoon_visits") + F.col("evening_visits") + F.col("night_visits")).alias("visits"))
    assert normalized(summed.collect()) == normalized(totals.collect())


def test_backfills_equal_the_one_day_runs(spark, sf001):
    day_rows = daily.app_category_daily(spark, sf001, day="2026-03-15")
    backfill = daily.app_category_daily_backfill(spark, sf001).where(F.col("event_partition_date") == "2026-03-15")
    assert normalized(day_rows.collect()) == normalized(backfill.collect())
    band_day = timeband.app_category_timeband(spark, sf001, day=DAY)
    band_backfill = timeband.app_category_timeband_backfill(spark, sf001).where(F.col("event_partition_date") == "2026-03-15")
    assert normalized(band_day.collect()) == normalized(band_backfill.collect())


def test_four_level_rows_per_master_row(spark, sf001):
    master = Warehouse(spark, sf001).category_master()
    assert usage_reports.category_levels(spark, sf001).count() == 4 * master.count()
