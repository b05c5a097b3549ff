"""Weekly rollup of the daily category totals."""

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans import daily


def test_weeks_begin_on_monday(spark):
    day = lambda number, iso, n: (number, None, "level_1", "Media", None, iso, n, n, n, n, n)
    rows = [day("01", "2026-03-01", 1), day("01", "2026-03-02", 2), day("01", "2026-03-08", 4), day(None, "2026-03-08", 8), day("01", "2026-03-09", 16)]
    names = ["mobile_no", "subscription_identifier", "category_level", "category_name", "priority", "event_partition_date"]
    kinds = ", ".join([*(f"{n} string" for n in names), *(f"{n} long" for n in schemas.DAILY_CATEGORY_TOTALS.fieldNames() if n.startswith("total_"))])
    weeks = daily.weekly_category_totals(spark.createDataFrame(rows, kinds)).collect()
    found = {(r.mobile_no, r.week_start): (r.active_days, r.total_visit_count) for r in weeks}
    assert found == {("01", "2026-02-23"): (1, 1), ("01", "2026-03-02"): (2, 6), (None, "2026-03-02"): (1, 8), ("01", "2026-03-09"): (1, 16)}


def test_weeks_sum_to_the_days(spark, sf0001):
    total = lambda df: df.agg(F.sum("total_visit_count"), F.sum("total_volume_byte")).first()
    assert total(daily.app_category_weekly(spark, sf0001)) == total(daily.app_category_daily_backfill(spark, sf0001))
