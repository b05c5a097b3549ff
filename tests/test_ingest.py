"""Landing jobs: curated plus quarantined rows equal the input; bad inputs are rejected."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans import ingest
from tallyspark.sources.tables import Warehouse, conform, read_sessions


def test_sales_rows_are_conserved(spark, sf001):
    wh = Warehouse(spark, sf001)
    for table, amount, source in [(wh.sales_detail(), "total_amount", "detail"), (wh.sales_promotion(), "discount_amount", "promotion")]:
        curated, bad = ingest.split_sales(table, amount, source)
        assert curated.count() + bad.count() == table.count()
        assert bad.where(F.col("reason").isNull()).count() == 0


def test_sales_quarantine_reasons(spark):
    day = datetime.date(2024, 1, 1)
    rows = [("L1", day, "7", "P1", "1.00"), ("L1", day, "X7", "P1", "1.00"), ("L1", day, "7", "P1", "N/A"), ("L1", day, None, "P1", None)]
    detail = spark.createDataFrame(rows, schemas.SALES_DETAIL)
    curated, bad = ingest.split_sales(detail, "total_amount", "detail")
    assert curated.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["bad_amount", "bad_running_no", "bad_running_no"]


def test_sessions_split_on_real_start_day(spark, sf001):
    raw = Warehouse(spark, sf001).sessions()
    curated, rejected = ingest.split_sessions(raw)
    assert curated.count() + rejected.count() == raw.count()
    assert "ul_byte" in curated.columns and "ul_kbyte" not in curated.columns
    assert curated.where(F.col("event_partition_date").isNull()).count() == 0


def test_usage_days_split(spark, sf001):
    usage = Warehouse(spark, sf001).usage_daily()
    curated, rejected = ingest.split_usage_days(usage)
    assert curated.count() + rejected.count() == usage.count()


def test_missing_column_is_rejected(spark):
    df = spark.createDataFrame([("a",)], "mobile_no string")
    with pytest.raises(ValueError, match="lacks required columns"):
        conform(df, schemas.APP_USAGE_DAILY)


def test_both_upload_columns_are_rejected(spark):
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    spark.createDataFrame([(1, 2)], "ul_kbyte bigint, ul_byte bigint").write.mode("overwrite").parquet(folder)
    with pytest.raises(ValueError, match="both ul_kbyte and ul_byte"):
        read_sessions(spark, folder)


def test_a_landed_feed_needs_its_own_upload_column(spark, tmp_path):
    named = [f.name if f.name != "ul_kbyte" else "ul_byte" for f in schemas.APP_SESSIONS]
    spark.createDataFrame([], schemas.APP_SESSIONS).toDF(*named).write.parquet(f"{tmp_path}/app_sessions.parquet")
    with pytest.raises(ValueError, match="lacks required columns"):
        ingest.ingest_app_sessions(spark, str(tmp_path), f"{tmp_path}/out")
    assert Warehouse(spark, str(tmp_path)).sessions().count() == 0


def test_two_loads_keep_all_rows(spark):
    output = tempfile.mkdtemp(prefix="ingest-test-")
    for load, days in (("a", ["2024-01-15", "bad"]), ("b", ["2024-01-16", None, "2024-02-30"]), ("b", ["2024-01-16", None, "2024-02-30"])):
        root = tempfile.mkdtemp(prefix="ingest-test-")
        rows = [("0811", "S1", "Media", "Video", "Video", None, 1, 2, 3, 1, 1, day) for day in days]
        spark.createDataFrame(rows, schemas.APP_USAGE_DAILY).write.parquet(f"{root}/app_usage_daily.parquet")
        ingest.ingest_usage_daily(spark, root, output, load)
    assert spark.read.parquet(f"{output}/curated").count() == 2
    assert spark.read.parquet(f"{output}/quarantine").count() == 3
