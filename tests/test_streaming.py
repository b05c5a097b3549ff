"""Streaming merges: the result equals the batch job, survives a restart and a replayed batch."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans.daily import DAILY_KEYS, daily_category_totals, usage_valid_days
from tallyspark.plans.timeband import band_totals, sessions_valid_days
from tallyspark.streaming import jobs, merge
from tallyspark.streaming.merge import read_merged_table
from tallyspark.sources.tables import Warehouse
from tests.conftest import normalized


def test_band_stream_resumes_and_counts_late_rows(spark, sf001):
    wh = Warehouse(spark, sf001)
    raw = spark.read.parquet(wh.path("app_sessions"))
    master = wh.category_master()
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    cut = datetime.datetime(2026, 3, 16)
    raw.where(F.col("load_ts") < cut).repartition(2).write.mode("append").parquet(landing)
    jobs.session_band_stream(spark, landing, master, target, ckpt, max_files_per_trigger=1)
    raw.where(F.col("load_ts") >= cut).repartition(2).write.mode("append").parquet(landing)
    jobs.session_band_stream(spark, landing, master, target, ckpt, max_files_per_trigger=1)
    expected = band_totals(sessions_valid_days(wh.sessions()), master)
    assert normalized(jobs.band_stream_result(spark, target).collect()) == normalized(expected.collect())


@pytest.fixture
def totals(spark):
    rows = [("0811", "S1", "Media", "Video", "Video", None, 1, 2, 3, 1, 1, day) for day in ("2024-01-15", "2024-01-16")]
    return daily_category_totals(usage_valid_days(spark.createDataFrame(rows, schemas.APP_USAGE_DAILY)))


def _merged(spark, target):
    rows = read_merged_table(spark, target, schemas.DAILY_CATEGORY_TOTALS, DAILY_KEYS).collect()
    assert len(rows) in (0, 8)
    return {r.total_visit_count for r in rows}


def test_replayed_batch_is_not_merged_twice(spark, totals, monkeypatch):
    monkeypatch.setattr(merge, "FOLD_EVERY", 3)
    target = tempfile.mkdtemp(prefix="merge-test-") + "/t"
    for batch in (0, 0, 1, 2, 2, 3):
        merge.merge_into_day_table(totals, batch, target, schemas.DAILY_CATEGORY_TOTALS, DAILY_KEYS)
        assert _merged(spark, target) == {batch + 1}


@pytest.mark.parametrize("published", [False, True])
def test_batch_that_dies_around_publishing_counts_once(spark, totals, monkeypatch, published):
    target = tempfile.mkdtemp(prefix="merge-test-") + "/t"
    args = (target, schemas.DAILY_CATEGORY_TOTALS, DAILY_KEYS)
    merge.merge_into_day_table(totals, 0, *args)
    publish = merge._publish

    def die(*given):
        if published:
            publish(*given)
        raise KeyboardInterrupt

    monkeypatch.setattr(merge, "_publish", die)
    with pytest.raises(KeyboardInterrupt):
        merge.merge_into_day_table(totals, 1, *args)
    assert _merged(spark, target) == ({2} if published else {1})
    monkeypatch.setattr(merge, "_publish", publish)
    merge.merge_into_day_table(totals, 1, *args)
    assert _merged(spark, target) == {2}


def test_a_batch_is_shuffled_once(spark, sf0001, tmp_path):
    """The sums by key are the only step of a batch that moves rows between tasks."""
    wh, plans = Warehouse(spark, sf0001), []
    merged = jobs.merge_into_day_table
    spark.read.parquet(wh.path("app_sessions")).write.parquet(f"{tmp_path}/landing")

    def seen(totals, *args):
        plans.append(totals._jdf.queryExecution().optimizedPlan().toString())
        merged(totals, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "merge_into_day_table", seen)
        jobs.session_band_stream(spark, f"{tmp_path}/landing", wh.category_master(), f"{tmp_path}/target", f"{tmp_path}/checkpoint")
    assert plans and all(plan.count("Aggregate [") == 1 for plan in plans)
    expected = band_totals(sessions_valid_days(wh.sessions()), wh.category_master())
    assert normalized(jobs.band_stream_result(spark, f"{tmp_path}/target").collect()) == normalized(expected.collect())
