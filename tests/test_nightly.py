"""The nightly run replaces the days it runs, leaves the others and reports its rows."""

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import daily, nightly, timeband, usage_reports
from tests.conftest import normalized

LAST_RUN = "2026-03-31 12:00:00"


def test_days_equal_single_runs_and_others_stay(spark, sf0001, tmp_path):
    out = str(tmp_path)
    nightly.nightly_usage_run(spark, sf0001, "20260310", "2026-05-01 00:00:00", out)
    before = normalized(daily.read_daily_output(spark, f"{out}/app_category_daily", "2026-03-10").collect())
    report = nightly.nightly_usage_run(spark, sf0001, "20260331", LAST_RUN, out).collect()
    late = {r[0] for r in usage_reports.late_days_to_rerun(spark, sf0001, LAST_RUN).collect() if r[0] < "2026-03-31"}
    assert late and {r.event_partition_date for r in report} == late | {"2026-03-31"}
    assert len(report) == 2 * (len(late) + 1)
    assert before == normalized(daily.read_daily_output(spark, f"{out}/app_category_daily", "2026-03-10").collect())
    for r in report:
        compact = r.event_partition_date.replace("-", "")
        if r.output_table == "app_category_daily":
            alone = daily.app_category_daily(spark, sf0001, compact)
            again = daily.read_daily_output(spark, f"{out}/app_category_daily", r.event_partition_date)
        else:
            alone = timeband.app_category_timeband(spark, sf0001, compact)
            again = timeband.read_timeband_output(spark, f"{out}/app_category_timeband", compact)
            assert r.dropped_rows == usage_reports.session_rejects(spark, sf0001, compact).count()
        assert normalized(again.collect()) == normalized(alone.collect())
        assert r.output_rows == alone.count()


def test_inputs_are_read_equally_often_for_any_number_of_days(spark, sf0001, tmp_path, monkeypatch):
    writes = []
    real = nightly.write_day_partitions
    monkeypatch.setattr(nightly, "write_day_partitions", lambda df, path, **o: (writes.append(o["days"]), real(df, path, **o)))
    nightly.nightly_usage_run(spark, sf0001, "20260331", "2026-03-20 00:00:00", str(tmp_path))
    assert len(writes) == 2 and len(writes[0]) > 2


def test_a_day_without_rows_is_reported_and_emptied(spark, sf0001, tmp_path):
    report = nightly.nightly_usage_run(spark, sf0001, "20270101", "2027-01-01 00:00:00", str(tmp_path))
    assert report.agg(F.count("*"), F.sum("input_rows"), F.sum("dropped_rows"), F.sum("output_rows")).first() == (2, 0, 0, 0)


@pytest.mark.parametrize("day", [None, "20260230", "2026-03-01"])
def test_a_missing_or_impossible_day_is_rejected(spark, sf0001, day):
    with pytest.raises(ValueError):
        nightly.nightly_usage_run(spark, sf0001, day, LAST_RUN)
