"""Physical plan shape: one fact scan, pushed filters, broadcast master, no Python in the SQL jobs."""

import re

import pytest

from tallyspark.plans import daily, timeband


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_daily_scans_once_and_pushes_filters(spark, sf001, capsys):
    from tallyspark.sources.tables import Warehouse

    usage = Warehouse(spark, sf001).usage_daily()
    plan = _plan(daily.daily_category_totals(daily.usage_for_day(usage, "2026-03-15")), capsys)
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    assert "Expand" in plan
    assert "EqualTo(partition_date,2026-03-15)" in plan
    assert "GreaterThan(count_trans,0)" in plan
    assert "Python" not in plan


def test_timeband_broadcasts_master_and_pushes_prefix(spark, sf001, capsys):
    from tallyspark.sources.tables import Warehouse

    wh = Warehouse(spark, sf001)
    df = timeband.timeband_for_day(wh.sessions(), wh.category_master(), wh.usage_daily(), "20260315")
    plan = _plan(df, capsys)
    assert "BroadcastHashJoin" in plan
    assert "StringStartsWith(starttime,20260315)" in plan
    assert "Python" not in plan


def _partial_before_exchange(plan: str) -> bool:
    """Some hash exchange is fed directly by a partial aggregate."""
    lines = [line.strip() for line in plan.split("== Physical Plan ==")[-1].splitlines()]
    tree = [line for line in lines if line.startswith(("+-", ":-", "HashAggregate", "AdaptiveSparkPlan", "Exchange"))]
    for i, line in enumerate(tree[:-1]):
        if "Exchange hashpartitioning" in line and "HashAggregate" in tree[i + 1] and "partial_" in tree[i + 1]:
            return True
    return False
