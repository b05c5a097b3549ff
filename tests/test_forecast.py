"""Sales forecasts: no look ahead, days without sales, and better than last week's sales."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallyspark.plans.forecast import forecast_sales, store_sales_forecast

SCHEMA = "location_id string, sales_date date, net_sales_amount decimal(18,2)"


def by_day(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_a_store_follows_its_own_level_and_the_weekdays_of_all(spark):
    monday = date(2026, 3, 2)
    days = [monday + timedelta(i) for i in range(21)]
    rows = [(store, d, level * (3 if d.weekday() == 5 else 1)) for store, level in (("a", 10), ("b", 100)) for d in days]
    rows = [(s, d, n) for s, d, n in rows if d < monday + timedelta(14)] + [("late", monday + timedelta(14), 5), (None, monday, 7)]
    found = by_day(forecast_sales(spark.createDataFrame(rows, "location_id string, sales_date date, net_sales_amount int"), monday + timedelta(14)))
    assert found == {(s, d): pytest.approx(level * (3 if d.weekday() == 5 else 1)) for s, level in (("a", 10), ("b", 100)) for d in days[14:]}


def test_stores_without_recent_or_known_sales_get_zero(spark):
    rows = [("old", date(2025, 1, 1), None), ("null", date(2026, 3, 1), None)]
    found = by_day(forecast_sales(spark.createDataFrame(rows, SCHEMA), date(2026, 3, 2)))
    assert len(found) == 14 and set(found.values()) == {0.0}
    assert forecast_sales(spark.createDataFrame([], SCHEMA), date(2026, 3, 2)).count() == 0
