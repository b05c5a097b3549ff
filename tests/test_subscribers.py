"""Online periods, monthly features, retention and basket analysis, on cases worked out by hand."""

import datetime

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans import baskets, subscribers


def _sessions(spark, rows):
    """Made-up sessions of (number, start time, application), each with one byte up and down."""
    data = [(n, a, t, 1, 1, 1, 1, 1, datetime.datetime(2026, 3, 9)) for n, t, a in rows]
    return spark.createDataFrame(data, schemas.APP_SESSIONS)


def test_periods_end_after_more_than_the_gap(spark):
    rows = [
        ("01", "20260301235000", "a"), ("01", "20260302002000", "b"), ("01", "20260302002000123", None),
        ("01", "20260302005001", "a"), ("01", "20260302246000", "a"), ("01", "20260230000000", "a"),
        (None, "20260301000000", "a"), (" 01", "20260301235500", "a"),
    ]
    found = {tuple(r) for r in subscribers.online_periods(_sessions(spark, rows)).collect()}
    at = datetime.datetime
    assert found == {
        ("01", at(2026, 3, 1, 23, 50), at(2026, 3, 2, 0, 20), 3, 2, 6),
        ("01", at(2026, 3, 2, 0, 50, 1), at(2026, 3, 2, 0, 50, 1), 1, 1, 2),
        (" 01", at(2026, 3, 1, 23, 55), at(2026, 3, 1, 23, 55), 1, 1, 2),
    }


def test_a_gap_of_nothing_joins_equal_starts_only(spark):
    rows = [("01", "20260301000000", "a"), ("01", "20260301000000", "a"), ("01", "20260301000001", "a")]
    assert sorted(r.sessions for r in subscribers.online_periods(_sessions(spark, rows), 0).collect()) == [1, 2]


def test_cohorts_start_whole_and_hold_every_subscriber(spark, sf0001):
    rows = subscribers.subscriber_retention(spark, sf0001).collect()
    usage = subscribers._kept_usage(spark, sf0001)
    first = [r for r in rows if r.weeks_after == 0]
    assert all(r.retention == 1 for r in first)
    assert sum(r.active_subscribers for r in first) == usage.agg(F.countDistinct("mobile_no")).first()[0]


def test_receipts_count_each_product_once(spark):
    day = datetime.date(2026, 3, 1)
    lines = [("L1", "1", "P1"), ("L1", "001", "P2"), ("L1", "1", "P2"), ("L1", "2", "P1"), ("L2", "1", "P3"), ("L1", "X1", "P3"), (None, "1", "P3")]
    detail = spark.createDataFrame([(s, day, n, p, "1.00") for s, n, p in lines], schemas.SALES_DETAIL)
    found = {(r.product_a, r.product_b): r.receipts for r in baskets.receipt_counts(detail).collect()}
    assert found == {(None, None): 3, (None, "P1"): 2, (None, "P2"): 1, (None, "P3"): 1, ("P1", "P2"): 1}
