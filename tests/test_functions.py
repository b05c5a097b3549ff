"""Scalar functions against hand-computed values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import (
    bill_total,
    change_due,
    line_total,
    parse_compact_day,
    parse_run_day,
    safe_bigint,
    safe_money,
    valid_compact_day,
)


def _values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_safe_bigint(spark):
    got = _values(spark, ["007", " 12 ", "+5", "-3", "12.0", "1e3", "", "abc", "X12", "1_000", "0x10", None, "99999999999999999999"], safe_bigint)
    assert got == [7, 12, 5, -3, None, None, None, None, None, None, None, None, None]


def test_equal_receipts_parse_equal(spark):
    assert _values(spark, ["002", "2"], safe_bigint) == [2, 2]


def test_safe_money(spark):
    got = _values(spark, ["1.005", "1e3", "-0.005", " 12.5 ", "1,000", "1_000", "9" * 20, "", "N/A", "12..5", ".5", None], safe_money)
    assert got == [Decimal("1.01"), Decimal("1000.00"), Decimal("-0.01"), Decimal("12.50"), None, None, None, None, None, None, Decimal("0.50"), None]


def test_valid_compact_day(spark):
    got = _values(spark, ["20260315123000", "20260230000000", "0", None, "2026-03-15", "20260315"], valid_compact_day)
    assert [str(x) if x else None for x in got] == ["2026-03-15", None, None, None, None, "2026-03-15"]


def test_checkout_arithmetic(spark):
    df = spark.createDataFrame(
        [
            (Decimal("3.000"), Decimal("20.00"), Decimal("80.00"), Decimal("100.00"), Decimal("200.00"), Decimal("10.00")),
            (Decimal("0.000"), Decimal("20.00"), Decimal("80.00"), Decimal("80.00"), Decimal("200.00"), Decimal("120.00")),
            (Decimal("-3.000"), Decimal("-20.00"), Decimal("80.00"), Decimal("50.00"), None, Decimal("0.00")),
            (None, Decimal("1.00"), None, Decimal("1.00"), Decimal("100.00"), None),
        ],
        "qty decimal(12,3), price decimal(12,2), cost decimal(14,2), paid decimal(14,2), meal decimal(14,2), pct decimal(5,2)",
    )
    rows = df.select(
        line_total(F.col("qty"), F.col("price")).alias("l"),
        change_due(F.col("cost"), F.col("paid")).alias("c"),
        bill_total(F.col("meal"), F.col("pct")).alias("b"),
    ).collect()
    assert [r.l for r in rows] == [Decimal("60"), 0, 0, 0]
    assert [r.c for r in rows] == [Decimal("20"), 0, 0, 0]
    assert rows[0].b == Decimal("210.60")
    assert rows[1].b == Decimal("-46.80")
    assert rows[2].b is None and rows[3].b is None
    assert df.select(line_total(F.col("qty"), F.col("price"))).schema[0].dataType.simpleString() == "decimal(25,5)"


def test_run_day_validation():
    assert parse_run_day("2024-01-15") == "2024-01-15"
    assert parse_run_day("20240115") == "2024-01-15"
    assert parse_compact_day("20240115") == "20240115"
    for bad in [None, "", "2025-13-99", "20251399", "2024-1-5", "15/01/2024"]:
        with pytest.raises(ValueError):
            parse_run_day(bad)
    with pytest.raises(ValueError):
        parse_compact_day("2024-01-15")
