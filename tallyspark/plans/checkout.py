"""Checkout arithmetic over bill rows: line totals, change due and restaurant bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import bill_total as bill_total_col
from tallyspark.functions import change_due as change_due_col
from tallyspark.functions import line_total as line_total_col
from tallyspark.sources.tables import Warehouse


def line_total(spark: SparkSession, root: str) -> DataFrame:
    """Weight times price per kilogram for every bill, 0 unless both are positive."""
    bills = Warehouse(spark, root).checkout_bills()
    return bills.select("bill_id", line_total_col(F.col("qty"), F.col("unit_price")).alias("line_total"))


def change_due(spark: SparkSession, root: str) -> DataFrame:
    """Change to hand back for every bill."""
    bills = Warehouse(spark, root).checkout_bills()
    return bills.select("bill_id", change_due_col(F.col("cost"), F.col("paid")).alias("change_due"))


def bill_total(spark: SparkSession, root: str) -> DataFrame:
    """Amount to pay for every bill: discounted price plus VAT and service on it."""
    bills = Warehouse(spark, root).checkout_bills()
    return bills.select("bill_id", bill_total_col(F.col("cost"), F.col("discount_pct")).alias("bill_total"))


# DuckDB statements of the three calculations.
LINE_TOTAL_SQL = """
SELECT bill_id, CASE WHEN qty > 0 AND unit_price > 0 THEN qty * unit_price ELSE 0 END AS line_total FROM checkout_bills
"""
CHANGE_DUE_SQL = """
SELECT bill_id, CASE WHEN paid > cost THEN paid - cost ELSE 0 END AS change_due FROM checkout_bills
"""
BILL_TOTAL_SQL = """
SELECT bill_id, cost * (100 - discount_pct) * 0.0117 AS bill_total FROM checkout_bills
"""
