"""Column functions built only from Spark's own expressions, so they stay in generated code."""

from tallyspark.functions.checkout import bill_total, change_due, line_total
from tallyspark.functions.parsing import (
    parse_compact_day,
    parse_run_day,
    safe_bigint,
    safe_money,
    valid_compact_day,
    valid_iso_day,
)

__all__ = [
    "bill_total",
    "change_due",
    "line_total",
    "parse_compact_day",
    "parse_run_day",
    "safe_bigint",
    "safe_money",
    "valid_compact_day",
    "valid_iso_day",
]
