"""Parsing of keys, amounts and dates from raw text.

Text parsing is strict and the same everywhere: a value that does not have the expected
shape becomes NULL instead of failing the job, so dirty feeds can be quarantined.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, an optional sign, then digits only.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A plain number: optional sign, digits with optional decimals (or only decimals), optional exponent.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

MONEY_TYPE = "decimal(18,2)"


def safe_bigint(c: Column) -> Column:
    """Text to a 64-bit integer, NULL unless it is an optionally signed run of digits.

    ``'007'`` and ``' 7 '`` give 7; ``'12.0'``, ``'1e3'``, ``'X12'`` and ``''`` give NULL, as does
    a value outside the 64-bit range.
    """
    text = c.cast("string")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def safe_money(c: Column) -> Column:
    """Text to ``decimal(18,2)``, rounded half up; NULL for non-numbers and overflow.

    Thousands separators (``'1,000'``), empty text and words such as ``'N/A'`` are not numbers.
    """
    text = c.cast("string")
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast(MONEY_TYPE))


def valid_compact_day(c: Column) -> Column:
    """The date that the first eight characters of ``c`` spell as ``yyyyMMdd``, else NULL."""
    head = F.substring(c, 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def valid_iso_day(c: Column) -> Column:
    """The date that ``c`` spells exactly as ``yyyy-MM-dd``, else NULL."""
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_run_day(text: str | None) -> str:
    """Validate a run date given as ``yyyy-MM-dd`` or ``yyyyMMdd``; return ``yyyy-MM-dd``.

    Raises ``ValueError`` for a missing value, another format or an impossible date.
    """
    if text is None:
        raise ValueError("a run date is required")
    value = str(text).strip()
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        fmt = "%Y-%m-%d"
    elif re.fullmatch(r"[0-9]{8}", value):
        fmt = "%Y%m%d"
    else:
        raise ValueError(f"run date must be yyyy-MM-dd or yyyyMMdd, got {text!r}")
    try:
        day = datetime.datetime.strptime(value, fmt).date()
    except ValueError as exc:
        raise ValueError(f"impossible run date {text!r}") from exc
    return day.isoformat()


def parse_compact_day(text: str | None) -> str:
    """Validate a run date given strictly as eight digits ``yyyyMMdd``; return ``yyyyMMdd``."""
    if text is None or not re.fullmatch(r"[0-9]{8}", str(text)):
        raise ValueError(f"run date must be eight digits yyyyMMdd, got {text!r}")
    return parse_run_day(text).replace("-", "")
