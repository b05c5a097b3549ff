"""Row filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_positive(cols: Sequence[str]) -> Column:
    """True only when every listed column is above zero; NULL, zero or negative fails."""
    return reduce(lambda a, b: a & b, [F.col(c) > 0 for c in cols])


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed measures are all above zero, in one pushed-down filter."""
    return df.where(all_positive(cols))


def filter_day_prefix(df: DataFrame, col: str, *yyyymmdd: str) -> DataFrame:
    """Keep rows whose text starts with one of the run days; ``startswith`` reaches the Parquet scan."""
    return df.where(reduce(lambda a, b: a | b, [F.col(col).startswith(d) for d in yyyymmdd]))


def filter_castable(df: DataFrame, col: str, parse) -> DataFrame:
    """Keep rows whose ``col`` parses with the column function ``parse`` (NULL means it does not)."""
    return df.where(parse(F.col(col)).isNotNull())
