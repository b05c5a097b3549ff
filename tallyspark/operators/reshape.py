"""Column renames and the category-level reshape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the four category levels, as they appear in category_level.
LEVELS = ("level_1", "level_2", "level_3", "level_4")


def unpivot_levels(
    df: DataFrame,
    level_cols: Sequence[str],
    ids: Sequence[str],
    level_col: str = "category_level",
    name_col: str = "category_name",
) -> DataFrame:
    """One row per input row and level: ``category_level`` is ``level_N`` and ``category_name``
    that row's N-th level column. NULL names are kept.

    Planned as a single scan feeding an ``Expand``, not a union of four scans.
    """
    if len(level_cols) != len(LEVELS):
        raise ValueError(f"expected {len(LEVELS)} level columns, got {list(level_cols)}")
    narrow = df.select(*ids, *[F.col(c).cast("string").alias(lv) for c, lv in zip(level_cols, LEVELS)])
    return narrow.unpivot(list(ids), list(LEVELS), level_col, name_col)


def rename_upload_column(df: DataFrame) -> DataFrame:
    """Rename ``ul_kbyte`` to ``ul_byte`` without scaling (the feed holds bytes).

    Input holding both names is ambiguous and rejected.
    """
    if "ul_kbyte" in df.columns and "ul_byte" in df.columns:
        raise ValueError("input holds both ul_kbyte and ul_byte")
    return df.withColumnsRenamed({"ul_kbyte": "ul_byte"}) if "ul_kbyte" in df.columns else df
