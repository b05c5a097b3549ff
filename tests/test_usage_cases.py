"""The usage jobs on a small hand-computed case with edge rows."""

import datetime

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans.daily import daily_category_totals, usage_for_day
from tallyspark.plans.timeband import attach_daily_totals, band_totals, sessions_for_day

MASTER = [("1", "Media", "Video", "Video", None, "1"), ("2", "Media", "Music", "Radio", "FM", None)]
LEVELS = {"1": ("Media", "Video", "Video", None), "2": ("Media", "Music", "Radio", "FM"), "9": (None, None, None, None)}
# (day, app, hour, count, duration, down, up): edges of the morning band, a NULL hour,
# a zero upload, another day and an application the master lacks.
ROWS = [
    ("20240115", "1", 6, 1, 10, 100, 10),
    ("20240115", "2", 11, 2, 20, 200, 20),
    ("20240115", "1", None, 4, 40, 400, 40),
    ("20240115", "1", 12, 1, 10, 100, 0),
    ("20240116", "1", 6, 1, 10, 100, 10),
    ("20240115", "9", 18, 1, 10, 100, 10),
]


def _frames(spark):
    master = spark.createDataFrame(MASTER, schemas.APP_CATEGORY_MASTER)
    load = datetime.datetime(2024, 1, 17)
    sessions = spark.createDataFrame(
        [("0811111111", app, f"{d}{(h or 0):02d}0000", h, c, dur, dn, up, load) for d, app, h, c, dur, dn, up in ROWS],
        schemas.APP_SESSIONS,
    )
    usage = spark.createDataFrame(
        [
            ("0811111111", "S1", *LEVELS[app], c, dur, dn + up, dn, up, f"{d[:4]}-{d[4:6]}-{d[6:]}")
            for d, app, h, c, dur, dn, up in ROWS[:5]
        ],
        schemas.APP_USAGE_DAILY,
    )
    return master, sessions, usage


def test_daily_counts_each_level(spark):
    _, _, usage = _frames(spark)
    out = daily_category_totals(usage_for_day(usage, "2024-01-15")).collect()
    visits = {(r.category_level, r.category_name): r.total_visit_count for r in out}
    assert visits == {
        ("level_1", "Media"): 7,
        ("level_2", "Video"): 5,
        ("level_2", "Music"): 2,
        ("level_3", "Video"): 5,
        ("level_3", "Radio"): 2,
        ("level_4", None): 5,
        ("level_4", "FM"): 2,
    }
    assert all(r.priority is None and r.event_partition_date == "2024-01-15" for r in out)
    assert daily_category_totals(usage_for_day(usage, "20240115")).count() == 7


def test_timeband_join_repeats_names_across_levels(spark):
    master, sessions, usage = _frames(spark)
    bands = band_totals(sessions_for_day(sessions, "20240115"), master)
    assert bands.count() == 11
    night = bands.where((F.col("timeband") == "Night") & (F.col("category_level") == "level_1")).first()
    assert night.total_visit_count == 4 and night.priority == "1"
    music = bands.where(F.col("category_name") == "Music").first()
    assert music.priority is None
    morning_media = bands.where((F.col("timeband") == "Morning") & (F.col("category_level") == "level_1")).first()
    assert morning_media.priority == "1"
    daily = daily_category_totals(usage_for_day(usage, "2024-01-15"))
    assert attach_daily_totals(bands, daily).count() == 13
    matched = attach_daily_totals(bands, daily, match_level=True)
    assert matched.count() == 9
    assert matched.where(F.col("category_name").isNull()).count() == 0
    morning_media = matched.where((F.col("timeband") == "Morning") & (F.col("category_level") == "level_1")).first()
    assert (morning_media.total_visit_count, morning_media.total_visit_count_daily) == (3, 7)
    assert morning_media.total_volume_byte == 330


def test_level_sums_equal_kept_input(spark):
    _, _, usage = _frames(spark)
    out = daily_category_totals(usage_for_day(usage, "2024-01-15"))
    per_level = {r.category_level: r.v for r in out.groupBy("category_level").agg(F.sum("total_volume_byte").alias("v")).collect()}
    assert set(per_level.values()) == {110 + 220 + 440}
