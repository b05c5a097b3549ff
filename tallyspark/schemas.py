"""Declared input and output schemas.

Inputs are read with these schemas instead of trusting whatever a file footer says, and a
file that lacks a required column is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw hourly sessions as landed; the upload counter arrives as ul_kbyte although it holds bytes.
APP_SESSIONS = _struct(
    ("msisdn", S),
    ("application", S),
    ("starttime", S),
    ("ld_hour", I),
    ("time_cnt", L),
    ("duration_sec", L),
    ("dw_byte", L),
    ("ul_kbyte", L),
    ("load_ts", T.TimestampNTZType()),
)

# Curated daily usage per subscriber, with the four category levels of the app.
APP_USAGE_DAILY = _struct(
    ("mobile_no", S),
    ("subscription_identifier", S),
    ("category_level_1", S),
    ("category_level_2", S),
    ("category_level_3", S),
    ("category_level_4", S),
    ("count_trans", L),
    ("duration", L),
    ("total_byte", L),
    ("download_byte", L),
    ("upload_byte", L),
    ("partition_date", S),
)

# Application-to-category master.
APP_CATEGORY_MASTER = _struct(
    ("application_id", S),
    ("level_1", S),
    ("level_2", S),
    ("level_3", S),
    ("level_4", S),
    ("priority", S),
)

SALES_DETAIL = _struct(
    ("location_id", S),
    ("sales_date", T.DateType()),
    ("running_no", S),
    ("product_code", S),
    ("total_amount", S),
)

SALES_PROMOTION = _struct(
    ("location_id", S),
    ("sales_date", T.DateType()),
    ("running_no", S),
    ("product_code", S),
    ("discount_amount", S),
)

CHECKOUT_BILLS = _struct(
    ("bill_id", L),
    ("qty", T.DecimalType(12, 3)),
    ("unit_price", T.DecimalType(12, 2)),
    ("cost", T.DecimalType(14, 2)),
    ("paid", T.DecimalType(14, 2)),
    ("discount_pct", T.DecimalType(5, 2)),
)

IMAGE_FILES = _struct(("path", S), ("split", S), ("class_name", S), ("content", T.BinaryType()))

STORE_DATABASES = _struct(("file_name", S), ("content", T.BinaryType()))

IMAGE_FEATURES = _struct(
    ("feature_id", L),
    ("path", S),
    ("split", S),
    ("class_name", S),
    ("features", T.ArrayType(T.FloatType())),
)

CLASSIFIER_HEAD = _struct(
    ("candidate", I),
    ("class_index", I),
    ("class_name", S),
    ("weights", T.ArrayType(T.FloatType())),
    ("bias", T.FloatType()),
    ("img_size", I),
)

# Output of the daily category job, partitioned by event_partition_date.
DAILY_CATEGORY_TOTALS = _struct(
    ("mobile_no", S),
    ("subscription_identifier", S),
    ("category_level", S),
    ("category_name", S),
    ("priority", S),
    ("event_partition_date", S),
    ("total_visit_count", L),
    ("total_visit_duration", L),
    ("total_volume_byte", L),
    ("total_download_byte", L),
    ("total_upload_byte", L),
)

# Output of the time-band job, partitioned by event_partition_date.
TIMEBAND_TOTALS = _struct(
    ("subscription_identifier", S),
    ("mobile_no", S),
    ("category_level", S),
    ("category_name", S),
    ("priority", S),
    ("total_visit_count", L),
    ("total_visit_duration", L),
    ("total_volume_byte", L),
    ("total_download_byte", L),
    ("total_upload_byte", L),
    ("total_visit_count_daily", L),
    ("total_visit_duration_daily", L),
    ("total_volume_byte_daily", L),
    ("total_download_byte_daily", L),
    ("total_upload_byte_daily", L),
    ("timeband", S),
    ("event_partition_date", S),
)

# Curated sessions: the upload column renamed and the usage day added as a partition.
CURATED_SESSIONS = _struct(
    ("msisdn", S),
    ("application", S),
    ("starttime", S),
    ("ld_hour", I),
    ("time_cnt", L),
    ("duration_sec", L),
    ("dw_byte", L),
    ("ul_byte", L),
    ("load_ts", T.TimestampNTZType()),
    ("event_partition_date", S),
)

# Per-band totals of the sessions, before daily totals are attached.
BAND_TOTALS = _struct(
    ("mobile_no", S),
    ("category_level", S),
    ("category_name", S),
    ("timeband", S),
    ("event_partition_date", S),
    ("priority", S),
    ("total_visit_count", L),
    ("total_visit_duration", L),
    ("total_volume_byte", L),
    ("total_download_byte", L),
    ("total_upload_byte", L),
)
