"""The two streaming jobs: per-band session totals and daily category totals, kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyspark import schemas
from tallyspark.plans.daily import DAILY_KEYS, daily_category_totals, usage_valid_days
from tallyspark.plans.timeband import BAND_KEYS, band_totals_by_priority, sessions_valid_days
from tallyspark.streaming.merge import ensure_merged_table, merge_into_day_table, read_merged_table


def _stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def session_band_stream(
    spark: SparkSession,
    source: str,
    master: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep per-band session totals in ``target`` up to date as session files land in ``source``.

    Every session whose start time begins with a real date counts, however late it lands.
    With ``once=True`` the stream processes what has landed and stops; restarting it with
    the same checkpoint resumes after the last committed batch.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Readers take the smallest priority when they add the batches up.
        totals = band_totals_by_priority(sessions_valid_days(batch), master)
        merge_into_day_table(totals, batch_id, target, schemas.BAND_TOTALS, BAND_KEYS, ["priority"])

    ensure_merged_table(spark, target)
    stream = _stream(spark, source, schemas.APP_SESSIONS, max_files_per_trigger)
    return _run(stream, merge_batch, checkpoint, once)


def daily_usage_upsert_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Merge daily usage files landing in ``source`` into the category totals in ``target``.

    Each batch is summed by the daily job's rules and merged by key: existing keys have the
    batch's sums added, new keys are inserted.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        totals = daily_category_totals(usage_valid_days(batch))
        merge_into_day_table(totals, batch_id, target, schemas.DAILY_CATEGORY_TOTALS, DAILY_KEYS)

    ensure_merged_table(spark, target)
    stream = _stream(spark, source, schemas.APP_USAGE_DAILY, max_files_per_trigger)
    return _run(stream, merge_batch, checkpoint, once)


def band_stream_result(spark: SparkSession, target: str) -> DataFrame:
    """The per-band totals kept by :func:`session_band_stream`."""
    return read_merged_table(spark, target, schemas.BAND_TOTALS, BAND_KEYS, ["priority"])


def daily_upsert_result(spark: SparkSession, target: str) -> DataFrame:
    """The category totals kept by :func:`daily_usage_upsert_stream`."""
    return read_merged_table(spark, target, schemas.DAILY_CATEGORY_TOTALS, DAILY_KEYS)
