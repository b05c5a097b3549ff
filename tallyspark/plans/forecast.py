"""Forecast of the stores' net sales for the coming days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.sales import net_sales_by_location_frame
from tallyspark.sources.sinks import written
from tallyspark.sources.tables import Warehouse


def forecast_sales(daily: DataFrame, first_day: date, days: int = 7, history: int = 56) -> DataFrame:
    """Net sales expected per store and day: ``location_id, sales_date, forecast_net_sales``.

    A forecast is the store's average day times how the weekday compares with an average day
    over all stores. One store's few sales on a weekday would say little; those of all stores
    together do. Both come from the ``history`` days before ``first_day``, in which days
    without a row count as 0; a store that opened later is averaged from its first day.
    """
    begin = first_day - timedelta(history)
    recent = F.when(F.col("sales_date") >= F.lit(begin), F.col("net_sales_amount"))
    past = daily.where(F.col("location_id").isNotNull() & (F.col("sales_date") < F.lit(first_day)))
    sums = past.groupBy("location_id", F.weekday("sales_date").alias("weekday")).agg(
        F.coalesce(F.sum(recent), F.lit(0)).alias("net"), F.min("sales_date").alias("opened")
    )
    sums = written(sums, "weekday-sales")
    weekdays = sums.groupBy("weekday").agg(F.sum("net").cast("double"), F.min("opened")).collect()  # at most seven rows
    opened = max([begin, *([min(w[2] for w in weekdays)] if weekdays else [])])
    dates = [opened + timedelta(i) for i in range((first_day - opened).days)]
    average = sum(w[1] for w in weekdays) / max(len(dates), 1)
    factors = [1.0] * 7
    for weekday, net, _ in weekdays:
        times = sum(d.weekday() == weekday for d in dates)
        if times and average > 0:
            factors[weekday] = net / times / average
    age = F.datediff(F.lit(first_day), F.greatest(F.min("opened"), F.lit(begin)))
    stores = sums.groupBy("location_id").agg((F.sum("net").cast("double") / age).alias("level"))
    coming = F.explode(F.array(*[F.struct(F.lit(d).alias("day"), F.lit(factors[d.weekday()]).alias("factor")) for d in (first_day + timedelta(i) for i in range(days))]))
    return stores.select("location_id", "level", coming.alias("on")).select(
        "location_id", F.col("on.day").alias("sales_date"), (F.col("level") * F.col("on.factor")).alias("forecast_net_sales")
    )


def store_sales_forecast(spark: SparkSession, root: str, first_day: date | None = None) -> DataFrame:
    """Each store's net sales for seven days, by default the last seven that have sales."""
    wh = Warehouse(spark, root)
    detail = wh.sales_detail()
    if first_day is None:
        last = detail.agg(F.max("sales_date")).first()[0]
        first_day = (last or date.today()) - timedelta(6)
    return forecast_sales(net_sales_by_location_frame(detail, wh.sales_promotion(), sort=False), first_day)
