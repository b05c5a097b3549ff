"""Readers: CSV round trip, one-day partition reads, labelled image folders."""

import os
import re
import tempfile
from decimal import Decimal


def test_daily_job_prunes_a_day_partitioned_table(spark, sf001, capsys):
    from tallyspark.plans import daily
    from tallyspark.sources.tables import Warehouse
    from tests.conftest import normalized

    warehouse = tempfile.mkdtemp(prefix="warehouse-test-")
    spark.read.parquet(os.path.join(sf001, "app_usage_daily.parquet")).write.partitionBy("partition_date").parquet(
        os.path.join(warehouse, "app_usage_daily.parquet")
    )
    by_day = daily.daily_category_totals(daily.usage_for_day(Warehouse(spark, warehouse).usage_daily(), "2026-03-15"))
    flat = daily.daily_category_totals(daily.usage_for_day(Warehouse(spark, sf001).usage_daily(), "2026-03-15"))
    capsys.readouterr()
    by_day.explain()
    assert re.search(r"PartitionFilters: \[.*partition_date.*2026-03-15", capsys.readouterr().out)
    assert normalized(by_day.collect()) == normalized(flat.collect())
