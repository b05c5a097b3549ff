"""Results do not depend on how the input is partitioned."""

from tallyspark.plans.daily import daily_category_totals, usage_valid_days
from tallyspark.sources.tables import Warehouse
from tests.conftest import normalized


def test_daily_totals_ignore_partitioning(spark, sf001):
    usage = Warehouse(spark, sf001).usage_daily()
    one = daily_category_totals(usage_valid_days(usage.coalesce(1)))
    many = daily_category_totals(usage_valid_days(usage.repartition(7, "category_level_3")))
    assert normalized(one.collect()) == normalized(many.collect())
