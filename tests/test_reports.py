"""Reports without a fixed DuckDB form: sketch accuracy, previews, top-k ties."""

from pyspark.sql import functions as F
from tallyspark.plans import explore, usage_reports
from tallyspark.sources.tables import Warehouse


def test_approximate_reach_within_bounds(spark, sf001):
    keys = ["event_partition_date", "category_level", "category_name"]
    exact = usage_reports.category_daily_reach(spark, sf001)
    approx = usage_reports.category_daily_reach_approx(spark, sf001)
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys]).select(
        exact["subscribers"], approx["subscribers_approx"], exact["total_visit_count"].alias("a"), approx["total_visit_count"].alias("b")
    )
    rows = joined.collect()
    assert len(rows) == exact.count() == approx.count()
    errors = [abs(r.subscribers_approx - r.subscribers) / r.subscribers for r in rows if r.subscribers]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r.a == r.b for r in rows)


def test_approximate_reach_ignores_partitioning(spark):
    rows = spark.range(40_000).select((F.col("id") % 2).alias("g"), F.concat(F.lit("01"), "id").alias("mobile_no"))

    def estimate(df):
        reach = F.theta_sketch_estimate(F.theta_sketch_agg("mobile_no", usage_reports.REACH_LG_K))
        return sorted(tuple(r) for r in df.groupBy("g").agg(reach).collect())

    found = estimate(rows.coalesce(1))
    assert found == estimate(rows.repartition(7)) == estimate(rows.repartition(50, "mobile_no"))
    assert all(abs(n - 20_000) <= 0.05 * 20_000 for _, n in found)


def test_reject_rates_agree_with_the_rejected_sessions(spark, sf0001):
    rates = {(r.event_partition_date, r.reason): r for r in usage_reports.session_reject_rates(spark, sf0001).collect()}
    assert len(rates) % 2 == 0 and all(0 <= r.rejected_sessions <= r.sessions for r in rates.values())
    for day in ("2026-03-05", "2026-03-31"):
        dropped = usage_reports.session_rejects(spark, sf0001, day=day.replace("-", "")).groupBy("reason").count().collect()
        counts = {r["reason"]: r["count"] for r in dropped}
        for reason in usage_reports.REJECT_REASONS:
            row = rates[day, reason]
            assert row.rejected_sessions == counts.get(reason, 0)
            assert row.reject_share == row.rejected_sessions / row.sessions


def test_preview_is_a_sub_multiset(spark, sf001):
    master = Warehouse(spark, sf001).category_master()
    rows = explore.preview(spark, sf001).collect()
    assert len(rows) == 5
    everything = [tuple(r) for r in master.collect()]
    assert all(tuple(r) in everything for r in rows)
    ordered = explore.preview(spark, sf001, n=3, order_by="application_id").collect()
    smallest = sorted(r.application_id for r in master.collect())[:3]
    assert [r.application_id for r in ordered] == smallest
