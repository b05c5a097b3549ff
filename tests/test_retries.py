"""A task lost halfway is retried and the written result is still exact."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    from pyspark import TaskContext
    from tallyspark.session import build_session
    from tallyspark.plans import daily
    from tallyspark.sources.tables import Warehouse

    root = sys.argv[1]
    spark = build_session("retry-test", master="local[4,3]", **{"spark.sql.shuffle.partitions": "4"})
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retry-ckpt-"))
    usage = Warehouse(spark, root).usage_daily()
    marker = tempfile.mkdtemp(prefix="retry-marker-") + "/lost"

    def lose_first_attempt(batches):
        context = TaskContext.get()
        for i, batch in enumerate(batches):
            if context.attemptNumber() == 0 and context.partitionId() == 0 and i == 0:
                open(marker, "w").close()
                raise RuntimeError("task lost on purpose")
            yield batch

    flaky = usage.mapInPandas(lose_first_attempt, usage.schema)
    day = daily.latest_usage_day(usage)
    out = tempfile.mkdtemp(prefix="retry-out-") + "/daily"
    got = sorted(map(tuple, daily.run_daily_job(spark, flaky, day, out).collect()), key=str)
    want = sorted(map(tuple, daily.daily_category_totals(daily.usage_for_day(usage, day)).collect()), key=str)
    import os
    print("RESULT", got == want and len(got) > 0, "LOST", os.path.exists(marker))
    """
)


def test_lost_task_is_retried_without_changing_the_result(sf0001):
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([package_root, os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf0001], capture_output=True, text=True, timeout=600, env=env)
    assert "RESULT True LOST True" in done.stdout, done.stdout[-2000:] + done.stderr[-2000:]
