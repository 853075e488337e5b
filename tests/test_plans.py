"""Physical-plan properties and cross-grain invariants."""

from pyspark.sql import functions as F

from weblens.operators import analytics as A
from weblens.operators import filters as Fl
from weblens.operators import reports as R
from weblens.plans.store import LogStore
from weblens.session import fresh_dir
from weblens.sources.tables import logs_in


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_overview_uses_top_k_and_reads_only_needed_columns(spark, sf_mid):
    plan = _plan(R.request_overview(logs_in(spark, sf_mid)))
    assert "TakeOrderedAndProject" in plan
    assert "agent" not in plan.split("FileScan")[1].split("\n")[0]


def test_top_k_per_month_limits_before_the_shuffle(spark, sf_mid):
    plan = _plan(A.top_endpoints_per_month(logs_in(spark, sf_mid)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_run_without_python(spark, sf_mid):
    logs = logs_in(spark, sf_mid)
    for df in (R.request_overview(logs, "cart"), R.chart_series(logs, "/api/cart", "-", "200", "2024-02"),
               A.client_sessions(logs), A.latency_percentiles_exact(logs)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_period_filter_prunes_day_partitions(spark, sf_mid):
    store = LogStore(spark, fresh_dir(spark, "test-prune"))
    store.replace(logs_in(spark, sf_mid), allow_empty=True)
    plan = _plan(Fl.filter_period(store.read(), "2024-02-14 10"))
    scan = plan.split("FileScan")[1].split("\n")[0]
    assert "PartitionFilters: [" in scan and "log_day" in scan.split("PartitionFilters: [")[1]
    assert "StartsWith(date" in plan or "StringStartsWith(date" in plan


def test_day_counts_sum_to_month_counts(spark, sf_mid):
    logs = logs_in(spark, sf_mid)
    days = R.endpoint_day_stats(logs).withColumn("datetime", F.substring("datetime", 1, 7))
    summed = days.groupBy("datetime", "method", "request", "param", "port", "status").agg(F.sum("number").alias("n"))
    months = R.endpoint_month_stats(logs).select("datetime", "method", "request", "param", "port", "status",
                                                 F.col("number").alias("n"))
    assert summed.exceptAll(months).count() == 0 and months.exceptAll(summed).count() == 0
    assert months.agg(F.sum("n")).first()[0] == logs.count()
