"""Large tables: no task may hold a whole month, report or input split, and long texts travel once."""

import math
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from weblens.operators import analytics, requests, rollup, visits
from weblens.schema import LOG_COLUMNS, STORED_LOG_SCHEMA
from weblens.sources.tables import logs_in, requests_in
from weblens.streaming import alerts
from weblens.streaming import rollup as rollup_stream
from weblens.streaming.common import write_batch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_rows_are_dealt_out_before_fine_groups_are_made(spark, sf_small):
    logs = logs_in(spark, sf_small)
    minutes = rollup.materialize_rollup(logs)
    for table in (minutes, rollup.merge_rollups(minutes.limit(0), spark.createDataFrame([], minutes.schema))):
        plan = plan_of(table)
        assert plan.index("HashAggregate") < plan.index("Exchange hashpartitioning")
    plan = plan_of(minutes)
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


@pytest.fixture
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(rollup, "ROWS_PER_TASK", 50)


def most_parts(df):
    """The largest number of parts that rows are dealt out into."""
    return max(int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan_of(df)))


def test_more_rows_are_grouped_by_more_tasks(spark, sf_small, few_rows_a_task):
    assert most_parts(rollup.materialize_rollup(logs_in(spark, sf_small).limit(600))) == 12


def test_larger_rollups_are_merged_by_more_tasks(spark, sf_small, few_rows_a_task):
    minutes = rollup.materialize_rollup(logs_in(spark, sf_small).limit(600)).localCheckpoint()
    assert most_parts(rollup.merge_rollups(minutes, minutes)) == math.ceil(2 * minutes.count() / 50)


@pytest.mark.parametrize(
    "route, answer", [("/search", requests.answer_drilldown_requests), ("/chart", requests.answer_chart_requests)]
)
def test_larger_answers_are_grouped_by_more_tasks(spark, sf_small, few_rows_a_task, route, answer):
    minutes = rollup.materialize_rollup(logs_in(spark, sf_small).limit(600)).localCheckpoint()
    asked = minutes.select(
        F.monotonically_increasing_id().alias("req_id"), F.lit(route).alias("route"), F.lit("").alias("search"), "request", "param",
        F.col("status").cast("string").alias("status"), F.substring("date_hour", 1, 10).alias("date"),
    )
    answers = answer(asked, minutes)
    assert most_parts(answers) > 4 and answers.count() > 0


@pytest.mark.parametrize("most_sent", [0, requests.ROWS_SENT])
def test_rows_pass_by_the_requests_unsorted(spark, sf_small, monkeypatch, most_sent):
    monkeypatch.setattr(requests, "ROWS_SENT", most_sent)
    plans = []
    monkeypatch.setattr(requests, "stage", lambda rows, job: plans.append(plan_of(rows)) or rows.localCheckpoint())
    asked, logs = requests_in(spark, sf_small), logs_in(spark, sf_small)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        minutes = rollup.materialize_rollup(requests.requested_endpoint_rows(asked, logs))
        plans += [plan_of(requests.answer_chart_requests(asked, minutes)), plan_of(requests.answer_drilldown_requests(asked, minutes))]
    assert sum("HashJoin" in plan for plan in plans) >= 4 and not any("SortMergeJoin" in plan for plan in plans)


def test_a_chart_is_packed_once_for_all_its_requests(spark, monkeypatch):
    minutes = spark.createDataFrame(
        [("2024-01-02 03", f"2024-01-02 03:0{m}", "GET", "/a", "-", 80, status, 2, 30.0, 2) for m in (5, 4) for status in (200, 404)],
        "date_hour string, minute string, method string, request string, param string, port int, status int, "
        "hits long, duration_sum double, duration_count long",
    )
    asked = spark.range(50).selectExpr(
        "id AS req_id", "'/chart' AS route", "'' AS search", "'/a' AS request", "'-' AS param", "'200' AS status", "'2024-01-02 03' AS date"
    )
    packed, pack = [], requests.series_arrays
    monkeypatch.setattr(requests, "series_arrays", lambda rows, *a, **k: packed.append(pack(rows, *a, **k)) or packed[-1])
    answers = requests.answer_chart_requests(asked, minutes)
    assert packed[0].count() == 1 and answers.count() == 50
    assert [tuple(row) for row in answers.drop("req_id").distinct().collect()] == [("hour", ["03:04", "03:05"], [2, 2], [15, 15])]


def test_moments_are_dealt_out_before_they_are_grouped(spark, sf_small, monkeypatch):
    seen = []
    monkeypatch.setattr(visits, "sum_before", lambda rows, *rest: seen.append(plan_of(rows)) or rows.withColumn("before", F.lit(0)))
    visits.peak_concurrency_hourly(logs_in(spark, sf_small))
    assert seen[0].rindex("HashAggregate") < seen[0].index("Exchange hashpartitioning")


def test_rows_of_a_month_do_not_meet_in_one_task(spark, sf_small):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(requests.period_summary_all_endpoints(logs_in(spark, sf_small)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_texts_are_no_shuffle_keys(spark, sf_small):
    logs = logs_in(spark, sf_small)
    for found in (analytics.client_sessions(logs), analytics.duplicate_request_rows(logs, [c for c in LOG_COLUMNS if c != "id"])):
        keys = [line for line in plan_of(found).splitlines() if "Exchange hashpartitioning" in line]
        assert keys and not any("agent" in line for line in keys)


def test_row_digests_keep_nulls_and_bounds_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "c"), ("c", None), ("", None), (None, ""), (None, None), ("-", "-"), ("1:a", "")]
    digests = spark.createDataFrame(rows, "a string, b string").select(analytics.row_digest("a", "b"))
    assert digests.distinct().count() == len(rows)


def test_a_popular_search_is_answered_by_many_tasks(spark, sf_small):
    asked = spark.range(500).select(F.col("id").alias("req_id"), F.lit("/").alias("route"), F.lit("").alias("search"))
    spread = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, spread):
        answers = requests.answer_overview_requests(asked, logs_in(spark, sf_small).limit(50))
        assert answers.select(F.spark_partition_id()).distinct().count() > 1


def test_only_requested_periods_are_grouped(spark, sf_small):
    minutes = rollup.materialize_rollup(logs_in(spark, sf_small))
    one = minutes.where("request IS NOT NULL AND param IS NOT NULL AND minute IS NOT NULL").first()
    asked = spark.createDataFrame([("day", one.request, one.param, one.date_hour[:10])] * 2, requests.REPORT)
    found = requests.requested_minutes(minutes, asked)
    same = (F.col("request") == one.request) & (F.col("param") == one.param) & F.col("date_hour").startswith(one.date_hour[:10])
    assert found.count() == minutes.where(same).count() > 0
    assert {row.grain for row in found.collect()} == {"day"}


def test_waiting_files_are_taken_together(spark, sf_small, tmp_path):
    logs = spark.read.schema(STORED_LOG_SCHEMA).parquet(f"{sf_small}/request_log.parquet")
    logs.repartition(5).write.parquet(str(tmp_path / "in"))
    arriving = lambda: rollup_stream.log_stream_of(spark, str(tmp_path / "in"), files_per_batch=None)
    rollup_stream.start_rollup_stream(arriving(), str(tmp_path / "minutes"), str(tmp_path / "c1"))
    assert rollup_stream.current_state(spark, str(tmp_path / "minutes"))["batch_id"] == 0
    alerts.start_alert_stream(arriving(), str(tmp_path / "alerts"), str(tmp_path / "c2"))
    assert "RocksDB" in (tmp_path / "c2" / "offsets" / "0").read_text()


def test_a_batch_writes_few_files_to_each_day(spark, tmp_path):
    rows = spark.range(400).select("id", (F.col("id") % 4).cast("string").alias("log_day")).repartition(16)
    write_batch(rows, str(tmp_path / "table"), 0, partition_by=("log_day",))
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 4
