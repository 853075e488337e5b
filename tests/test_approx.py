"""Estimates checked against exact answers within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from weblens.operators import analytics as A
from weblens.operators import approx as X
from weblens.sources.tables import logs_in


@pytest.fixture(scope="module")
def logs(spark, sf_mid):
    return logs_in(spark, sf_mid)


def test_distinct_clients_within_ten_percent(logs):
    exact = {(r.month, r.request, r.param): (r.clients, r.hits) for r in A.distinct_clients_exact(logs).collect()}
    est = X.approx_distinct_clients(logs).collect()
    assert len(est) == len(exact)
    for r in est:
        clients, hits = exact[(r.month, r.request, r.param)]
        assert r.hits == hits
        assert abs(r.clients_est - clients) <= 0.1 * clients
        assert (r.clients_est == 0) == (clients == 0)


def test_quantiles_within_rank_error(logs):
    rows = logs.where("ts is not null").selectExpr("substr(cast(ts as string), 1, 7) as month", "request", "duration").collect()
    values = defaultdict(list)
    for r in rows:
        values[(r.month, r.request)].append(r.duration)
    for r in X.approx_latency_quantiles(logs).collect():
        ds = sorted(d for d in values[(r.month, r.request)] if d is not None)
        assert r.n == len(ds)
        for q, p in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            if not ds:
                assert p is None
                continue
            target = math.ceil(q * len(ds))
            assert sum(d <= p for d in ds) >= target - 0.01 * len(ds)
            assert sum(d < p for d in ds) <= target + 0.01 * len(ds)


def test_heavy_hitters_meet_bounds(spark, logs):
    rows = logs.where("ts is not null").selectExpr("substr(cast(ts as string), 1, 7) as month", "request").collect()
    counts, totals = Counter((r.month, r.request) for r in rows), Counter(r.month for r in rows)
    got = {(r.month, r.request): r.hits_est for r in X.approx_top_endpoints(logs.repartition(7)).collect()}
    for (m, req), c in counts.items():
        if c >= 0.01 * totals[m]:
            assert (m, req) in got
    for (m, req), est in got.items():
        assert counts[(m, req)] >= 0.005 * totals[m]
        assert abs(est - counts[(m, req)]) <= 0.005 * totals[m]


def test_missing_paths_are_heavy_hitters_too(spark):
    logs = spark.sql("SELECT timestamp_ntz'2024-01-05 10:00:00' AS ts, if(id % 3 = 0, NULL, '/a') AS request FROM range(300)")
    assert {(r.request, r.hits_est) for r in X.approx_top_endpoints(logs).collect()} == {(None, 100), ("/a", 200)}


def test_sampled_overview_scales_up(logs):
    est = X.sampled_overview(logs).collect()
    assert est and all(r.hits_est % 100 == 0 for r in est)
    total = logs.where("ts is not null").count()
    assert abs(sum(r.hits_est for r in est) - total) <= 0.2 * total


def test_forecast_weighs_all_past_days_by_age(spark, logs):
    rows = X.hourly_hits_forecast(logs).collect()
    assert rows and set(Counter(r.request for r in rows).values()) == {24}
    seen = logs.where("ts is not null").selectExpr("request", "to_date(ts) AS day", "hour(ts) AS hour").collect()
    last, first = max(r.day for r in seen), min(r.day for r in seen)
    expected = defaultdict(float)
    for r in seen:
        expected[(r.request, r.hour)] += 0.5 ** ((last - r.day).days / 7)
    total = sum(0.5 ** (age / 7) for age in range((last - first).days + 1))
    for r in rows:
        assert r.hits_forecast == pytest.approx(expected[(r.request, r.hour_of_day)] / total)


def test_forecast_of_missing_paths_and_of_nothing(spark):
    logs = spark.sql("SELECT timestamp_ntz'2024-01-05 10:00:00' AS ts, CAST(NULL AS string) AS request FROM range(50)")
    assert {r.hour_of_day: r.hits_forecast for r in X.hourly_hits_forecast(logs).collect()}[10] == 50
    assert X.hourly_hits_forecast(logs.limit(0)).count() == 0
