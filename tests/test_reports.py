"""Reports against reference SQL over the shared tables."""

import pytest

from tests.compare import same_rows
from weblens.plans import reports as P

CASES = [
    ("request_overview", P.request_overview, P.REQUEST_OVERVIEW_SQL),
    ("request_overview_search", P.request_overview_search, P.REQUEST_OVERVIEW_SEARCH_SQL),
    ("endpoint_month_stats", P.endpoint_month_stats, P.ENDPOINT_MONTH_STATS_SQL),
    ("endpoint_day_stats", P.endpoint_day_stats, P.ENDPOINT_DAY_STATS_SQL),
    ("request_drilldown_month", P.request_drilldown_month, P.REQUEST_DRILLDOWN_MONTH_SQL),
    ("request_drilldown_day", P.request_drilldown_day, P.REQUEST_DRILLDOWN_DAY_SQL),
    ("request_drilldown_hour", P.request_drilldown_hour, P.REQUEST_DRILLDOWN_HOUR_SQL),
    ("request_timeseries_month", P.request_timeseries_month, P.REQUEST_TIMESERIES_MONTH_SQL),
    ("request_timeseries_day", P.request_timeseries_day, P.REQUEST_TIMESERIES_DAY_SQL),
    ("request_timeseries_hour", P.request_timeseries_hour, P.REQUEST_TIMESERIES_HOUR_SQL),
    ("period_summary_month", P.period_summary_month, P.PERIOD_SUMMARY_MONTH_SQL),
    ("period_summary_day", P.period_summary_day, P.PERIOD_SUMMARY_DAY_SQL),
    ("period_summary_hour", P.period_summary_hour, P.PERIOD_SUMMARY_HOUR_SQL),
    ("chart_series_month", P.chart_series_month, P.CHART_SERIES_MONTH_SQL),
    ("chart_series_day", P.chart_series_day, P.CHART_SERIES_DAY_SQL),
    ("chart_series_hour", P.chart_series_hour, P.CHART_SERIES_HOUR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_mid, name, job, sql):
    ordered = name.startswith(("request_drilldown", "request_timeseries", "request_overview"))
    same_rows(job(spark, sf_mid), sf_mid, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_report_on_odd_rows(spark, odd_dir, name, job, sql):
    same_rows(job(spark, odd_dir), odd_dir, sql)
