"""Report-request validation and bulk answers against reference SQL."""

import pytest

from tests.compare import same_rows
from weblens.plans import requests as P

NAMES = [
    "period_grain", "validate_report_arguments", "report_cache_reuse", "answer_overview_requests",
    "answer_drilldown_requests", "answer_chart_requests", "period_summary_all_endpoints",
    "chart_series_all_endpoints",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    same_rows(getattr(P, name)(spark, sf_mid), sf_mid, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    same_rows(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


def test_answer_report_requests_covers_every_answer(spark, sf_mid):
    df = P.answer_report_requests(spark, sf_mid)
    counts = {r.route: r["count"] for r in df.groupBy("route").count().collect()}
    assert counts["/"] == P.answer_overview_requests(spark, sf_mid).count()
    assert counts["/search"] == P.answer_drilldown_requests(spark, sf_mid).count()
