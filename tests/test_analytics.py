"""Operational analytics against reference SQL."""

import pytest

from tests.compare import same_rows
from weblens.plans import analytics as P

NAMES = [
    "top_endpoints_per_month", "slowest_endpoints_month", "latency_percentiles_exact", "status_mix_month",
    "error_rate_hourly", "top_clients_month", "server_hourly_load", "distinct_clients_exact",
    "endpoint_case_variants", "duplicate_request_rows", "error_code_breakdown", "slow_requests",
    "user_activity_month", "referer_top_sources", "hour_of_day_profile", "late_rows_report",
    "client_sessions", "latency_spike_hours", "drill_to_peak_minute", "bot_traffic_share", "endpoint_status_trend",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    same_rows(getattr(P, name)(spark, sf_mid), sf_mid, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    same_rows(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


def test_late_rows_do_not_depend_on_blocks(spark, sf_mid):
    from weblens.operators.analytics import late_rows_report
    from weblens.sources.tables import logs_in

    logs = logs_in(spark, sf_mid)
    a, b = late_rows_report(logs, block_rows=97), late_rows_report(logs)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
