"""Row-level display values, filters and annotated reports against reference SQL."""

import pytest

from tests.compare import same_rows
from weblens.plans import display as P

NAMES = [
    "time_bucket", "display_url", "method_class", "status_class", "is_secure_port", "round_duration",
    "filter_search", "filter_endpoint", "filter_status", "filter_period", "rank_report_rows",
    "annotate_report", "resort_report", "axis_label", "drill_period", "period_title",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    same_rows(getattr(P, name)(spark, sf_mid), sf_mid, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    same_rows(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))
