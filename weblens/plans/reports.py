"""Endpoint report jobs with the application's standard arguments.

The standard chart and drill-down arguments name the busiest endpoint,
``/api/cart`` with no query string, status 200, and February 2024 with its
busiest day (the 14th) and hour (10:00).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from weblens.operators import reports as R
from weblens.plans.sql_common import KEYS_ASC_SQL, KEYS_SQL, LOGS_WITH_TS_SQL
from weblens.sources.tables import logs_in

STANDARD_REQUEST = "/api/cart"
STANDARD_PARAM = "-"
STANDARD_STATUS = 200
STANDARD_SEARCH = "CART"
PERIODS = {"month": "2024-02", "day": "2024-02-14", "hour": "2024-02-14 10"}

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def request_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly overview, no search: top 500 groups, newest month first then busiest."""
    return R.request_overview(logs_in(spark, folder))


def request_overview_search(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly overview of endpoints whose path or query string contains ``CART``."""
    return R.request_overview(logs_in(spark, folder), STANDARD_SEARCH)


def endpoint_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and mean latency of every month and endpoint."""
    return R.endpoint_month_stats(logs_in(spark, folder))


def endpoint_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and mean latency of every day and endpoint."""
    return R.endpoint_day_stats(logs_in(spark, folder))


def _drilldown(spark, folder, grain):
    return R.request_drilldown(logs_in(spark, folder), STANDARD_REQUEST, STANDARD_PARAM, PERIODS[grain])


def request_drilldown_month(spark: SparkSession, folder: str) -> DataFrame:
    """Days of February for the standard endpoint."""
    return _drilldown(spark, folder, "month")


def request_drilldown_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the standard day for the standard endpoint."""
    return _drilldown(spark, folder, "day")


def request_drilldown_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of the standard hour for the standard endpoint."""
    return _drilldown(spark, folder, "hour")


def _chart_args(grain):
    return STANDARD_REQUEST, STANDARD_PARAM, STANDARD_STATUS, PERIODS[grain]


def request_timeseries_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_timeseries(logs_in(spark, folder), *_chart_args("month"))


def request_timeseries_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_timeseries(logs_in(spark, folder), *_chart_args("day"))


def request_timeseries_hour(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_timeseries(logs_in(spark, folder), *_chart_args("hour"))


def period_summary_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.period_summary(logs_in(spark, folder), *_chart_args("month"))


def period_summary_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.period_summary(logs_in(spark, folder), *_chart_args("day"))


def period_summary_hour(spark: SparkSession, folder: str) -> DataFrame:
    return R.period_summary(logs_in(spark, folder), *_chart_args("hour"))


def chart_series_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.chart_series(logs_in(spark, folder), *_chart_args("month"))


def chart_series_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.chart_series(logs_in(spark, folder), *_chart_args("day"))


def chart_series_hour(spark: SparkSession, folder: str) -> DataFrame:
    return R.chart_series(logs_in(spark, folder), *_chart_args("hour"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the table `request_log`, used by tests.
# ---------------------------------------------------------------------------


def _stats_sql(bucket: str, where: str = "TRUE", mean: str = "duration") -> str:
    mean_col = f"avg(duration) AS {mean}"
    cols = f"{mean_col}, count(*) AS number" if mean == "duration" else f"count(*) AS number, {mean_col}"
    return (
        f"SELECT {bucket} AS datetime, {KEYS_SQL}, {cols} "
        f"FROM {LOGS_WITH_TS_SQL} l WHERE {where} GROUP BY ALL"
    )


_NEWEST = f"datetime DESC NULLS LAST, number DESC, {KEYS_ASC_SQL}"
_OLDEST = f"datetime ASC NULLS FIRST, number DESC, {KEYS_ASC_SQL}"
_ENDPOINT = "request = '/api/cart' AND param = '-'"
_MONTH = "strftime(ts, '%Y-%m')"
_DAY = "strftime(ts, '%Y-%m-%d')"
_HOUR = "strftime(ts, '%Y-%m-%d %H')"
_HOUR_DETAIL = "strftime(ts, '%Y-%m-%d %H:00')"
_MINUTE = "strftime(ts, '%Y-%m-%d %H:%M')"

REQUEST_OVERVIEW_SQL = f"SELECT * FROM ({_stats_sql(_MONTH)}) ORDER BY {_NEWEST} LIMIT 500"

# ASCII-only lower-casing of a column, for the search match.
_FOLD = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
REQUEST_OVERVIEW_SEARCH_SQL = (
    "SELECT * FROM ("
    + _stats_sql(
        _MONTH,
        f"(coalesce({_FOLD.format(c='request')} LIKE '%cart%' ESCAPE '', FALSE) "
        f"OR coalesce({_FOLD.format(c='param')} LIKE '%cart%' ESCAPE '', FALSE))",
    )
    + f") ORDER BY {_NEWEST} LIMIT 500"
)

ENDPOINT_MONTH_STATS_SQL = _stats_sql(_MONTH)
ENDPOINT_DAY_STATS_SQL = _stats_sql(_DAY)

REQUEST_DRILLDOWN_MONTH_SQL = (
    _stats_sql(_DAY, f"{_ENDPOINT} AND starts_with(date, '2024-02')") + f" ORDER BY {_NEWEST}"
)
REQUEST_DRILLDOWN_DAY_SQL = (
    _stats_sql(_HOUR_DETAIL, f"{_ENDPOINT} AND starts_with(date, '2024-02-14')") + f" ORDER BY {_NEWEST}"
)
REQUEST_DRILLDOWN_HOUR_SQL = (
    _stats_sql(_MINUTE, f"{_ENDPOINT} AND starts_with(date, '2024-02-14 10')") + f" ORDER BY {_NEWEST}"
)

_CHART = _ENDPOINT + " AND status = 200 AND starts_with(date, '{p}')"
REQUEST_TIMESERIES_MONTH_SQL = _stats_sql(_DAY, _CHART.format(p="2024-02"), "average") + f" ORDER BY {_OLDEST}"
REQUEST_TIMESERIES_DAY_SQL = _stats_sql(_HOUR_DETAIL, _CHART.format(p="2024-02-14"), "average") + f" ORDER BY {_OLDEST}"
REQUEST_TIMESERIES_HOUR_SQL = _stats_sql(_MINUTE, _CHART.format(p="2024-02-14 10"), "average") + f" ORDER BY {_OLDEST}"

PERIOD_SUMMARY_MONTH_SQL = (
    f"SELECT * FROM ({_stats_sql(_MONTH, _CHART.format(p='2024-02'), 'average')}) ORDER BY {_OLDEST} LIMIT 1"
)
PERIOD_SUMMARY_DAY_SQL = (
    f"SELECT * FROM ({_stats_sql(_DAY, _CHART.format(p='2024-02-14'), 'average')}) ORDER BY {_OLDEST} LIMIT 1"
)
PERIOD_SUMMARY_HOUR_SQL = (
    f"SELECT * FROM ({_stats_sql(_HOUR, _CHART.format(p='2024-02-14 10'), 'average')}) ORDER BY {_OLDEST} LIMIT 1"
)


def _chart_sql(series_sql: str, label: str) -> str:
    return (
        f"SELECT list({label} ORDER BY {_OLDEST}) AS labels, "
        f"list(number ORDER BY {_OLDEST}) AS hits, "
        f"list(CAST(round(coalesce(average, 0.0)) AS BIGINT) ORDER BY {_OLDEST}) AS mean_ms "
        f"FROM ({series_sql}) HAVING count(*) > 0"
    )


CHART_SERIES_MONTH_SQL = _chart_sql(REQUEST_TIMESERIES_MONTH_SQL, "substr(datetime, 9, 2)")
CHART_SERIES_DAY_SQL = _chart_sql(REQUEST_TIMESERIES_DAY_SQL, "substr(datetime, 12, 2)")
CHART_SERIES_HOUR_SQL = _chart_sql(REQUEST_TIMESERIES_HOUR_SQL, "substr(datetime, 12, 5)")

