"""Per-row display values, filters, and annotated reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


from weblens.functions.display import display_url as url_of
from weblens.functions.display import is_secure_port as secure_of
from weblens.functions.display import method_class as method_class_of
from weblens.functions.display import round_duration as rounded
from weblens.functions.display import status_class as status_class_of
from weblens.functions.time import time_bucket as bucket
from weblens.operators import annotate as N
from weblens.operators import filters as Fl
from weblens.operators import reports as R
from weblens.plans.reports import PERIODS, STANDARD_PARAM, STANDARD_REQUEST, STANDARD_STATUS
from weblens.plans.sql_common import KEYS_ASC_SQL, KEYS_SQL, LOGS_WITH_TS_SQL
from weblens.schema import KEYS
from weblens.sources.tables import logs_in, read_request_log, table_path

SEARCH_TERM = "c_rt"
STATUS_ARGUMENT = " 404 "
PERIOD = "2024-02-14"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_request_log(spark, table_path(folder, "request_log"))


def time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The five bucket texts of every row."""
    logs = logs_in(spark, folder)
    units = ("month", "day", "hour", "hour_detail", "minute")
    return logs.select("id", *[bucket("ts", u).alias(u) for u in units])


def display_url(spark: SparkSession, folder: str) -> DataFrame:
    """Displayed URL of every row."""
    return _raw(spark, folder).select("id", url_of().alias("url"))


def method_class(spark: SparkSession, folder: str) -> DataFrame:
    """Method colour class of every row."""
    return _raw(spark, folder).select("id", method_class_of().alias("method_class"))


def status_class(spark: SparkSession, folder: str) -> DataFrame:
    """Status colour class of every row."""
    return _raw(spark, folder).select("id", status_class_of().alias("status_class"))


def is_secure_port(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every row was served on port 443."""
    return _raw(spark, folder).select("id", secure_of().alias("secure"))


def round_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly endpoint means rounded to whole milliseconds."""
    stats = R.endpoint_month_stats(logs_in(spark, folder))
    return stats.select("datetime", *KEYS, rounded("duration").alias("duration_ms"))


def filter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose path or query string contains ``c_rt`` (``_`` is a wildcard)."""
    return Fl.filter_search(_raw(spark, folder), SEARCH_TERM).select("id", "request", "param")


def filter_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the standard endpoint."""
    return Fl.filter_endpoint(_raw(spark, folder), STANDARD_REQUEST, STANDARD_PARAM).select("id", "request", "param")


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with status `` 404 `` as typed."""
    return Fl.filter_status(_raw(spark, folder), STATUS_ARGUMENT).select("id", "status")


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose logged time text starts with the standard day."""
    return Fl.filter_period(_raw(spark, folder), PERIOD).select("id", "date")


def rank_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The overview with each row's position."""
    return N.with_rank(R.request_overview(logs_in(spark, folder)))


def annotate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked overview with display values."""
    return N.annotate(rank_report_rows(spark, folder))


def resort_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked overview re-sorted by path (ascending) then latency (descending)."""
    return N.resort(rank_report_rows(spark, folder), [("request", True), ("duration", False)])


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def axis_label(spark: SparkSession, folder: str) -> DataFrame:
    """Axis labels of the standard time series at all three grains."""
    logs = logs_in(spark, folder)
    return _union(
        N.label_series(R.request_timeseries(logs, STANDARD_REQUEST, STANDARD_PARAM, STANDARD_STATUS, PERIODS[g]), g)
        for g in ("month", "day", "hour")
    )


def drill_period(spark: SparkSession, folder: str) -> DataFrame:
    """Next-link periods of the standard drill-downs at all three grains."""
    logs = logs_in(spark, folder)
    return _union(
        N.link_drilldown(R.request_drilldown(logs, STANDARD_REQUEST, STANDARD_PARAM, PERIODS[g]), g)
        for g in ("month", "day", "hour")
    )


def period_title(spark: SparkSession, folder: str) -> DataFrame:
    """Chart titles of the standard summaries at all three grains."""
    logs = logs_in(spark, folder)
    return _union(
        N.title_summary(R.period_summary(logs, STANDARD_REQUEST, STANDARD_PARAM, STANDARD_STATUS, PERIODS[g]), g)
        for g in ("month", "day", "hour")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.
# ---------------------------------------------------------------------------

_L = LOGS_WITH_TS_SQL
TIME_BUCKET_SQL = f"""
SELECT id, strftime(ts, '%Y-%m') AS month, strftime(ts, '%Y-%m-%d') AS day, strftime(ts, '%Y-%m-%d %H') AS hour,
       strftime(ts, '%Y-%m-%d %H:00') AS hour_detail, strftime(ts, '%Y-%m-%d %H:%M') AS minute
FROM {_L}
"""
DISPLAY_URL_SQL = (
    "SELECT id, CASE WHEN param IS NULL OR param = '-' THEN request ELSE request || '?' || param END AS url "
    "FROM request_log"
)
METHOD_CLASS_SQL = (
    "SELECT id, CASE WHEN method = 'GET' THEN 'success' ELSE 'primary' END AS method_class FROM request_log"
)
STATUS_CLASS_SQL = (
    "SELECT id, CASE WHEN status = 200 THEN 'success' WHEN status = 500 THEN 'danger' ELSE 'default' END "
    "AS status_class FROM request_log"
)
IS_SECURE_PORT_SQL = "SELECT id, coalesce(port = 443, FALSE) AS secure FROM request_log"
ROUND_DURATION_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS datetime, {KEYS_SQL}, CAST(round(coalesce(avg(duration), 0.0)) AS BIGINT) AS duration_ms
FROM {_L} GROUP BY ALL
"""
_FOLD = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
FILTER_SEARCH_SQL = (
    f"SELECT id, request, param FROM request_log WHERE coalesce({_FOLD.format(c='request')} LIKE '%c_rt%' ESCAPE '', FALSE) "
    f"OR coalesce({_FOLD.format(c='param')} LIKE '%c_rt%' ESCAPE '', FALSE)"
)
FILTER_ENDPOINT_SQL = "SELECT id, request, param FROM request_log WHERE request = '/api/cart' AND param = '-'"
FILTER_STATUS_SQL = "SELECT id, status FROM request_log WHERE status = 404"
FILTER_PERIOD_SQL = "SELECT id, date FROM request_log WHERE starts_with(date, '2024-02-14')"
_NEWEST = f"datetime DESC NULLS LAST, number DESC, {KEYS_ASC_SQL}"
_OVERVIEW = (
    f"SELECT strftime(ts, '%Y-%m') AS datetime, {KEYS_SQL}, avg(duration) AS duration, count(*) AS number "
    f"FROM {_L} GROUP BY ALL ORDER BY {_NEWEST} LIMIT 500"
)
RANK_REPORT_ROWS_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY {_NEWEST}) AS INTEGER) AS rank FROM ({_OVERVIEW})"
)
ANNOTATE_REPORT_SQL = f"""
SELECT datetime, {KEYS_SQL}, number, rank,
       CASE WHEN param IS NULL OR param = '-' THEN request ELSE request || '?' || param END AS url,
       CAST(round(coalesce(duration, 0.0)) AS BIGINT) AS duration_ms,
       CASE WHEN method = 'GET' THEN 'success' ELSE 'primary' END AS method_class,
       CASE WHEN status = 200 THEN 'success' WHEN status = 500 THEN 'danger' ELSE 'default' END AS status_class,
       coalesce(port = 443, FALSE) AS secure
FROM ({RANK_REPORT_ROWS_SQL})
"""
RESORT_REPORT_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY lower(request) ASC NULLS LAST, duration DESC NULLS LAST, rank) AS INTEGER)
       AS new_rank
FROM ({RANK_REPORT_ROWS_SQL})
"""

_GRAIN_ROWS = {
    "month": ("2024-02", "strftime(ts, '%Y-%m-%d')", "strftime(ts, '%Y-%m')"),
    "day": ("2024-02-14", "strftime(ts, '%Y-%m-%d %H:00')", "strftime(ts, '%Y-%m-%d')"),
    "hour": ("2024-02-14 10", "strftime(ts, '%Y-%m-%d %H:%M')", "strftime(ts, '%Y-%m-%d %H')"),
}
_LABEL = {"month": "substr(datetime, 9, 2)", "day": "substr(datetime, 12, 2)", "hour": "substr(datetime, 12, 5)"}
_NEXT = {"month": "left(datetime, 10)", "day": "left(datetime, 13)", "hour": "left(datetime, 10)"}

AXIS_LABEL_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS grain, datetime, {KEYS_SQL}, {_LABEL[g]} AS label FROM ("
    f"SELECT {b} AS datetime, {KEYS_SQL} FROM {_L} WHERE request = '/api/cart' AND param = '-' "
    f"AND status = 200 AND starts_with(date, '{p}') GROUP BY ALL)"
    for g, (p, b, _) in _GRAIN_ROWS.items()
)
DRILL_PERIOD_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS grain, datetime, {KEYS_SQL}, {_NEXT[g]} AS next_period FROM ("
    f"SELECT {b} AS datetime, {KEYS_SQL} FROM {_L} WHERE request = '/api/cart' AND param = '-' "
    f"AND starts_with(date, '{p}') GROUP BY ALL)"
    for g, (p, b, _) in _GRAIN_ROWS.items()
)
_TITLE = {"month": "datetime", "day": "datetime", "hour": "datetime || ':00'"}
PERIOD_TITLE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{g}' AS grain, datetime, "
    f"{_TITLE[g]} AS title FROM ("
    f"SELECT {s} AS datetime, {KEYS_SQL}, count(*) AS number FROM {_L} WHERE request = '/api/cart' AND param = '-' "
    f"AND status = 200 AND starts_with(date, '{p}') GROUP BY ALL "
    f"ORDER BY datetime ASC NULLS FIRST, number DESC, {KEYS_ASC_SQL} LIMIT 1))"
    for g, (p, _, s) in _GRAIN_ROWS.items()
)

