"""Jobs over the logged report requests, answered against ``request_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import requests as Q
from weblens.operators.rollup import materialize_rollup
from weblens.plans.sql_common import KEYS_ASC_SQL, KEYS_SQL, LOGS_WITH_TS_SQL
from weblens.sources.tables import logs_in, requests_in

CHART_MONTH = "2024-02"


def period_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Grain of every request's period argument."""
    return Q.request_periods(requests_in(spark, folder))


def validate_report_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised arguments, validity and reason of every request."""
    return Q.validate_report_arguments(requests_in(spark, folder))


def report_cache_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """How often identical valid report requests repeat."""
    reqs = requests_in(spark, folder)
    validated = Q.validate_report_arguments(reqs).join(reqs.select("req_id", "asked_at"), "req_id")
    return Q.report_cache_reuse(validated)


def answer_overview_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every overview request answered with its ranked report."""
    return Q.answer_overview_requests(requests_in(spark, folder), logs_in(spark, folder))


def answer_drilldown_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid drill-down request answered from the minute rollup of the requested endpoints."""
    reqs = requests_in(spark, folder)
    return Q.answer_drilldown_requests(reqs, materialize_rollup(Q.requested_endpoint_rows(reqs, logs_in(spark, folder))))


def answer_chart_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid chart request answered with its arrays."""
    reqs = requests_in(spark, folder)
    return Q.answer_chart_requests(reqs, materialize_rollup(Q.requested_endpoint_rows(reqs, logs_in(spark, folder))))


def answer_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid report request answered as report rows."""
    reqs, logs = requests_in(spark, folder), logs_in(spark, folder)
    return Q.answer_report_requests(reqs, logs, materialize_rollup(Q.requested_endpoint_rows(reqs, logs)))


def period_summary_all_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Chart summary rows of every month, endpoint and status."""
    return Q.period_summary_all_endpoints(logs_in(spark, folder))


def chart_series_all_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Chart arrays of every endpoint and status in February."""
    return Q.chart_series_all_endpoints(logs_in(spark, folder), CHART_MONTH)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.
# ---------------------------------------------------------------------------

_L = LOGS_WITH_TS_SQL


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\n\\r\\x00\\x0b]+|[ \\t\\n\\r\\x00\\x0b]+$', '', 'g')"


def _grain(p: str) -> str:
    day_ok = f"TRY_CAST(left({p}, 10) AS DATE) IS NOT NULL"
    return (
        f"CASE WHEN regexp_full_match({p}, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'month' "
        f"WHEN regexp_full_match({p}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {day_ok} THEN 'day' "
        f"WHEN regexp_full_match({p}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3])') AND {day_ok} THEN 'hour' END"
    )


PERIOD_GRAIN_SQL = f"SELECT req_id, period, {_grain('period')} AS grain FROM (SELECT req_id, {_trim('date')} AS period FROM report_requests)"

VALIDATED_SQL = f"""
SELECT req_id, route, search, request, param, status, period, grain,
       reason IS NULL AS valid, reason, asked_at FROM (
  SELECT *, CASE WHEN route = '/search' AND grain IS NULL THEN 'bad_period'
                 WHEN route = '/chart' AND grain IS NULL THEN 'bad_period'
                 WHEN route = '/chart' AND NOT regexp_full_match(status, '[+-]?[0-9]+') THEN 'bad_status' END AS reason
  FROM (SELECT *, {_grain('period')} AS grain FROM (
        SELECT req_id, route, asked_at, coalesce({_trim('search')}, '') AS search, coalesce({_trim('request')}, '') AS request,
               coalesce({_trim('param')}, '') AS param, coalesce({_trim('status')}, '') AS status,
               coalesce({_trim('date')}, '') AS period FROM report_requests)))
"""

VALIDATE_REPORT_ARGUMENTS_SQL = (
    f"SELECT req_id, route, search, request, param, status, period, grain, valid, reason FROM ({VALIDATED_SQL})"
)

REPORT_CACHE_REUSE_SQL = f"""
SELECT route, search, request, param, status, period, count(*) AS requests, count(*) - 1 AS reuses,
       min(asked_at) AS first_asked, max(asked_at) AS last_asked FROM (
  SELECT route,
         CASE WHEN route = '/' THEN search END AS search,
         CASE WHEN route <> '/' THEN request END AS request,
         CASE WHEN route <> '/' THEN param END AS param,
         CASE WHEN route = '/chart' THEN status END AS status,
         CASE WHEN route <> '/' THEN period END AS period, asked_at
  FROM ({VALIDATED_SQL}) WHERE valid AND route IN ('/', '/search', '/chart'))
GROUP BY ALL
"""

_FOLD = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NEWEST = f"datetime DESC NULLS LAST, number DESC, {KEYS_ASC_SQL}"
_OLDEST = f"datetime ASC NULLS FIRST, number DESC, {KEYS_ASC_SQL}"
_PATTERN = "'%' || replace(t.term, '\\', '\\\\') || '%'"

ANSWER_OVERVIEW_REQUESTS_SQL = f"""
WITH asked AS (SELECT req_id, {_FOLD.format(x=f"coalesce({_trim('search')}, '')")} AS term FROM report_requests WHERE route = '/'),
terms AS (SELECT DISTINCT term FROM asked),
g AS (SELECT strftime(ts, '%Y-%m') AS datetime, {KEYS_SQL}, avg(duration) AS duration, count(*) AS number FROM {_L} GROUP BY ALL),
m AS (SELECT t.term, g.* FROM terms t JOIN g ON t.term = ''
        OR coalesce({_FOLD.format(x='g.request')} LIKE {_PATTERN}, FALSE)
        OR coalesce({_FOLD.format(x='g.param')} LIKE {_PATTERN}, FALSE)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY {_NEWEST}) AS INTEGER) AS rank FROM m)
SELECT a.req_id, r.rank, r.datetime, r.method, r.request, r.param, r.port, r.status, r.duration, r.number
FROM asked a JOIN r ON a.term = r.term WHERE r.rank <= 500
"""

_VALID_SQL = f"SELECT * FROM ({VALIDATED_SQL}) WHERE valid AND request <> '' AND param <> ''"
_DETAIL = {
    "month": "strftime(ts, '%Y-%m-%d')",
    "day": "strftime(ts, '%Y-%m-%d %H:00')",
    "hour": "strftime(ts, '%Y-%m-%d %H:%M')",
}
_LEN = {"month": 7, "day": 10, "hour": 13}

ANSWER_DRILLDOWN_REQUESTS_SQL = " UNION ALL ".join(
    f"""SELECT q.req_id, {_DETAIL[g]} AS datetime, l.method, l.request, l.param, l.port, l.status,
       avg(l.duration) AS duration, count(*) AS number
FROM ({_VALID_SQL}) q JOIN {_L} l ON q.route = '/search' AND q.grain = '{g}' AND l.request = q.request
     AND l.param = q.param AND starts_with(l.date, q.period)
GROUP BY q.req_id, {_DETAIL[g]}, l.method, l.request, l.param, l.port, l.status"""
    for g in ("month", "day", "hour")
)

_LABEL = {"month": "substr(datetime, 9, 2)", "day": "substr(datetime, 12, 2)", "hour": "substr(datetime, 12, 5)"}
_CHART_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT q.req_id, '{g}' AS grain, {_DETAIL[g]} AS datetime, l.method, l.request, l.param, l.port, l.status,
       count(*) AS number, avg(l.duration) AS average
FROM ({_VALID_SQL}) q JOIN {_L} l ON q.route = '/chart' AND q.grain = '{g}' AND l.request = q.request
     AND l.param = q.param AND starts_with(l.date, q.period) AND l.status = TRY_CAST(q.status AS BIGINT)
GROUP BY q.req_id, {_DETAIL[g]}, l.method, l.request, l.param, l.port, l.status"""
    for g in ("month", "day", "hour")
)
_LABEL_ANY = (
    "CASE grain WHEN 'month' THEN substr(datetime, 9, 2) WHEN 'day' THEN substr(datetime, 12, 2) "
    "ELSE substr(datetime, 12, 5) END"
)
ANSWER_CHART_REQUESTS_SQL = f"""
SELECT req_id, grain, list({_LABEL_ANY} ORDER BY {_OLDEST}) AS labels, list(number ORDER BY {_OLDEST}) AS hits,
       list(CAST(round(coalesce(average, 0.0)) AS BIGINT) ORDER BY {_OLDEST}) AS mean_ms
FROM ({_CHART_ROWS_SQL}) GROUP BY req_id, grain
"""

PERIOD_SUMMARY_ALL_ENDPOINTS_SQL = f"""
WITH months AS (SELECT DISTINCT strftime(ts, '%Y-%m') AS period FROM {_L} WHERE ts IS NOT NULL),
g AS (SELECT m.period, strftime(l.ts, '%Y-%m') AS datetime, {KEYS_SQL}, count(*) AS number, avg(duration) AS average
      FROM {_L} l JOIN months m ON starts_with(l.date, m.period)
      WHERE request IS NOT NULL AND param IS NOT NULL AND status IS NOT NULL GROUP BY ALL)
SELECT period, datetime, {KEYS_SQL}, number, average FROM (
  SELECT *, row_number() OVER (PARTITION BY period, request, param, status ORDER BY {_OLDEST}) AS rk FROM g)
WHERE rk = 1
"""

CHART_SERIES_ALL_ENDPOINTS_SQL = f"""
SELECT request, param, status, list(substr(datetime, 9, 2) ORDER BY {_OLDEST}) AS labels,
       list(number ORDER BY {_OLDEST}) AS hits,
       list(CAST(round(coalesce(average, 0.0)) AS BIGINT) ORDER BY {_OLDEST}) AS mean_ms
FROM (SELECT strftime(ts, '%Y-%m-%d') AS datetime, {KEYS_SQL}, count(*) AS number, avg(duration) AS average
      FROM {_L} WHERE request IS NOT NULL AND param IS NOT NULL AND status IS NOT NULL AND starts_with(date, '2024-02')
      GROUP BY ALL)
GROUP BY request, param, status
"""

# Every distinct report of the valid requests, from raw rows.
_SUMMARY = {"month": "strftime(ts, '%Y-%m')", "day": "strftime(ts, '%Y-%m-%d')", "hour": "strftime(ts, '%Y-%m-%d %H')"}


def _reports(report: str, route: str, buckets: dict[str, str], order: str, status: str) -> str:
    """Report rows of one kind, ranked; ``status`` is the requested status or NULL for any."""
    asked = f"SELECT DISTINCT grain, request, param, period, {status} AS wanted FROM ({_VALID_SQL}) WHERE route = '{route}'"
    rows = " UNION ALL ".join(
        f"""SELECT q.period, q.wanted, {buckets[g]} AS datetime, l.method, l.request, l.param, l.port, l.status,
       avg(l.duration) AS duration, count(*) AS number
FROM ({asked}) q JOIN {_L} l ON q.grain = '{g}' AND l.request = q.request AND l.param = q.param
     AND starts_with(l.date, q.period) AND {"TRUE" if status == "NULL" else "l.status = q.wanted"}
GROUP BY q.period, q.wanted, {buckets[g]}, l.method, l.request, l.param, l.port, l.status"""
        for g in ("month", "day", "hour")
    )
    return f"""SELECT '{report}' AS report, CAST(NULL AS VARCHAR) AS search, period,
       CAST(row_number() OVER (PARTITION BY request, param, period, wanted ORDER BY {order}) AS INTEGER) AS rank,
       datetime, {KEYS_SQL}, duration, number FROM ({rows})"""


_STATUS = "TRY_CAST(status AS BIGINT)"
REPORT_CACHE_SQL = f"""
WITH asked AS (SELECT DISTINCT search, {_FOLD.format(x="search")} AS term FROM ({VALIDATED_SQL}) WHERE route = '/'),
g AS (SELECT strftime(ts, '%Y-%m') AS datetime, {KEYS_SQL}, avg(duration) AS duration, count(*) AS number FROM {_L} GROUP BY ALL),
m AS (SELECT t.search, g.* FROM asked t JOIN g ON t.term = ''
        OR coalesce({_FOLD.format(x='g.request')} LIKE {_PATTERN}, FALSE)
        OR coalesce({_FOLD.format(x='g.param')} LIKE {_PATTERN}, FALSE)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY {_NEWEST}) AS INTEGER) AS rank FROM m)
SELECT 'overview' AS report, search, CAST(NULL AS VARCHAR) AS period, rank, datetime, {KEYS_SQL}, duration, number FROM r WHERE rank <= 500
UNION ALL {_reports("drilldown", "/search", _DETAIL, _NEWEST, "NULL")}
UNION ALL {_reports("timeseries", "/chart", _DETAIL, _OLDEST, _STATUS)}
UNION ALL SELECT * FROM ({_reports("summary", "/chart", _SUMMARY, _OLDEST, _STATUS)}) WHERE rank = 1
"""
