"""Operational analytics jobs over ``request_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import analytics as A
from weblens.plans.sql_common import LOGS_WITH_TS_SQL
from weblens.schema import LOG_COLUMNS
from weblens.sources.tables import logs_in

PEAK_MONTH = "2024-02"


def top_endpoints_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest endpoints of each month."""
    return A.top_endpoints_per_month(logs_in(spark, folder))


def slowest_endpoints_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ten slowest endpoints of each month with at least 100 requests."""
    return A.slowest_endpoints_month(logs_in(spark, folder))


def latency_percentiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 latency per month and path."""
    return A.latency_percentiles_exact(logs_in(spark, folder))


def status_mix_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each status per month."""
    return A.status_mix_month(logs_in(spark, folder))


def error_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly server-error rate per path."""
    return A.error_rate_hourly(logs_in(spark, folder))


def top_clients_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest client addresses of each month."""
    return A.top_clients_month(logs_in(spark, folder))


def server_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and latency per server and hour."""
    return A.server_hourly_load(logs_in(spark, folder))


def distinct_clients_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct clients per month and endpoint."""
    return A.distinct_clients_exact(logs_in(spark, folder))


def endpoint_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Paths logged under several case or trailing-slash spellings."""
    return A.endpoint_case_variants(logs_in(spark, folder))


def duplicate_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows repeating another row in every column but the id."""
    return A.duplicate_request_rows(logs_in(spark, folder), [c for c in LOG_COLUMNS if c != "id"])


def error_code_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """4xx/5xx per month by status, sub-status and OS code."""
    return A.error_code_breakdown(logs_in(spark, folder))


def slow_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that took ten seconds or more."""
    return A.slow_requests(logs_in(spark, folder))


def user_activity_month(spark: SparkSession, folder: str) -> DataFrame:
    """Authenticated users' monthly activity."""
    return A.user_activity_month(logs_in(spark, folder))


def referer_top_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ten referring hosts sending most traffic each month."""
    return A.referer_top_sources(logs_in(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and latency by hour of day per path."""
    return A.hour_of_day_profile(logs_in(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows logged more than an hour before an earlier-stored row."""
    return A.late_rows_report(logs_in(spark, folder))


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per client and agent, split at 30 minutes of silence."""
    return A.client_sessions(logs_in(spark, folder))


def latency_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours far slower than a path's usual hourly mean."""
    return A.latency_spike_hours(logs_in(spark, folder))


def drill_to_peak_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest day, hour and minute of February per endpoint."""
    return A.drill_to_peak_minute(logs_in(spark, folder), PEAK_MONTH)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.
# ---------------------------------------------------------------------------

_L = LOGS_WITH_TS_SQL
_M = "strftime(ts, '%Y-%m')"
_H = "strftime(ts, '%Y-%m-%d %H')"

TOP_ENDPOINTS_PER_MONTH_SQL = f"""
SELECT month, rank, request, param, hits, duration FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY hits DESC,
         request ASC NULLS FIRST, param ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT {_M} AS month, request, param, count(*) AS hits, avg(duration) AS duration
        FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

SLOWEST_ENDPOINTS_MONTH_SQL = f"""
SELECT month, rank, request, param, hits, duration FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY duration DESC, hits DESC,
         request ASC NULLS FIRST, param ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT {_M} AS month, request, param, count(*) AS hits, avg(duration) AS duration
        FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL)
  WHERE hits >= 100 AND duration IS NOT NULL)
WHERE rank <= 10
"""

LATENCY_PERCENTILES_EXACT_SQL = f"""
WITH r AS (SELECT {_M} AS month, request, duration FROM {_L} WHERE ts IS NOT NULL),
g AS (SELECT month, request, count(duration) AS n FROM r GROUP BY ALL),
o AS (SELECT month, request, duration,
             row_number() OVER (PARTITION BY month, request ORDER BY duration) AS pos
      FROM r WHERE duration IS NOT NULL)
SELECT g.month, g.request, g.n,
       max(CASE WHEN o.pos = ceil(0.5 * g.n) THEN o.duration END) AS p50,
       max(CASE WHEN o.pos = ceil(0.95 * g.n) THEN o.duration END) AS p95,
       max(CASE WHEN o.pos = ceil(0.99 * g.n) THEN o.duration END) AS p99
FROM g LEFT JOIN o ON g.month = o.month AND g.request IS NOT DISTINCT FROM o.request
GROUP BY g.month, g.request, g.n
"""

STATUS_MIX_MONTH_SQL = f"""
SELECT month, status, hits, hits / sum(hits) OVER (PARTITION BY month) AS share
FROM (SELECT {_M} AS month, status, count(*) AS hits FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL)
"""

ERROR_RATE_HOURLY_SQL = f"""
SELECT hour, request, hits, errors, errors / hits AS error_rate FROM (
  SELECT {_H} AS hour, request, count(*) AS hits,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
  FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL)
"""

TOP_CLIENTS_MONTH_SQL = f"""
SELECT month, rank, client, hits, endpoints FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY hits DESC, client) AS INTEGER) AS rank
  FROM (SELECT {_M} AS month, client, count(*) AS hits,
               count(DISTINCT struct_pack(r := request, p := param)) AS endpoints
        FROM {_L} WHERE ts IS NOT NULL AND client IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

SERVER_HOURLY_LOAD_SQL = f"""
SELECT server, {_H} AS hour, count(*) AS hits, avg(duration) AS duration, max(duration) AS max_duration
FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL
"""

DISTINCT_CLIENTS_EXACT_SQL = f"""
SELECT {_M} AS month, request, param, count(DISTINCT client) AS clients, count(*) AS hits
FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL
"""

ENDPOINT_CASE_VARIANTS_SQL = """
SELECT norm, list_sort(list(DISTINCT request)) AS variants, count(*) AS hits FROM (
  SELECT request, CASE WHEN lo <> '/' AND ends_with(lo, '/') THEN left(lo, length(lo) - 1) ELSE lo END AS norm
  FROM (SELECT request, translate(request, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lo
        FROM request_log WHERE request IS NOT NULL))
GROUP BY norm HAVING count(DISTINCT request) >= 2
"""

DUPLICATE_REQUEST_ROWS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids FROM request_log
GROUP BY date, server, method, request, param, port, "user", client, agent, referer, status, substatus, win32, duration
HAVING count(*) >= 2
"""

ERROR_CODE_BREAKDOWN_SQL = f"""
SELECT {_M} AS month, status, substatus, win32, count(*) AS hits, count(DISTINCT request) AS endpoints
FROM {_L} WHERE ts IS NOT NULL AND status BETWEEN 400 AND 599 GROUP BY ALL
"""

SLOW_REQUESTS_SQL = "SELECT id, date, request, param, status, duration FROM request_log WHERE duration >= 10000"

USER_ACTIVITY_MONTH_SQL = f"""
SELECT {_M} AS month, "user", count(*) AS hits, count(DISTINCT struct_pack(r := request, p := param)) AS endpoints,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM {_L} WHERE ts IS NOT NULL AND "user" IS NOT NULL AND "user" <> '-' GROUP BY ALL
"""

_FOLD = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
REFERER_TOP_SOURCES_SQL = f"""
SELECT month, rank, host, hits FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY hits DESC, host) AS INTEGER) AS rank
  FROM (SELECT month, host, count(*) AS hits FROM (
          SELECT {_M} AS month, {_FOLD.format(x="regexp_extract(referer, '^[^:]*://([^/?#]*)', 1)")} AS host
          FROM {_L}
          WHERE ts IS NOT NULL AND (starts_with({_FOLD.format(x='referer')}, 'http://')
                                    OR starts_with({_FOLD.format(x='referer')}, 'https://')))
        WHERE host <> '' GROUP BY ALL))
WHERE rank <= 10
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT request, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS hits, avg(duration) AS duration,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL
"""

LATE_ROWS_REPORT_SQL = f"""
SELECT id, ts, prev_max, (epoch_us(prev_max) - epoch_us(ts)) // 1000000 AS lag_seconds FROM (
  SELECT id, ts, max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM {_L} WHERE ts IS NOT NULL)
WHERE ts < prev_max - INTERVAL 1 HOUR
"""

CLIENT_SESSIONS_SQL = f"""
WITH r AS (SELECT client, agent, ts, request FROM {_L} WHERE client IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM r WINDOW w AS (PARTITION BY client, agent ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY client, agent ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session_no FROM s)
SELECT client, agent, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS hits, count(DISTINCT request) AS endpoints
FROM n GROUP BY ALL
"""

LATENCY_SPIKE_HOURS_SQL = f"""
SELECT request, hour, hits, duration, baseline, sigma FROM (
  SELECT *, avg(duration) OVER (PARTITION BY request) AS baseline,
         stddev_pop(duration) OVER (PARTITION BY request) AS sigma,
         count(*) OVER (PARTITION BY request) AS n_hours
  FROM (SELECT request, {_H} AS hour, count(*) AS hits, avg(duration) AS duration
        FROM {_L} WHERE ts IS NOT NULL AND duration IS NOT NULL GROUP BY ALL HAVING count(*) >= 20))
WHERE n_hours >= 3 AND duration > baseline + 3 * sigma
"""

DRILL_TO_PEAK_MINUTE_SQL = f"""
WITH r AS (SELECT request, param, strftime(ts, '%Y-%m-%d %H:%M') AS minute FROM {_L}
           WHERE request IS NOT NULL AND param IS NOT NULL AND {_M} = '2024-02'),
d AS (SELECT request, param, peak_day, day_hits FROM (
        SELECT request, param, left(minute, 10) AS peak_day, count(*) AS day_hits,
               row_number() OVER (PARTITION BY request, param ORDER BY count(*) DESC, left(minute, 10)) AS rk
        FROM r GROUP BY request, param, left(minute, 10)) WHERE rk = 1),
h AS (SELECT request, param, peak_hour, hour_hits FROM (
        SELECT r.request, r.param, left(minute, 13) AS peak_hour, count(*) AS hour_hits,
               row_number() OVER (PARTITION BY r.request, r.param ORDER BY count(*) DESC, left(minute, 13)) AS rk
        FROM r JOIN d ON r.request = d.request AND r.param = d.param AND left(r.minute, 10) = d.peak_day
        GROUP BY r.request, r.param, left(minute, 13)) WHERE rk = 1),
m AS (SELECT request, param, peak_minute, minute_hits FROM (
        SELECT r.request, r.param, minute AS peak_minute, count(*) AS minute_hits,
               row_number() OVER (PARTITION BY r.request, r.param ORDER BY count(*) DESC, minute) AS rk
        FROM r JOIN h ON r.request = h.request AND r.param = h.param AND left(r.minute, 13) = h.peak_hour
        GROUP BY r.request, r.param, minute) WHERE rk = 1)
SELECT d.request, d.param, peak_day, day_hits, peak_hour, hour_hits, peak_minute, minute_hits
FROM d JOIN h USING (request, param) JOIN m USING (request, param)
"""


def bot_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of traffic from automated agents per month and path."""
    return A.bot_traffic_share(logs_in(spark, folder))


def endpoint_status_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly status-family mix per path."""
    return A.endpoint_status_trend(logs_in(spark, folder))


_BOT = " OR ".join(
    f"contains({_FOLD.format(x='agent')}, '{m}')" for m in A.BOT_MARKERS
)
BOT_TRAFFIC_SHARE_SQL = f"""
SELECT month, request, hits, bot_hits, bot_hits / hits AS bot_share FROM (
  SELECT {_M} AS month, request, count(*) AS hits, count(*) FILTER (WHERE coalesce({_BOT}, FALSE)) AS bot_hits
  FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL)
"""

ENDPOINT_STATUS_TREND_SQL = f"""
SELECT week_start, request, status_family, hits, hits / sum(hits) OVER (PARTITION BY week_start, request) AS share
FROM (SELECT strftime(date_trunc('week', ts), '%Y-%m-%d') AS week_start, request,
             CASE WHEN status BETWEEN 200 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END
               AS status_family,
             count(*) AS hits
      FROM {_L} WHERE ts IS NOT NULL GROUP BY ALL)
"""
