"""Jobs over ``request_log`` about visits, routes and load at one moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import routes
from weblens.operators import visits as V
from weblens.plans.sql_common import LOGS_WITH_TS_SQL
from weblens.sources.tables import logs_in


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each path is followed by each other path, or by the end of the visit."""
    return V.page_transitions(logs_in(spark, folder))


def peak_concurrency_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The most requests each server handled at the same time, per hour."""
    return V.peak_concurrency_hourly(logs_in(spark, folder))


def route_template_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and mean latency per month and route template found from the traffic."""
    return routes.route_template_stats(logs_in(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.
# ---------------------------------------------------------------------------

PAGE_TRANSITIONS_SQL = f"""
WITH r AS (SELECT client, agent, ts, id, request FROM {LOGS_WITH_TS_SQL} WHERE client IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM r WINDOW w AS (PARTITION BY client, agent ORDER BY ts, id)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY client, agent ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS visit FROM s),
m AS (SELECT request, lead(request) OVER (PARTITION BY client, agent, visit ORDER BY ts, id) AS next_request
      FROM v WHERE request IS NOT NULL),
c AS (SELECT request, next_request, count(*) AS moves FROM m GROUP BY ALL)
SELECT request, next_request, moves, moves / sum(moves) OVER (PARTITION BY request) AS share FROM c
"""

PEAK_CONCURRENCY_HOURLY_SQL = f"""
WITH t AS (SELECT server, ts, ts - to_milliseconds(CAST(ceil(duration) AS BIGINT)) AS began FROM {LOGS_WITH_TS_SQL}
           WHERE server IS NOT NULL AND ts IS NOT NULL AND duration > 0 AND isfinite(duration)),
e AS (SELECT server, began AS moment, 1 AS starts, 1 AS change FROM t UNION ALL SELECT server, ts, 0, -1 FROM t),
m AS (SELECT server, moment, sum(starts) AS starts, sum(change) AS change FROM e GROUP BY ALL),
n AS (SELECT *, sum(change) OVER (PARTITION BY server ORDER BY moment) AS running FROM m)
SELECT server, strftime(moment, '%Y-%m-%d %H') AS hour, CAST(sum(starts) AS BIGINT) AS started, CAST(max(running) AS BIGINT) AS peak,
       arg_min(moment, struct_pack(a := -running, b := moment)) AS peak_at
FROM n WHERE starts > 0 GROUP BY ALL
"""
