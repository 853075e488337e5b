"""Streaming jobs run over a folder of tables.

The table itself, a single file or a folder of files, is the stream source. It is
drained with an available-now trigger; the same job runs unchanged on a folder
where new files keep arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.plans.ingest import CONFORMED_SQL
from weblens.plans.storage import MATERIALIZE_ROLLUP_SQL
from weblens.session import fresh_dir
from weblens.sources.tables import uploads_in
from weblens.streaming import alerts, ingest, rollup


def _either(folder: str, table: str) -> str:
    """The table's path as a pattern of one name: a plain path would have to be a folder."""
    return f"{folder}/{{{table}.parquet}}"


def stream_ingest_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``log_lines`` into an appended, day-partitioned table and return it."""
    root = fresh_dir(spark, "stream-ingest")
    source = ingest.lines_stream_of(spark, _either(folder, "log_lines"), files_per_batch=None)
    ingest.start_ingest_stream(source, uploads_in(spark, folder), root, f"{root}/_checkpoint")
    return ingest.read_ingested(spark, root)


def stream_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``request_log`` into the minute rollup and return the stored rollup."""
    root = fresh_dir(spark, "stream-rollup")
    source = rollup.log_stream_of(spark, _either(folder, "request_log"), files_per_batch=None)
    rollup.start_rollup_stream(source, root, f"{root}/_checkpoint")
    return rollup.read_rollup(spark, root)


def stream_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``request_log`` through the per-minute error alerting and return the alert table."""
    root = fresh_dir(spark, "stream-alerts")
    source = rollup.log_stream_of(spark, _either(folder, "request_log"), files_per_batch=None)
    alerts.start_alert_stream(source, root, f"{root}/_checkpoint")
    return alerts.read_alerts(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.
# ---------------------------------------------------------------------------

STREAM_ERROR_ALERTS_SQL = """
SELECT minute, request, errors, hits FROM (
  SELECT strftime(ts, '%Y-%m-%d %H:%M') AS minute, request,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors, count(*) AS hits
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?')
                  THEN TRY_CAST(date AS TIMESTAMP) END AS ts FROM request_log)
  WHERE ts IS NOT NULL GROUP BY ALL)
WHERE errors >= 5
"""

STREAM_MINUTE_ROLLUP_SQL = MATERIALIZE_ROLLUP_SQL

STREAM_INGEST_LOG_LINES_SQL = f"""
SELECT date, server, method, request, param, port, "user", client, agent, referer, status, substatus, win32,
       duration, ts, log_day, file, line_no, upload_id FROM ({CONFORMED_SQL})
"""
