"""Jobs that write: table replacement, day upserts, upload replay and stored rollups.

Each job works in a fresh store under the session's shared folder
(``spark.checkpoint.dir``), writes through :class:`LogStore`, and returns what
a reader of the committed store sees.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import ingest as I
from weblens.operators import rollup as U
from weblens.operators.pseudonyms import pseudonymise
from weblens.operators.report_cache import report_cache
from weblens.plans.ingest import (
    INGEST_MANIFEST_SQL,
    LATEST_UPLOAD_ROWS_SQL,
    SCAN_LOG_TABLE_SQL,
    staged_records,
    upload_rows,
)
from weblens.plans.reports import REQUEST_DRILLDOWN_DAY_SQL, REQUEST_OVERVIEW_SQL, STANDARD_PARAM, STANDARD_REQUEST
from weblens.plans.requests import REPORT_CACHE_SQL
from weblens.plans.sql_common import KEYS_SQL, LOGS_WITH_TS_SQL
from weblens.plans.store import EmptyLoadError, LogStore
from weblens.session import fresh_dir
from weblens.sources.tables import lines_in, read_request_log, requests_in, table_path, uploads_in
from weblens.staging import stage, temporary_tables


def stored_log_table(spark: SparkSession, folder: str) -> LogStore:
    """A new store whose table is ``request_log`` of ``folder``, read where it lies."""
    store = LogStore(spark, fresh_dir(spark, "store"))
    store.register(table_path(folder, "request_log"))
    return store


def latest_upload_rows(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Rows the most recent upload gives on its own; ``EmptyLoadError`` when no upload gives a row.

    Uploads are tried from the newest backwards, twice as many each time, so
    that the lines of old uploads are read only when all later ones are empty.
    """
    arrived = uploads.groupBy("upload_id").agg(F.max("uploaded_at").alias("last"))
    newest = arrived.orderBy(F.col("last").desc(), F.col("upload_id").desc()).select("upload_id")
    step = 1
    while tried := [row.upload_id for row in newest.limit(step).collect()][step // 2 :]:
        some = uploads.where(F.col("upload_id").isin(tried))
        own_lines = lines.join(some.select("file"), "file", "left_semi")
        latest = I.latest_loaded_upload(I.upload_outcomes(I.resolve_layouts(own_lines, some), some))
        if latest is not None:
            return upload_rows(lines.sparkSession, lines, uploads, latest)
        step *= 2
    raise EmptyLoadError("no upload gives a row; the stored table is unchanged")


def replace_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored table with the latest upload's rows as a new committed version."""
    store = stored_log_table(spark, folder)
    store.replace(latest_upload_rows(lines_in(spark, folder), uploads_in(spark, folder)))
    return store.read()


def daily_partition_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite only the days the latest upload contains; other day partitions stay untouched."""
    store = stored_log_table(spark, folder)
    store.upsert_days(latest_upload_rows(lines_in(spark, folder), uploads_in(spark, folder)))
    return store.read()


def replay_uploads(
    store: LogStore, lines: DataFrame, uploads: DataFrame, max_uploads: int | None = None
) -> DataFrame:
    """Apply uploads in order as full replacements, resuming after the last committed one.

    Only the lines of pending uploads are read, and parsed once. One job writes
    their rows, a folder for each upload. Then every upload is committed in its
    turn: its commit record switches readers to its rows and marks it as applied,
    with its outcome, in one step. A refused upload is marked and leaves the
    table as it was. After a stop at any point the next run goes on with the
    first upload without a mark. ``max_uploads`` applies only so many in this
    run. Returns the outcome of every upload applied so far.
    """
    spark = store.spark
    applied = store.commits().where("upload_id IS NOT NULL")
    done = applied.count()
    arrived = uploads.groupBy("upload_id").agg(F.max("uploaded_at").alias("last"))
    pending = arrived.join(applied.select("upload_id"), "upload_id", "left_anti").orderBy("last", "upload_id")
    pending = stage((pending if max_uploads is None else pending.limit(max_uploads)).select("upload_id"), "pending")

    mine = uploads.join(pending, "upload_id", "left_semi")
    records = staged_records(spark, lines.join(mine.select("file"), "file", "left_semi"), mine)
    outcomes = stage(I.manifest_outcomes(I.manifest_from_records(records, mine), mine), "outcomes")
    rows = I.number_rows(records.where("drop_reason IS NULL"), per_upload=True).select("upload_id", *I.LOG_OUTPUT)
    path = fresh_dir(spark, "uploads")
    rows.hint("rebalance", "upload_id").write.partitionBy("upload_id").parquet(path)

    state = store.current()
    for upload in outcomes.orderBy("seq").toLocalIterator():
        change = {}
        if upload["outcome"] == "replaced":
            part = {"path": f"{path}/upload_id={upload['upload_id']}", "external": False, "replaced_days": []}
            change = {"parts": [part], "rows": upload["rows"], "rollup": None}
        counts = {name: upload[name] for name in ("files", "accepted_files", "rows")} | {"seq": done + upload["seq"]}
        state = store.commit(state, upload_id=upload["upload_id"], upload=counts, note=upload["outcome"], **change)
    marks = store.commits().where("upload_id IS NOT NULL")
    return marks.select("upload_id", "upload.seq", "upload.files", "upload.accepted_files", "upload.rows", F.col("note").alias("outcome"))


def replay_uploads_after_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every upload, stopping once halfway and resuming, and report each upload's outcome."""
    store = LogStore(spark, fresh_dir(spark, "replay"))
    lines, uploads = lines_in(spark, folder), uploads_in(spark, folder)
    total = uploads.select("upload_id").distinct().count()
    replay_uploads(store, lines, uploads, max_uploads=max(1, total // 2))
    return replay_uploads(store, lines, uploads)


def _with_rollup(spark: SparkSession, folder: str) -> LogStore:
    store = stored_log_table(spark, folder)
    store.write_rollup(U.materialize_rollup(store.read()))
    return store


def materialize_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minute rollup and commit it with the table that it came from."""
    return _with_rollup(spark, folder).read_rollup()


# Stores with a rollup, by application, table and state of its files.
_rolled_up: dict[tuple, LogStore] = {}


def current_rollup(spark: SparkSession, folder: str) -> LogStore:
    """A store of ``request_log`` and its rollup, built once for as long as the table's files stay the same."""
    context, path = spark.sparkContext, table_path(folder, "request_log")
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(context._jsc.hadoopConfiguration())
    content = files.getContentSummary(place)
    state = content.getFileCount(), content.getLength(), files.getFileStatus(place).getModificationTime()
    key = (context.applicationId, path, *state)
    if key not in _rolled_up:
        _rolled_up[key] = _with_rollup(spark, folder)
    return _rolled_up[key]


def overview_from_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly overview read from the stored rollup."""
    return U.overview_from_rollup(current_rollup(spark, folder).read_rollup())


def report_cache_from_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every distinct logged report request from the stored rollup, and store the answers with the table's version."""
    store = current_rollup(spark, folder)
    with temporary_tables():
        store.write_reports(report_cache(requests_in(spark, folder), store.read_rollup()))
    return store.read_reports()


def pseudonymise_log_table(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Write a copy of ``request_log`` without client addresses and user names, and return it.

    Without ``key`` it is taken from the environment variable
    ``WEBLENS_PSEUDONYM_KEY``; without that, a new one is drawn and forgotten, so
    that this copy's pseudonyms cannot be linked to those of any other.
    """
    key = key or os.environ.get("WEBLENS_PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    path = fresh_dir(spark, "pseudonymised")
    logs = read_request_log(spark, table_path(folder, "request_log"))
    pseudonymise(logs, key).write.parquet(path)
    return read_request_log(spark, path)


def drilldown_from_rollup_day(spark: SparkSession, folder: str) -> DataFrame:
    """The standard day drill-down read from the stored rollup."""
    rollup = current_rollup(spark, folder).read_rollup()
    return U.drilldown_from_rollup(rollup, STANDARD_REQUEST, STANDARD_PARAM, "2024-02-14")


def merge_rollup_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Add the latest upload to the stored table and merge its rollup into the stored one by key."""
    store = _with_rollup(spark, folder)
    new = latest_upload_rows(lines_in(spark, folder), uploads_in(spark, folder))
    with temporary_tables():
        minutes = stage(U.materialize_rollup(new), "new_minutes")
        store.append(new, rollup=U.merge_rollups(store.read_rollup(), minutes))
    return store.read_rollup()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.
# ---------------------------------------------------------------------------

MATERIALIZE_ROLLUP_SQL = f"""
SELECT left(date, 13) AS date_hour, strftime(ts, '%Y-%m-%d %H:%M') AS minute, {KEYS_SQL},
       count(*) AS hits, sum(duration) AS duration_sum, count(duration) AS duration_count
FROM {LOGS_WITH_TS_SQL} GROUP BY ALL
"""
# Answers from the rollup must equal the answers from raw rows.
OVERVIEW_FROM_ROLLUP_SQL = REQUEST_OVERVIEW_SQL
DRILLDOWN_FROM_ROLLUP_DAY_SQL = REQUEST_DRILLDOWN_DAY_SQL

REPORT_CACHE_FROM_ROLLUP_SQL = REPORT_CACHE_SQL

REPLACE_LOG_TABLE_SQL = LATEST_UPLOAD_ROWS_SQL

DAILY_PARTITION_UPSERT_SQL = f"""
WITH new AS ({LATEST_UPLOAD_ROWS_SQL}), stored AS ({SCAN_LOG_TABLE_SQL})
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.log_day IS NOT DISTINCT FROM s.log_day)
UNION ALL
SELECT id + (SELECT max(id) FROM request_log) AS id, date, server, method, request, param, port, "user", client,
       agent, referer, status, substatus, win32, duration, ts, log_day FROM new
"""

MERGE_ROLLUP_INCREMENT_SQL = f"""
SELECT left(date, 13) AS date_hour, strftime(ts, '%Y-%m-%d %H:%M') AS minute, {KEYS_SQL},
       count(*) AS hits, sum(duration) AS duration_sum, count(duration) AS duration_count
FROM (SELECT date, ts, {KEYS_SQL}, duration FROM ({SCAN_LOG_TABLE_SQL})
      UNION ALL SELECT date, ts, {KEYS_SQL}, duration FROM ({LATEST_UPLOAD_ROWS_SQL}))
GROUP BY ALL
"""

REPLAY_UPLOADS_AFTER_RESTART_SQL = f"""
WITH m AS ({INGEST_MANIFEST_SQL}),
per AS (SELECT u.upload_id, count(*) AS files, count(*) FILTER (WHERE m.accepted) AS accepted_files,
               sum(m.rows) AS rows, max(u.uploaded_at) AS last_at
        FROM uploads u JOIN m ON u.file = m.file GROUP BY u.upload_id)
SELECT upload_id, row_number() OVER (ORDER BY last_at, upload_id) AS seq, files, accepted_files, rows,
       CASE WHEN rows > 0 THEN 'replaced' ELSE 'refused' END AS outcome
FROM per
"""
