"""Ingest jobs over a folder holding ``log_lines`` and ``uploads``.

``ingest_w3c_logs`` is the full load: it parses every accepted file, writes
the typed table partitioned by ``log_day`` plus the per-file manifest as a
new version of a store in the session's shared folder, commits it, and
returns the committed table. The other jobs expose each stage on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import ingest as I
from weblens.operators.redundant_files import redundant_upload_files as find_redundant_files
from weblens.plans.sql_common import LOG_TS_SQL
from weblens.plans.store import LogStore
from weblens.schema import KNOWN_FIELD_NAMES, LOG_SCHEMA, SOURCE_SCHEMA, W3C_FIELDS
from weblens.session import fresh_dir
from weblens.sources.tables import lines_in, logs_in, uploads_in
from weblens.sources.text_logs import read_text_logs, uploads_for_files
from weblens.staging import stage, temporary_tables


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return I.resolve_layouts(lines_in(spark, folder), uploads_in(spark, folder))


def scan_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All raw lines with their upload, numbered in upload order."""
    return I.scan_log_lines(lines_in(spark, folder), uploads_in(spark, folder))


def filter_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files uploaded as plain text."""
    return I.filter_text_files(lines_in(spark, folder), uploads_in(spark, folder))


def classify_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line trimmed and classified as blank, fields, directive or record."""
    return I.classify_lines(lines_in(spark, folder))


def extract_field_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Field lists of all ``#Fields:`` lines."""
    return I.extract_field_layouts(lines_in(spark, folder))


def attach_field_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Records of accepted files with the layout in effect for them."""
    return I.attach_field_layout(_resolved(spark, folder))


def map_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens of each known field, per record that gives a row."""
    return I.map_log_fields(_resolved(spark, folder))


def merge_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Merged date text, zone-less time and partition day per record."""
    return I.merge_date_time(I.map_log_fields(_resolved(spark, folder)))


def conform_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Records typed to the log schema, keyed by file and line."""
    return I.conform_log_schema(I.map_log_fields(_resolved(spark, folder)))


def staged_records(spark: SparkSession, lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every record of ``lines`` parsed once (with its drop reason) into a staging table."""
    return stage(I.typed_records(I.resolve_layouts(lines, uploads)), "records")


def numbered_rows(spark: SparkSession, lines: DataFrame, uploads: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Typed rows of ``lines`` with ids 1..N, numbered from the staged records."""
    records = records if records is not None else staged_records(spark, lines, uploads)
    return I.number_rows(records.where(F.col("drop_reason").isNull()))


def upload_rows(spark: SparkSession, lines: DataFrame, uploads: DataFrame, upload_id: int) -> DataFrame:
    """Numbered rows of one upload alone (ids restart at 1)."""
    mine = uploads.where(F.col("upload_id") == F.lit(upload_id))
    return numbered_rows(spark, lines.join(mine.select("file"), "file", "left_semi"), mine).select(*I.LOG_OUTPUT)


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids 1..N in upload order per loaded record."""
    return numbered_rows(spark, lines_in(spark, folder), uploads_in(spark, folder)).select("file", "line_no", "id")


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: accepted, rows and dropped records."""
    return I.ingest_manifest(_resolved(spark, folder), uploads_in(spark, folder))


def layout_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of records per layout line in each accepted file."""
    return I.layout_inventory(_resolved(spark, folder))


def load_into(
    store: LogStore, lines: DataFrame, uploads: DataFrame, allow_empty: bool = False, keep_source: bool = False
) -> dict:
    """Parse ``lines`` and commit the rows and manifest as the store's new version.

    ``keep_source`` also stores the file and line number that each row came from.
    """
    spark = store.spark
    with temporary_tables():
        records = staged_records(spark, lines, uploads)
        source = SOURCE_SCHEMA.names if keep_source else ()
        rows = numbered_rows(spark, lines, uploads, records).select(*I.LOG_OUTPUT, *source)
        return store.replace(rows, I.manifest_from_records(records, uploads), allow_empty=allow_empty)


def load_text_logs(store: LogStore, paths, uploads: DataFrame | None = None, allow_empty: bool = False) -> dict:
    """Load raw W3C log files into a new committed version of ``store``.

    The text is read once: its numbered lines are staged as Parquet in the
    shared folder, and every later step (layout carry, numbering, manifest)
    rereads only the columns it needs. Without ``uploads`` all files count
    as one upload, ordered by path, and their content says which ones are logs.
    """
    spark = store.spark
    with temporary_tables():
        lines = stage(read_text_logs(spark, paths), "lines")
        uploads = uploads if uploads is not None else uploads_for_files(spark, lines)
        return load_into(store, lines, uploads, allow_empty=allow_empty)


def load_raw_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored table by the logs among files that have no upload records.

    ``log_lines`` stands for the files. Binary files and HTML pages are rejected
    whole and listed so in the manifest; the others load as one upload in the
    order of their names. Returns the stored rows with their file and line.
    """
    store = LogStore(spark, fresh_dir(spark, "raw-load"))
    lines = lines_in(spark, folder)
    with temporary_tables():
        load_into(store, lines, stage(uploads_for_files(spark, lines), "content_types"), allow_empty=True, keep_source=True)
    first, *others = LOG_SCHEMA.names
    return store.read(SOURCE_SCHEMA).select(first, *SOURCE_SCHEMA.names, *others)


def ingest_w3c_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Load every accepted file into a new committed table version and return that table."""
    store = LogStore(spark, fresh_dir(spark, "ingest"))
    load_into(store, lines_in(spark, folder), uploads_in(spark, folder), allow_empty=True)
    return store.read()


def redundant_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded logs whose whole content another uploaded log begins with."""
    return find_redundant_files(lines_in(spark, folder), uploads_in(spark, folder))


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected record line, with its reason, to its own table and return it."""
    lines, uploads = lines_in(spark, folder), uploads_in(spark, folder)
    rejected = I.quarantine_rejected_lines(lines, uploads, I.resolve_layouts(lines, uploads))
    path = fresh_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def scan_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored request table with ``ts`` and ``log_day``."""
    return logs_in(spark, folder)




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests. It resolves layouts with one
# window per upload over all lines -- fine for checking, not how the jobs run.
# ---------------------------------------------------------------------------

_WS = "[ \\t\\n\\r\\f\\x0b]+"
_TEXT = (
    "regexp_replace(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, "
    "'^[ \\t\\n\\r\\x00\\x0b]+|[ \\t\\n\\r\\x00\\x0b]+$', '', 'g')"
)
_KIND = (
    "CASE WHEN text = '' THEN 'blank' "
    "WHEN translate(left(text, 8), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = '#fields:' THEN 'fields' "
    "WHEN starts_with(text, '#') THEN 'directive' ELSE 'record' END"
)
_FIELDS = f"list_filter(regexp_split_to_array(substr(text, 9), '{_WS}'), lambda x: x <> '')"
_KNOWN = "[" + ", ".join(f"'{n}'" for n in KNOWN_FIELD_NAMES) + "]"

CLASSIFIED_SQL = f"SELECT file, line_no, line, text, {_KIND} AS kind FROM (SELECT *, {_TEXT} AS text FROM log_lines)"

RESOLVED_SQL = f"""
WITH k AS (
  SELECT c.*, u.upload_id, u.uploaded_at, CASE WHEN c.kind = 'fields' THEN {_FIELDS} END AS layout
  FROM ({CLASSIFIED_SQL}) c JOIN uploads u ON c.file = u.file WHERE u.mime_type = 'text/plain'),
r AS (
  SELECT *,
    last_value(CASE WHEN kind = 'fields' THEN struct_pack(f := layout) END IGNORE NULLS) OVER (
      PARTITION BY upload_id ORDER BY uploaded_at, file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff,
    last_value(CASE WHEN kind = 'fields' THEN line_no END IGNORE NULLS) OVER (
      PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
  FROM k)
SELECT *, eff.f AS fields,
  CASE WHEN kind <> 'record' THEN NULL
       WHEN eff IS NULL OR len(eff.f) = 0 THEN 'no_layout'
       WHEN NOT list_has_any(eff.f, {_KNOWN}) THEN 'no_known_field' END AS status
FROM r
"""


def _token(name: str) -> str:
    pos = f"list_position(list_reverse(fields), '{name}')"
    return f"CASE WHEN {pos} IS NOT NULL THEN coalesce(tokens[len(fields) - {pos} + 1], '-') END"


MAPPED_SQL = (
    "SELECT file, line_no, upload_id, uploaded_at, "
    + ", ".join(f"{_token(name)} AS {col}" for name, col in W3C_FIELDS)
    + f" FROM (SELECT *, regexp_split_to_array(text, '{_WS}') AS tokens FROM ({RESOLVED_SQL}) "
    "WHERE kind = 'record' AND status IS NULL)"
)

_DATE = (
    "CASE WHEN date_part IS NOT NULL AND time_part IS NOT NULL THEN date_part || ' ' || time_part "
    "ELSE coalesce(date_part, time_part) END"
)
_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DURATION = (
    "CASE WHEN duration IS NULL THEN NULL WHEN regexp_full_match(duration, '[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(duration AS DOUBLE) ELSE 0.0 END"
)
_LOG_DAY = "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN left(date, 10) END"

CONFORMED_SQL = f"""
SELECT date, server, method, request, param, {_INT.format(c='port')} AS port, "user", client, agent, referer,
       {_INT.format(c='status')} AS status, {_INT.format(c='substatus')} AS substatus, win32,
       {_DURATION} AS duration, {LOG_TS_SQL} AS ts, {_LOG_DAY} AS log_day, file, line_no, upload_id, uploaded_at
FROM (SELECT *, {_DATE} AS date FROM ({MAPPED_SQL}))
"""

SCAN_LOG_LINES_SQL = """
SELECT row_number() OVER (ORDER BY u.uploaded_at NULLS FIRST, u.upload_id NULLS FIRST, l.file, l.line_no) AS seq,
       l.file, l.line_no, l.line, u.upload_id, u.uploaded_at
FROM log_lines l LEFT JOIN uploads u ON l.file = u.file
"""
FILTER_TEXT_FILES_SQL = (
    "SELECT file, line_no, line FROM log_lines WHERE file IN (SELECT file FROM uploads WHERE mime_type = 'text/plain')"
)
CLASSIFY_LINES_SQL = f"SELECT file, line_no, text, kind FROM ({CLASSIFIED_SQL})"
EXTRACT_FIELD_LAYOUTS_SQL = f"SELECT file, line_no, {_FIELDS} AS fields FROM ({CLASSIFIED_SQL}) WHERE kind = 'fields'"
ATTACH_FIELD_LAYOUT_SQL = (
    f"SELECT file, line_no, text, fields FROM ({RESOLVED_SQL}) "
    "WHERE kind = 'record' AND fields IS NOT NULL AND len(fields) > 0"
)
MAP_LOG_FIELDS_SQL = (
    "SELECT file, line_no, " + ", ".join(col for _, col in W3C_FIELDS) + f" FROM ({MAPPED_SQL})"
)
MERGE_DATE_TIME_SQL = f"SELECT file, line_no, date, ts, log_day FROM ({CONFORMED_SQL})"
CONFORM_LOG_SCHEMA_SQL = f"""
SELECT date, server, method, request, param, port, "user", client, agent, referer, status, substatus, win32,
       duration, ts, log_day, file, line_no FROM ({CONFORMED_SQL})
"""
ASSIGN_ROW_IDS_SQL = (
    f"SELECT file, line_no, row_number() OVER (ORDER BY upload_id, uploaded_at, file, line_no) AS id FROM ({CONFORMED_SQL})"
)
INGEST_W3C_LOGS_SQL = f"""
SELECT row_number() OVER (ORDER BY upload_id, uploaded_at, file, line_no) AS id, date, server, method, request, param,
       port, "user", client, agent, referer, status, substatus, win32, duration, ts, log_day
FROM ({CONFORMED_SQL})
"""
INGEST_MANIFEST_SQL = f"""
SELECT u.file, u.upload_id, coalesce(u.mime_type = 'text/plain', FALSE) AS accepted,
       CASE WHEN u.mime_type = 'text/plain' THEN coalesce(c.rows, 0) ELSE 0 END AS rows,
       CASE WHEN u.mime_type = 'text/plain' THEN coalesce(c.dropped, 0) ELSE 0 END AS dropped
FROM uploads u LEFT JOIN (
  SELECT file, count(*) FILTER (WHERE kind = 'record' AND status IS NULL) AS rows,
         count(*) FILTER (WHERE status IS NOT NULL) AS dropped
  FROM ({RESOLVED_SQL}) GROUP BY file) c ON u.file = c.file
"""
QUARANTINE_REJECTED_LINES_SQL = f"""
SELECT file, line_no, line, 'file_not_text' AS reason FROM ({CLASSIFIED_SQL})
WHERE kind = 'record' AND file NOT IN (SELECT file FROM uploads WHERE mime_type = 'text/plain')
UNION ALL
SELECT file, line_no, line, status AS reason FROM ({RESOLVED_SQL}) WHERE status IS NOT NULL
"""
LAYOUT_INVENTORY_SQL = f"""
SELECT file, min(line_no) AS first_line, max(line_no) AS last_line, layout AS fields, count(*) AS records,
       anchor IS NULL AND layout IS NOT NULL AS inherited
FROM (SELECT file, line_no, anchor, CASE WHEN len(fields) > 0 THEN fields END AS layout
      FROM ({RESOLVED_SQL}) WHERE kind = 'record')
GROUP BY file, anchor, layout
"""

# The same load over files without upload records, whose types come from their content.
_CONTENT_TYPES = """
SELECT file, 1 AS upload_id, TIMESTAMP '1970-01-01' AS uploaded_at,
       CASE WHEN bool_or(regexp_matches(line, '[\\x00-\\x06\\x0E-\\x19]')) THEN 'application/octet-stream'
            WHEN regexp_matches(arg_min(text, line_no) FILTER (WHERE text <> ''), '^(<!doctype html|<html)', 'i') THEN 'text/html'
            ELSE 'text/plain' END AS mime_type
FROM ({classified}) GROUP BY file
"""
LOAD_RAW_LOG_FILES_SQL = f"""
WITH uploads AS ({_CONTENT_TYPES.format(classified=CLASSIFIED_SQL)})
SELECT row_number() OVER (ORDER BY file, line_no) AS id, file, line_no, date, server, method, request, param,
       port, "user", client, agent, referer, status, substatus, win32, duration, ts, log_day
FROM ({CONFORMED_SQL})
"""

REDUNDANT_UPLOAD_FILES_SQL = """
WITH f AS (SELECT l.file, list(l.line ORDER BY l.line_no) AS lines, any_value(u.uploaded_at) AS at
           FROM log_lines l JOIN uploads u ON l.file = u.file WHERE u.mime_type = 'text/plain' GROUP BY l.file)
SELECT a.file, len(a.lines) AS lines, arg_min(b.file, struct_pack(n := -len(b.lines), at := b.at, name := b.file)) AS covered_by,
       max(len(b.lines)) - len(a.lines) AS more_lines
FROM f a JOIN f b ON a.lines[1] = b.lines[1] AND b.lines[:len(a.lines)] = a.lines
     AND (len(b.lines) > len(a.lines) OR (b.at, b.file) < (a.at, a.file))
GROUP BY a.file, len(a.lines)
"""

SCAN_LOG_TABLE_SQL = (
    f"SELECT *, {LOG_TS_SQL} AS ts, "
    "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN left(date, 10) END AS log_day FROM request_log"
)

# Rows each upload gives on its own, ids restarting at 1 (layouts never cross uploads).
_LOG_COLS = 'date, server, method, request, param, port, "user", client, agent, referer, status, substatus, win32, duration, ts, log_day'
LATEST_UPLOAD_ROWS_SQL = f"""
WITH c AS ({CONFORMED_SQL}),
per AS (SELECT upload_id, max(uploaded_at) AS last_at FROM uploads GROUP BY upload_id),
n AS (SELECT upload_id, count(*) AS n FROM c GROUP BY upload_id),
latest AS (SELECT per.upload_id FROM per JOIN n ON per.upload_id = n.upload_id WHERE n.n > 0
           ORDER BY per.last_at DESC, per.upload_id DESC LIMIT 1)
SELECT row_number() OVER (ORDER BY uploaded_at, file, line_no) AS id, {_LOG_COLS}
FROM c WHERE upload_id = (SELECT upload_id FROM latest)
"""
