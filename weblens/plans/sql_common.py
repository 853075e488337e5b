"""SQL fragments shared by the reference SQL of the jobs (standard SQL, DuckDB dialect)."""

# `date` as a zone-less timestamp when it is a real date or date-time, else NULL.
LOG_TS_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?') "
    "THEN TRY_CAST(date AS TIMESTAMP) END"
)

# request_log with its time column.
LOGS_WITH_TS_SQL = f"(SELECT *, {LOG_TS_SQL} AS ts FROM request_log)"

KEYS_SQL = "method, request, param, port, status"
KEYS_ASC_SQL = "method ASC NULLS FIRST, request ASC NULLS FIRST, param ASC NULLS FIRST, port ASC NULLS FIRST, status ASC NULLS FIRST"
