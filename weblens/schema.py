"""Schemas of the request table and of the raw inputs.

Every read uses an explicit schema: a log table's types never depend on the
values that happen to be in it.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The dimensions every endpoint report groups by, after its time bucket.
KEYS = ("method", "request", "param", "port", "status")

# Stored request table: one row per logged HTTP request.
STORED_LOG_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("date", StringType()),
        StructField("server", StringType()),
        StructField("method", StringType()),
        StructField("request", StringType()),
        StructField("param", StringType()),
        StructField("port", IntegerType()),
        StructField("user", StringType()),
        StructField("client", StringType()),
        StructField("agent", StringType()),
        StructField("referer", StringType()),
        StructField("status", IntegerType()),
        StructField("substatus", IntegerType()),
        StructField("win32", StringType()),
        StructField("duration", DoubleType()),
    ]
)

LOG_COLUMNS = tuple(f.name for f in STORED_LOG_SCHEMA.fields)

# The stored columns plus the two derived ones: zone-less time and partition day.
LOG_SCHEMA = StructType(
    STORED_LOG_SCHEMA.fields
    + [StructField("ts", TimestampNTZType()), StructField("log_day", StringType())]
)

# Where a stored row came from, for loads that keep it.
SOURCE_SCHEMA = StructType([StructField("file", StringType()), StructField("line_no", LongType())])

# Raw lines of uploaded files, as kept in a table.
LOG_LINES_SCHEMA = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

# One row per uploaded file.
UPLOADS_SCHEMA = StructType(
    [
        StructField("file", StringType(), False),
        StructField("upload_id", LongType(), False),
        StructField("client_name", StringType(), False),
        StructField("mime_type", StringType()),
        StructField("uploaded_at", TimestampNTZType(), False),
    ]
)

# One row per report request sent to the application.
REPORT_REQUESTS_SCHEMA = StructType(
    [
        StructField("req_id", LongType(), False),
        StructField("asked_at", TimestampNTZType(), False),
        StructField("route", StringType(), False),
        StructField("search", StringType()),
        StructField("request", StringType()),
        StructField("param", StringType()),
        StructField("status", StringType()),
        StructField("date", StringType()),
    ]
)

# W3C field names the loader understands, and the column each one fills.
# `date` and `time` are merged into the `date` column.
W3C_FIELDS = (
    ("date", "date_part"),
    ("time", "time_part"),
    ("s-ip", "server"),
    ("cs-method", "method"),
    ("cs-uri-stem", "request"),
    ("cs-uri-query", "param"),
    ("s-port", "port"),
    ("cs-username", "user"),
    ("c-ip", "client"),
    ("cs(User-Agent)", "agent"),
    ("cs(Referer)", "referer"),
    ("sc-status", "status"),
    ("sc-substatus", "substatus"),
    ("sc-win32-status", "win32"),
    ("time-taken", "duration"),
)

KNOWN_FIELD_NAMES = tuple(name for name, _ in W3C_FIELDS)

FIELDS_TYPE = ArrayType(StringType())

# Report output schemas (column order matters).
OVERVIEW_COLUMNS = ("datetime",) + KEYS + ("duration", "number")
SERIES_COLUMNS = ("datetime",) + KEYS + ("number", "average")

ROLLUP_SCHEMA = StructType(
    [
        StructField("date_hour", StringType()),
        StructField("minute", StringType()),
        StructField("method", StringType()),
        StructField("request", StringType()),
        StructField("param", StringType()),
        StructField("port", IntegerType()),
        StructField("status", IntegerType()),
        StructField("hits", LongType()),
        StructField("duration_sum", DoubleType()),
        StructField("duration_count", LongType()),
    ]
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("upload_id", LongType()),
        StructField("accepted", BooleanType()),
        StructField("rows", LongType()),
        StructField("dropped", LongType()),
    ]
)
