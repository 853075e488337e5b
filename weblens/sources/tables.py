"""Explicit-schema readers for the Parquet tables a deployment keeps.

A folder of tables holds ``request_log``, ``log_lines``, ``uploads`` and
``report_requests``, each as ``<name>.parquet`` (a file or a directory).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.functions.time import log_day, parse_log_time
from weblens.schema import (
    LOG_LINES_SCHEMA,
    REPORT_REQUESTS_SCHEMA,
    STORED_LOG_SCHEMA,
    UPLOADS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored request table, with its declared types (never inferred)."""
    return spark.read.schema(STORED_LOG_SCHEMA).parquet(path)


def with_log_time(logs: DataFrame) -> DataFrame:
    """Add ``ts`` (zone-less time of ``date``) and ``log_day`` when they are missing."""
    if "ts" not in logs.columns:
        logs = logs.withColumn("ts", parse_log_time("date"))
    if "log_day" not in logs.columns:
        logs = logs.withColumn("log_day", log_day("date"))
    return logs


def scan_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored request table with its explicit schema plus ``ts`` and ``log_day``."""
    return with_log_time(read_request_log(spark, path))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of uploaded files: ``file, line_no, line`` (CR and padding kept)."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """One row per uploaded file with its upload, sniffed type and arrival time."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(path)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    """Logged report requests with their raw, untrimmed arguments."""
    return spark.read.schema(REPORT_REQUESTS_SCHEMA).parquet(path)


def logs_in(spark: SparkSession, folder: str) -> DataFrame:
    """``request_log`` of a folder of tables, with ``ts`` and ``log_day``."""
    return scan_log_table(spark, table_path(folder, "request_log"))


def lines_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_log_lines(spark, table_path(folder, "log_lines"))


def uploads_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_uploads(spark, table_path(folder, "uploads"))


def requests_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_report_requests(spark, table_path(folder, "report_requests"))

