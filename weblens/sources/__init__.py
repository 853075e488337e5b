"""Readers for the stored tables and for raw W3C log files."""

from weblens.sources.tables import (
    read_log_lines,
    read_report_requests,
    read_request_log,
    read_uploads,
    scan_log_table,
    table_path,
)
from weblens.sources.text_logs import read_text_logs

__all__ = [
    "read_log_lines",
    "read_report_requests",
    "read_request_log",
    "read_text_logs",
    "read_uploads",
    "scan_log_table",
    "table_path",
]
