"""Row filters of the reports: search, endpoint, status and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.text import matches_search, parse_status_arg, trim_text


def filter_search(logs: DataFrame, term: str) -> DataFrame:
    """Rows whose path or query string contains ``term`` (ASCII case folded, ``%``/``_`` wildcards)."""
    return logs.where(matches_search(trim_text(term)))


def filter_endpoint(logs: DataFrame, request: str, param: str) -> DataFrame:
    """Rows of one endpoint: exact, case-sensitive path and query string. NULL never matches."""
    return logs.where((F.col("request") == F.lit(request)) & (F.col("param") == F.lit(param)))


def filter_status(logs: DataFrame, status: str | int | None) -> DataFrame:
    """Rows with one status. A text argument is trimmed and read as a number; junk matches nothing."""
    value = status if isinstance(status, int) else parse_status_arg(status)
    if value is None:
        return logs.where(F.lit(False))
    return logs.where(F.col("status") == F.lit(value))


def filter_period(logs: DataFrame, period: str) -> DataFrame:
    """Rows whose raw ``date`` text starts with ``period`` (no parsing).

    When the frame carries the ``log_day`` partition column, an equivalent
    predicate on it is added so a partitioned table is pruned to the days
    the period can touch; ``date`` prefix filters also reach Parquet
    row-group statistics.
    """
    cond = F.col("date").startswith(F.lit(period))
    if "log_day" in logs.columns and len(period) >= 4:
        day_prefix = period[:10]
        cond = cond & (F.col("log_day").isNull() | F.col("log_day").startswith(F.lit(day_prefix)))
    return logs.where(cond)
