"""Ranking, re-sorting and display annotation of finished reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.display import display_url, is_secure_port, method_class, round_duration, status_class
from weblens.functions.time import axis_label, drill_period, period_title
from weblens.operators.reports import newest_first
from weblens.schema import KEYS


def with_rank(report: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Attach ``rank``: the 1-based position in report order (newest first by default).

    Meant for finished, bounded reports (the overview holds at most 500
    rows), so the single ordered window is small.
    """
    order = order or newest_first()
    return report.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def resort(report: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Stable re-sort of a ranked report by user-chosen ``(column, ascending)`` keys.

    Text compares after Unicode lower-casing, numbers by value, NULLs last;
    rows still tied keep their rank order. Adds ``new_rank``.
    """
    types = dict(report.dtypes)
    order = []
    for name, ascending in keys:
        c = F.lower(F.col(name)) if types[name] == "string" else F.col(name)
        order.append(c.asc_nulls_last() if ascending else c.desc_nulls_last())
    order.append(F.col("rank").asc())
    return report.withColumn("new_rank", F.row_number().over(Window.orderBy(*order)))


def annotate(ranked: DataFrame) -> DataFrame:
    """Display values of each overview row: full URL, rounded latency and colour classes."""
    return ranked.select(
        "datetime",
        *KEYS,
        "number",
        "rank",
        display_url().alias("url"),
        round_duration("duration").alias("duration_ms"),
        method_class().alias("method_class"),
        status_class().alias("status_class"),
        is_secure_port().alias("secure"),
    )


def label_series(series: DataFrame, grain: str) -> DataFrame:
    """Time-series rows with their chart axis label."""
    return series.select(F.lit(grain).alias("grain"), "datetime", *KEYS, axis_label("datetime", grain).alias("label"))


def link_drilldown(report: DataFrame, grain: str) -> DataFrame:
    """Drill-down rows with the period their next link opens."""
    return report.select(
        F.lit(grain).alias("grain"), "datetime", *KEYS, drill_period("datetime", grain).alias("next_period")
    )


def title_summary(summary: DataFrame, grain: str) -> DataFrame:
    """Chart summary rows with the page title."""
    return summary.select(F.lit(grain).alias("grain"), "datetime", period_title("datetime", grain).alias("title"))
