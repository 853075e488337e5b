"""Every distinct report that logged requests ask for, answered from the minute rollup alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.text import ascii_lower
from weblens.operators.reports import chronological, newest_first
from weblens.operators.requests import grain_rows, overview_reports, requested_minutes, validate_report_arguments
from weblens.operators.rollup import SUMMARY_FROM_MINUTE
from weblens.schema import KEYS
from weblens.staging import stage

REPORT_COLUMNS = ("report", "search", "period", "rank", "datetime", *KEYS, "duration", "number")


def _overviews(asked: DataFrame, rollup: DataFrame) -> DataFrame:
    month = F.substring("minute", 1, 7).alias("datetime")
    groups = rollup.groupBy(month, *KEYS).agg(
        F.sum("duration_sum").alias("dsum"), F.sum("duration_count").alias("dcount"), F.sum("hits").cast("long").alias("number")
    )
    searches = asked.where("route = '/'").select("search", ascii_lower("search").alias("term")).distinct()
    reports = overview_reports(stage(groups, "month_groups"), searches.select("term").distinct())
    return searches.join(reports, "term").withColumns({"report": F.lit("overview"), "period": F.lit(None).cast("string")})


def _ranked(found: DataFrame, report: str, order: list[Column]) -> DataFrame:
    """Rows of reports told apart by endpoint and period (charts also by status), numbered in their order."""
    keys = ["request", "param", "period"] + (["status"] if report != "drilldown" else [])
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return found.withColumns({"report": F.lit(report), "search": F.lit(None).cast("string"), "rank": rank})


def report_cache(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per distinct report and report row (columns :data:`REPORT_COLUMNS`) of all valid ``requests``.

    ``/`` asks for an ``overview``, ``/search`` for a ``drilldown``, ``/chart``
    for a ``timeseries`` and its one-row ``summary``. Reports with equal arguments
    are one; an empty report gives no row. Means come from summed durations.
    """
    asked = stage(validate_report_arguments(requests).where("valid").drop("req_id").distinct(), "reports_asked")
    endpoint = ["grain", "request", "param", "period"]
    named = asked.where("request != '' AND param != ''")
    wanted = named.where("route IN ('/search', '/chart')").withColumnRenamed("period", "prefix")
    minutes = requested_minutes(rollup, wanted)
    details = grain_rows(minutes).withColumnsRenamed({"prefix": "period", "mean": "duration"})
    totals = grain_rows(minutes, SUMMARY_FROM_MINUTE).withColumnsRenamed({"prefix": "period", "mean": "duration"})
    searched = named.where("route = '/search'").select(*endpoint).distinct()
    charted = named.where("route = '/chart'").select(*endpoint, F.col("status").try_cast("int").alias("status")).distinct()
    parts = [
        _overviews(asked, rollup),
        _ranked(details.join(searched, endpoint), "drilldown", newest_first()),
        _ranked(details.join(charted, [*endpoint, "status"]), "timeseries", chronological()),
        _ranked(totals.join(charted, [*endpoint, "status"]), "summary", chronological()).where("rank = 1"),
    ]
    first, *others = [part.select(*REPORT_COLUMNS) for part in parts]
    for part in others:
        first = first.unionByName(part)
    return first
