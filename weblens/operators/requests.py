"""Logged report requests: validation, cache reuse, and bulk answers.

Bulk answers run every valid logged request against the table in one job.
Drill-downs and charts join the requests to rollup rows on equality keys
(endpoint plus the period as a fixed-length prefix of the raw time text), so
many requests for one hot endpoint touch its pre-aggregated minutes, never
its raw rows. Overview searches are looked up in an index of the distinct
endpoints of the monthly aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.text import STATUS_ARG_PATTERN, ascii_lower, trim_arg, trim_chars
from weblens.functions.time import GRAINS, period_grain, time_bucket
from weblens.operators.reports import OVERVIEW_LIMIT, chronological, newest_first, series_arrays
from weblens.operators.rollup import DETAIL_FROM_MINUTE, dealt_out, period_prefix, rollup_mean
from weblens.operators.search_index import match_terms
from weblens.schema import KEYS
from weblens.staging import stage

# The requests for one report are dealt out over this many copies of it, so that a popular one is not joined in one task.
REPORT_COPIES = 128
REPORT = ["grain", "request", "param", "prefix"]
CHART = [*REPORT, "status"]

# A table of up to so many requests is sent to every task; it takes some 200 bytes a row there.
ROWS_SENT = 200_000


def held(asked: DataFrame) -> DataFrame:
    """``asked`` marked for a join in which tasks hold its rows, whole or in part, and let those of the other table pass by.

    The other table is then never sorted, so its size and its popular keys take no memory.
    """
    return asked.hint("broadcast" if asked.count() <= ROWS_SENT else "shuffle_hash")


def request_periods(requests: DataFrame) -> DataFrame:
    """``req_id, period, grain``: the trimmed period argument (NULL kept) and its grain."""
    period = trim_chars("date")
    return requests.select("req_id", period.alias("period"), period_grain(period).alias("grain"))


def validate_report_arguments(requests: DataFrame) -> DataFrame:
    """Trimmed arguments of every request with its grain, validity and rejection reason."""
    period = trim_arg("date")
    grain = period_grain(period)
    status = trim_arg("status")
    reason = F.when(
        F.col("route") == "/search", F.when(grain.isNull(), F.lit("bad_period"))
    ).when(
        F.col("route") == "/chart",
        F.when(grain.isNull(), F.lit("bad_period")).when(~status.rlike(STATUS_ARG_PATTERN), F.lit("bad_status")),
    )
    return requests.select(
        "req_id",
        "route",
        trim_arg("search").alias("search"),
        trim_arg("request").alias("request"),
        trim_arg("param").alias("param"),
        status.alias("status"),
        period.alias("period"),
        grain.alias("grain"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def report_cache_reuse(validated: DataFrame) -> DataFrame:
    """Distinct cache keys of valid report requests and how often each repeats.

    Arguments a route does not take are not part of its key (NULL here).
    """
    route = F.col("route")
    null = F.lit(None).cast("string")
    keyed = validated.where(route.isin("/", "/search", "/chart") & F.col("valid")).select(
        "route",
        F.when(route == "/", F.col("search")).otherwise(null).alias("search"),
        F.when(route != "/", F.col("request")).otherwise(null).alias("request"),
        F.when(route != "/", F.col("param")).otherwise(null).alias("param"),
        F.when(route == "/chart", F.col("status")).otherwise(null).alias("status"),
        F.when(route != "/", F.col("period")).otherwise(null).alias("period"),
        "asked_at",
    )
    counts = keyed.groupBy("route", "search", "request", "param", "status", "period").agg(
        F.count(F.lit(1)).alias("requests"), F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked")
    )
    return counts.select(
        "route", "search", "request", "param", "status", "period", "requests",
        (F.col("requests") - 1).alias("reuses"), "first_asked", "last_asked",
    )


# ---------------------------------------------------------------------------
# Overview requests
# ---------------------------------------------------------------------------


def month_groups(logs: DataFrame) -> DataFrame:
    """Monthly endpoint groups with duration sum and count, the base of every overview."""
    return logs.groupBy(time_bucket("ts", "month").alias("datetime"), *KEYS).agg(
        F.sum("duration").alias("dsum"), F.count("duration").alias("dcount"), F.count(F.lit(1)).alias("number")
    )


def endpoints_matching(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, request, param``: the endpoints whose path or query string contains each folded term (not empty)."""
    either = F.array(ascii_lower("request"), ascii_lower("param"))
    folded = pairs.select("request", "param", F.explode(either).alias("text")).where("text IS NOT NULL")
    return folded.join(match_terms(terms, folded.select("text")), "text").select("term", "request", "param").distinct()


def overview_reports(groups: DataFrame, terms: DataFrame, limit: int = OVERVIEW_LIMIT) -> DataFrame:
    """Ranked overview rows of :func:`month_groups` for each distinct folded search term in ``terms`` (column ``term``).

    Returns ``term, rank, datetime, keys…, duration, number``, at most
    ``limit`` rows per term. Ranking filters ``row_number() <= limit``, which
    Spark evaluates as a partial per-partition limit before its shuffle.
    """
    matches = endpoints_matching(groups.select("request", "param").distinct(), terms.where("term != ''"))
    g, m = groups.alias("g"), matches.alias("m")
    same = F.col("g.request").eqNullSafe(F.col("m.request")) & F.col("g.param").eqNullSafe(F.col("m.param"))
    found = g.join(m, same).select("g.*", "m.term")
    if not terms.where("term = ''").isEmpty():  # it keeps every row, also those without path and query string
        found = found.unionByName(groups.withColumn("term", F.lit("")))
    report = found.select(
        "term", "datetime", *KEYS, F.when(F.col("dcount") > 0, F.col("dsum") / F.col("dcount")).alias("duration"), "number"
    )
    ranked = report.withColumn("rank", F.row_number().over(Window.partitionBy("term").orderBy(*newest_first())))
    return ranked.where(F.col("rank") <= limit)


def answer_overview_requests(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Every logged overview request with its ranked report rows."""
    asked = requests.where(F.col("route") == "/").select("req_id", ascii_lower(trim_arg("search")).alias("term"))
    terms = asked.select("term").distinct()
    reports = overview_reports(stage(month_groups(logs), "month_groups"), terms)
    dealt = asked.withColumn("copy", F.pmod(F.xxhash64("req_id"), F.lit(REPORT_COPIES)))
    copies = stage(reports, "overviews").join(dealt.select("term", "copy").distinct(), "term")
    return dealt.join(copies, ["term", "copy"]).select(
        "req_id", F.col("rank").cast("int").alias("rank"), "datetime", *KEYS, "duration", "number"
    )


# ---------------------------------------------------------------------------
# Drill-down and chart requests
# ---------------------------------------------------------------------------


def requested_minutes(rollup: DataFrame, reports: DataFrame, by: list[str] = REPORT) -> DataFrame:
    """Rollup rows under every period (``grain, prefix``) for which ``reports`` asks of their endpoint.

    A row belongs to one month, day and hour; only those that some report
    covers are kept, before anything is grouped. ``reports`` has the columns
    ``by`` (:data:`REPORT`, for charts :data:`CHART`) and may repeat. The result
    is stored, to be counted and grouped without building the rollup again.
    """
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_prefix(g).alias("prefix")) for g in GRAINS])
    rows = rollup.select(F.inline(periods), "minute", *KEYS, "hits", "duration_sum", "duration_count")
    found = rows.join(held(stage(reports.select(*by).distinct(), "reports_asked")), by, "left_semi")
    return stage(found, "requested_minutes")


def grain_rows(minutes: DataFrame, buckets: dict[str, Callable[[Column], Column]] = DETAIL_FROM_MINUTE) -> DataFrame:
    """:func:`requested_minutes` grouped by a bucket of their grain (by default its detail bucket), all grains in one pass.

    Output: ``grain, prefix, datetime, keys…, mean, number``, joinable on :data:`REPORT`.
    """
    bucket = F.coalesce(*[F.when(F.col("grain") == g, buckets[g](F.col("minute"))) for g in GRAINS])
    keys = ["grain", "prefix", "datetime", *KEYS]
    return dealt_out(minutes.withColumn("datetime", bucket), *keys).groupBy(*keys).agg(
        rollup_mean().alias("mean"), F.sum("hits").cast("long").alias("number")
    )


def requested_endpoint_rows(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows of the endpoints some valid drill-down or chart request names.

    A semi-join on (request, param) against the distinct requested pairs:
    the rollup behind bulk answers is then built from those rows only.
    """
    v = validate_report_arguments(requests)
    wanted = v.where(
        F.col("route").isin("/search", "/chart") & F.col("valid") & (F.col("request") != "") & (F.col("param") != "")
    ).select("request", "param").distinct()
    return logs.join(held(stage(wanted, "endpoints_asked")), ["request", "param"], "left_semi")


def _valid(requests: DataFrame, route: str) -> DataFrame:
    v = validate_report_arguments(requests)
    return v.where((F.col("route") == route) & F.col("valid") & (F.col("request") != "") & (F.col("param") != ""))


def _drilldowns(requests: DataFrame, rollup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every drill-down request, and the rows of each distinct report they ask for."""
    asked = _valid(requests, "/search").select("req_id", "grain", "request", "param", F.col("period").alias("prefix"))
    return asked, grain_rows(requested_minutes(rollup, asked)).withColumnRenamed("mean", "duration")


def _charts(requests: DataFrame, rollup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every chart request, and the rows of each distinct chart they ask for."""
    asked = _valid(requests, "/chart").select(
        "req_id", "grain", "request", "param", F.col("status").try_cast("int").alias("status"), F.col("period").alias("prefix")
    )
    return asked, grain_rows(requested_minutes(rollup, asked, CHART)).withColumnRenamed("mean", "average")


def _by_report(rows: DataFrame, report: list[str]) -> DataFrame:
    """Report rows, each report in one place, in parts of bounded size."""
    return dealt_out(stage(rows, "report_rows"), *report)


def answer_drilldown_requests(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every valid logged drill-down request with its report rows."""
    asked, rows = _drilldowns(requests, rollup)
    return held(asked).join(rows, REPORT).select("req_id", "datetime", *KEYS, "duration", "number")


def answer_chart_requests(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every valid logged chart request with its label, hit and mean arrays, packed once per chart and not per request."""
    asked, rows = _charts(requests, rollup)
    charts = series_arrays(_by_report(rows, CHART), F.col("grain"), group_by=tuple(CHART))
    return held(asked).join(charts, CHART).select("req_id", "grain", "labels", "hits", "mean_ms")


def _numbered(asked: DataFrame, rows: DataFrame, report: list[str], order: list[Column]) -> DataFrame:
    """Every request with its report rows, numbered once per report and not per request."""
    number = F.row_number().over(Window.partitionBy(*report).orderBy(*order))
    return held(asked).join(_by_report(rows, report).withColumn("row_no", number), report)


def answer_report_requests(requests: DataFrame, logs: DataFrame, rollup: DataFrame) -> DataFrame:
    """All valid overview, drill-down and chart requests answered as report rows.

    One row per request and report row: overview rows keep their rank;
    drill-down rows are numbered newest first and chart rows oldest first, as
    their pages list them. Chart rows carry the bucket mean as ``duration``.
    """
    rollup = stage(rollup, "endpoint_minutes")
    overview = answer_overview_requests(requests, logs).select(
        "req_id", F.lit("/").alias("route"), F.lit("month").alias("grain"), F.col("rank").alias("row_no"),
        "datetime", *KEYS, "duration", "number",
    )
    drill = _numbered(*_drilldowns(requests, rollup), REPORT, newest_first()).select(
        "req_id", F.lit("/search").alias("route"), "grain", "row_no", "datetime", *KEYS, "duration", "number",
    )
    chart = _numbered(*_charts(requests, rollup), CHART, chronological()).select(
        "req_id", F.lit("/chart").alias("route"), "grain", "row_no",
        "datetime", *KEYS, F.col("average").alias("duration"), "number",
    )
    return overview.unionByName(drill).unionByName(chart)


# ---------------------------------------------------------------------------
# All endpoints at once
# ---------------------------------------------------------------------------


def months_present(logs: DataFrame) -> DataFrame:
    """Distinct ``yyyy-MM`` months of non-NULL times (a handful of rows)."""
    return logs.select(time_bucket("ts", "month").alias("period")).where(F.col("period").isNotNull()).distinct()


def period_summary_all_endpoints(logs: DataFrame) -> DataFrame:
    """The chart summary row of every month, endpoint and status.

    Rows join the months present on the raw ``date`` prefix (an equality on
    the first seven characters); each (month, endpoint, status) then keeps
    its first group in chronological order. The months go to the rows: joined
    by a shuffle, all rows of a month would meet in one task.
    """
    rows = logs.where(F.col("request").isNotNull() & F.col("param").isNotNull() & F.col("status").isNotNull())
    rows = rows.withColumn("period", F.substring("date", 1, 7)).join(F.broadcast(months_present(logs)), "period", "left_semi")
    groups = rows.groupBy("period", time_bucket("ts", "month").alias("datetime"), *KEYS).agg(
        F.count(F.lit(1)).alias("number"), F.avg("duration").alias("average")
    )
    first = Window.partitionBy("period", "request", "param", "status").orderBy(*chronological())
    best = groups.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
    return best.select("period", "datetime", *KEYS, "number", "average")


def chart_series_all_endpoints(logs: DataFrame, period: str) -> DataFrame:
    """Chart arrays of every endpoint and status in one month."""
    rows = logs.where(
        F.col("request").isNotNull()
        & F.col("param").isNotNull()
        & F.col("status").isNotNull()
        & F.col("date").startswith(period)
    )
    series = rows.groupBy(time_bucket("ts", "day").alias("datetime"), *KEYS).agg(
        F.count(F.lit(1)).alias("number"), F.avg("duration").alias("average")
    )
    return series_arrays(series, "month", group_by=("request", "param", "status"))


