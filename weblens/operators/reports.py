"""Endpoint reports: overview, drill-down, time series, period summary and chart arrays.

Every report groups rows by a time bucket plus the five endpoint keys
(method, request, param, port, status), counts hits and averages latency.
NULL keys form their own groups and text compares exactly. Orders are total
(ties broken by the keys, NULLs first) so results are reproducible.

Plans: one partial + final hash aggregate (map-side combine, then a shuffle
on the group keys), then a sort of the aggregated rows only; the overview's
limit becomes a top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.display import round_duration
from weblens.functions.time import (
    GRAINS,
    axis_label,
    detail_bucket,
    require_grain,
    summary_bucket,
    time_bucket,
)
from weblens.operators.filters import filter_endpoint, filter_period, filter_search, filter_status
from weblens.schema import KEYS

OVERVIEW_LIMIT = 500


def keys_ascending() -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in KEYS]


def newest_first() -> list[Column]:
    """Report order of the overview and drill-down: bucket descending (NULL last), busiest first."""
    return [F.col("datetime").desc_nulls_last(), F.col("number").desc()] + keys_ascending()


def chronological() -> list[Column]:
    """Report order of time series and summaries: bucket ascending (NULL first), busiest first."""
    return [F.col("datetime").asc_nulls_first(), F.col("number").desc()] + keys_ascending()


def endpoint_stats(logs: DataFrame, bucket: Column, mean_name: str = "duration") -> DataFrame:
    """Hits and mean latency per time bucket and endpoint keys.

    ``mean_name`` ``duration`` gives the overview column order
    (…, duration, number); ``average`` gives the time-series order (…, number, average).
    """
    grouped = logs.groupBy(bucket.alias("datetime"), *KEYS).agg(
        F.avg("duration").alias(mean_name), F.count(F.lit(1)).alias("number")
    )
    if mean_name == "duration":
        return grouped.select("datetime", *KEYS, "duration", "number")
    return grouped.select("datetime", *KEYS, "number", mean_name)


def endpoint_month_stats(logs: DataFrame) -> DataFrame:
    """Every month and endpoint, with no search and no limit."""
    return endpoint_stats(logs, time_bucket("ts", "month"))


def endpoint_day_stats(logs: DataFrame) -> DataFrame:
    """Every day and endpoint: the drill-down of all endpoints at once."""
    return endpoint_stats(logs, time_bucket("ts", "day"))


def request_overview(logs: DataFrame, search: str = "", limit: int = OVERVIEW_LIMIT) -> DataFrame:
    """Monthly overview: newest month first, then busiest; the first ``limit`` groups overall."""
    rows = filter_search(logs, search) if search else logs
    return endpoint_month_stats(rows).orderBy(*newest_first()).limit(limit)


def request_drilldown(logs: DataFrame, request: str, param: str, period: str) -> DataFrame:
    """One endpoint in one period, one grain finer, over all methods, ports and statuses; newest first."""
    grain = require_grain(period)
    rows = filter_period(filter_endpoint(logs, request, param), period)
    return endpoint_stats(rows, detail_bucket("ts", grain)).orderBy(*newest_first())


def _chart_rows(logs: DataFrame, request: str, param: str, status, period: str) -> DataFrame:
    return filter_status(filter_period(filter_endpoint(logs, request, param), period), status)


def request_timeseries(logs: DataFrame, request: str, param: str, status, period: str) -> DataFrame:
    """One endpoint and status over one period, one grain finer, oldest first; gaps stay unfilled."""
    grain = require_grain(period)
    rows = _chart_rows(logs, request, param, status, period)
    return endpoint_stats(rows, detail_bucket("ts", grain), "average").orderBy(*chronological())


def period_summary(logs: DataFrame, request: str, param: str, status, period: str) -> DataFrame:
    """The chart's one-row summary: the first whole-period group in chronological order.

    This is the busiest method and port only, not the total over them.
    """
    grain = require_grain(period)
    rows = _chart_rows(logs, request, param, status, period)
    return endpoint_stats(rows, summary_bucket("ts", grain), "average").orderBy(*chronological()).limit(1)


def series_arrays(series: DataFrame, grain: str | Column, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Pack time-series rows into aligned ``labels, hits, mean_ms`` arrays.

    Elements follow the chronological report order. ``group_by`` packs one
    row per group (e.g. per endpoint); with no groups, an empty input gives
    no row. Each packed group holds one element per bucket, method and port,
    so its size is bounded by the period's bucket count, not by the data.
    """
    if isinstance(grain, str) and grain in GRAINS:
        grain = F.lit(grain)
    element = F.struct(
        F.col("datetime").alias("k1"),
        (-F.col("number")).alias("k2"),
        *[F.col(k).alias(f"k_{k}") for k in KEYS],
        axis_label("datetime", grain).alias("label"),
        F.col("number").alias("hits"),
        round_duration("average").alias("mean_ms"),
    )
    keys = list(group_by) if group_by else [F.lit(1).alias("_one")]
    packed = series.groupBy(*keys).agg(F.array_sort(F.collect_list(element)).alias("_e"))
    return packed.select(
        *group_by,
        F.transform("_e", lambda e: e["label"]).alias("labels"),
        F.transform("_e", lambda e: e["hits"]).alias("hits"),
        F.transform("_e", lambda e: e["mean_ms"]).alias("mean_ms"),
    )


def chart_series(logs: DataFrame, request: str, param: str, status, period: str) -> DataFrame:
    """Chart-ready arrays for one endpoint, status and period; labels repeat per method and port."""
    grain = require_grain(period)
    return series_arrays(request_timeseries(logs, request, param, status, period), grain)
