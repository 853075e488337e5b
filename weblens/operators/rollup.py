"""Minute-level rollup of the request table and the reports answered from it.

The rollup keeps, per (date_hour, minute, method, request, param, port,
status), the hit count, the sum and the count of durations. ``date_hour`` is
the first 13 characters of the raw ``date`` text, so every period prefix
filter of the reports (month, day or hour: 7, 10 or 13 characters) can be
answered from it exactly; ``minute`` is the wall-clock minute of ``ts``, from
which every bucket is cut. Means are always re-derived from sums and counts,
never averaged from means.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.time import PERIOD_LENGTH, require_grain, time_bucket
from weblens.operators.reports import OVERVIEW_LIMIT, newest_first
from weblens.schema import KEYS

ROLLUP_KEYS = ("date_hour", "minute") + KEYS

# A task gets about so many rows to group; one group takes up to 550 bytes of its memory.
ROWS_PER_TASK = 500_000


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring equal keys together in parts of about :data:`ROWS_PER_TASK` rows, however many rows there are.

    There are at least ``spark.sql.shuffle.partitions`` parts, and Spark does not
    join them into fewer and larger ones. The rows are counted first, so they
    should be stored, or come from stored rows without a shuffle.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, math.ceil(rows.count() / ROWS_PER_TASK)), *keys)


def materialize_rollup(logs: DataFrame) -> DataFrame:
    """Hits, duration sum and duration count per raw hour prefix, minute and endpoint keys.

    Most groups hold a row or two. Rows are therefore dealt out by their keys
    before they are grouped: grouped where they are read, a task would hold
    the groups of a whole input split at once.
    """
    rows = logs.select(F.substring("date", 1, 13).alias("date_hour"), time_bucket("ts", "minute").alias("minute"), *KEYS, "duration")
    return dealt_out(rows, *ROLLUP_KEYS).groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("duration").alias("duration_sum"),
        F.count("duration").alias("duration_count"),
    )


def merge_rollups(*rollups: DataFrame) -> DataFrame:
    """Merge stored rollups by key: hits and counts add; sums add with NULL as absent."""
    union = rollups[0]
    for r in rollups[1:]:
        union = union.unionByName(r)
    return dealt_out(union, *ROLLUP_KEYS).groupBy(*ROLLUP_KEYS).agg(
        F.sum("hits").cast("long").alias("hits"),
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("duration_count").cast("long").alias("duration_count"),
    )


def rollup_mean(sum_col: Column | str = "duration_sum", count_col: Column | str = "duration_count") -> Column:
    """Mean latency from summed sums and counts; NULL when no duration was counted."""
    s = F.sum(sum_col)
    c = F.sum(count_col)
    return F.when(c > 0, s / c)


def regroup(rollup: DataFrame, bucket: Column, mean_name: str = "duration") -> DataFrame:
    """Report rows (datetime, keys, mean and hits) re-aggregated from rollup rows."""
    grouped = rollup.groupBy(bucket.alias("datetime"), *KEYS).agg(
        rollup_mean().alias(mean_name), F.sum("hits").cast("long").alias("number")
    )
    if mean_name == "duration":
        return grouped.select("datetime", *KEYS, "duration", "number")
    return grouped.select("datetime", *KEYS, "number", mean_name)


def overview_from_rollup(rollup: DataFrame, limit: int = OVERVIEW_LIMIT) -> DataFrame:
    """The monthly overview (no search) answered from the rollup."""
    return regroup(rollup, F.substring("minute", 1, 7)).orderBy(*newest_first()).limit(limit)


DETAIL_FROM_MINUTE = {
    "month": lambda m: F.substring(m, 1, 10),
    "day": lambda m: F.concat(F.substring(m, 1, 13), F.lit(":00")),
    "hour": lambda m: m,
}
SUMMARY_FROM_MINUTE = {
    "month": lambda m: F.substring(m, 1, 7),
    "day": lambda m: F.substring(m, 1, 10),
    "hour": lambda m: F.substring(m, 1, 13),
}


def drilldown_from_rollup(rollup: DataFrame, request: str, param: str, period: str) -> DataFrame:
    """The drill-down of one endpoint and period answered from the rollup."""
    grain = require_grain(period)
    rows = rollup.where(
        (F.col("request") == request) & (F.col("param") == param) & F.col("date_hour").startswith(period)
    )
    return regroup(rows, DETAIL_FROM_MINUTE[grain](F.col("minute"))).orderBy(*newest_first())


def period_prefix(grain: str) -> Column:
    """The raw ``date`` prefix of a rollup row at a grain (compare with a period for equality)."""
    return F.substring("date_hour", 1, PERIOD_LENGTH[grain])
