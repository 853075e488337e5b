"""Operational analytics over the request table.

All of these group first and rank or window only the aggregated rows, so a
hot endpoint, client or month never lands in one task as raw rows:

* top-k per month filters ``row_number() <= k``, which Spark turns into a
  partial per-partition group limit before the shuffle;
* exact percentiles rank distinct (value, count) pairs, not raw rows;
* sequence questions (late rows, client visits) cut the ordered sequence into
  bounded blocks, summarise each block in one row, carry state across blocks
  with a window over those summaries, and finish inside each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.text import ascii_lower
from weblens.functions.time import time_bucket

ENDPOINT = ("request", "param")


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", time_bucket("ts", "month")).where(F.col("month").isNotNull())


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k per partition (distinct ranks, ties broken by ``order``)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def asc_first(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def top_endpoints_per_month(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (request, param) pairs of each month, with mean latency."""
    stats = _month(logs).groupBy("month", *ENDPOINT).agg(
        F.count(F.lit(1)).alias("hits"), F.avg("duration").alias("duration")
    )
    ranked = top_k(stats, ["month"], [F.col("hits").desc(), *asc_first(*ENDPOINT)], k)
    return ranked.select("month", "rank", "request", "param", "hits", "duration")


def slowest_endpoints_month(logs: DataFrame, k: int = 10, min_hits: int = 100) -> DataFrame:
    """The ``k`` slowest endpoints of each month among those with at least ``min_hits`` requests."""
    stats = (
        _month(logs)
        .groupBy("month", *ENDPOINT)
        .agg(F.count(F.lit(1)).alias("hits"), F.avg("duration").alias("duration"))
        .where((F.col("hits") >= min_hits) & F.col("duration").isNotNull())
    )
    order = [F.col("duration").desc(), F.col("hits").desc(), *asc_first(*ENDPOINT)]
    return top_k(stats, ["month"], order, k).select("month", "rank", "request", "param", "hits", "duration")


def latency_percentiles_exact(logs: DataFrame, quantiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """Nearest-rank percentiles per month and path: the value at position ceil(q * n).

    Durations are first counted per distinct value, so the running counts are
    computed over (value, count) pairs and a hot endpoint costs as many rows
    as it has distinct latencies, not requests.
    """
    freq = _month(logs).groupBy("month", "request", "duration").agg(F.count(F.lit(1)).alias("c"))
    valued = F.when(F.col("duration").isNotNull(), F.col("c")).otherwise(F.lit(0))
    group = Window.partitionBy("month", "request")
    running = group.orderBy(F.col("duration").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    cum = freq.withColumn("n", F.sum(valued).over(group)).withColumn("upto", F.sum(valued).over(running))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    picks = [
        F.min(F.when(F.col("duration").isNotNull() & (F.col("upto") >= F.ceil(F.lit(q) * F.col("n"))), F.col("duration"))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return cum.groupBy("month", "request").agg(F.max("n").cast("long").alias("n"), *picks)


def status_mix_month(logs: DataFrame) -> DataFrame:
    """Share of each status among a month's requests."""
    counts = _month(logs).groupBy("month", "status").agg(F.count(F.lit(1)).alias("hits"))
    total = F.sum("hits").over(Window.partitionBy("month"))
    return counts.select("month", "status", "hits", (F.col("hits") / total).alias("share"))


def error_rate_hourly(logs: DataFrame) -> DataFrame:
    """Server errors (5xx) over hits per hour and path."""
    rows = logs.withColumn("hour", time_bucket("ts", "hour")).where(F.col("hour").isNotNull())
    stats = rows.groupBy("hour", "request").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status").between(500, 599)).alias("errors"),
    )
    return stats.select("hour", "request", "hits", "errors", (F.col("errors") / F.col("hits")).alias("error_rate"))


def _pair() -> Column:
    return F.struct(F.col("request"), F.col("param"))


def top_clients_month(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client addresses sending most requests each month, with distinct endpoints."""
    rows = _month(logs).where(F.col("client").isNotNull())
    hits = rows.groupBy("month", "client").agg(F.count(F.lit(1)).alias("hits"))
    top = top_k(hits, ["month"], [F.col("hits").desc(), F.col("client").asc()], k)
    endpoints = (
        rows.join(top.select("month", "client"), ["month", "client"], "left_semi")
        .groupBy("month", "client")
        .agg(F.count_distinct(_pair()).alias("endpoints"))
    )
    return top.join(endpoints, ["month", "client"]).select("month", "rank", "client", "hits", "endpoints")


def server_hourly_load(logs: DataFrame) -> DataFrame:
    """Requests, mean and maximum latency per server and hour."""
    rows = logs.withColumn("hour", time_bucket("ts", "hour")).where(F.col("hour").isNotNull())
    return rows.groupBy("server", "hour").agg(
        F.count(F.lit(1)).alias("hits"), F.avg("duration").alias("duration"), F.max("duration").alias("max_duration")
    )


def distinct_clients_exact(logs: DataFrame) -> DataFrame:
    """Exact distinct client addresses and hits per month and endpoint."""
    return (
        _month(logs)
        .groupBy("month", *ENDPOINT)
        .agg(F.count_distinct("client").alias("clients"), F.count(F.lit(1)).alias("hits"))
    )


def endpoint_case_variants(logs: DataFrame) -> DataFrame:
    """Paths logged under spellings that differ only by ASCII case or one trailing slash."""
    lowered = ascii_lower("request")
    norm = F.when((lowered != "/") & lowered.endswith("/"), F.substr(lowered, F.lit(1), F.length(lowered) - 1)).otherwise(
        lowered
    )
    grouped = (
        logs.where(F.col("request").isNotNull())
        .groupBy(norm.alias("norm"))
        .agg(F.sort_array(F.collect_set("request")).alias("variants"), F.count(F.lit(1)).alias("hits"))
    )
    return grouped.where(F.size("variants") >= 2)


def row_digest(*columns: str) -> Column:
    """SHA-256 of some columns' values, equal for rows that group together: NULL equals NULL, and -0.0 equals 0.0."""

    def part(name: str) -> Column:
        value = F.col(name)
        text = F.when(value == 0, F.lit("0")).otherwise(value.cast("string")) if name == "duration" else value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))  # no two rows give one text

    return F.unhex(F.sha2(F.concat(*[part(name) for name in columns]), 256))


def duplicate_request_rows(logs: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of stored rows equal in every column but ``id`` (NULL equals NULL).

    Only ids and digests of the rows travel, not their texts.
    """
    rows = logs.select("id", row_digest(*columns).alias("digest"))
    grouped = rows.repartition("digest").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("copies") >= 2).select("first_id", "copies", "ids")


def error_code_breakdown(logs: DataFrame) -> DataFrame:
    """4xx and 5xx per month by status, sub-status and OS code, with distinct paths."""
    rows = _month(logs).where(F.col("status").between(400, 599))
    return rows.groupBy("month", "status", "substatus", "win32").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("request").alias("endpoints")
    )


def slow_requests(logs: DataFrame, threshold_ms: float = 10000.0) -> DataFrame:
    """Individual requests that took ``threshold_ms`` or longer."""
    return logs.where(F.col("duration") >= threshold_ms).select("id", "date", "request", "param", "status", "duration")


def user_activity_month(logs: DataFrame) -> DataFrame:
    """Authenticated users per month: requests, distinct endpoints, first and last request."""
    rows = _month(logs).where(F.col("user").isNotNull() & (F.col("user") != "-"))
    return rows.groupBy("month", "user").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(_pair()).alias("endpoints"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def referer_host(referer: Column | str = "referer") -> Column:
    """Lower-cased host of an ``http(s)://`` referer; NULL for other referers."""
    r = F.col(referer) if isinstance(referer, str) else referer
    scheme = ascii_lower(F.substring(r, 1, 8))
    is_web = scheme.startswith("http://") | scheme.startswith("https://")
    return F.when(is_web, ascii_lower(F.regexp_extract(r, r"^[^:]*://([^/?#]*)", 1)))


def referer_top_sources(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` referring hosts sending most traffic each month."""
    rows = _month(logs).withColumn("host", referer_host()).where(F.col("host").isNotNull() & (F.col("host") != ""))
    hits = rows.groupBy("month", "host").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(hits, ["month"], [F.col("hits").desc(), F.col("host").asc()], k).select("month", "rank", "host", "hits")


def hour_of_day_profile(logs: DataFrame) -> DataFrame:
    """Hits, mean latency and days seen per path and wall-clock hour of day."""
    rows = logs.where(F.col("ts").isNotNull())
    return rows.groupBy("request", F.hour("ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.avg("duration").alias("duration"),
        F.count_distinct(F.to_date("ts")).alias("days"),
    )


def late_rows_report(logs: DataFrame, block_rows: int = 1 << 20, tolerance_seconds: int = 3600) -> DataFrame:
    """Rows logged more than ``tolerance_seconds`` before the latest time of any earlier row.

    The running maximum over id order is computed per block of ids, with the
    maximum of all earlier blocks carried in from a window over one summary
    row per block.
    """
    rows = logs.where(F.col("ts").isNotNull()).select("id", "ts").withColumn(
        "block", F.floor(F.col("id") / F.lit(block_rows)).cast("long")
    )
    blocks = rows.groupBy("block").agg(F.max("ts").alias("block_max"))
    carry = blocks.select(
        "block", F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("carry")
    )
    within = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = rows.join(carry, "block").withColumn(
        "prev_max", F.greatest(F.max("ts").over(within), F.col("carry"))
    )
    late = with_prev.where(F.col("ts") < F.col("prev_max") - F.expr(f"INTERVAL {tolerance_seconds} SECONDS"))
    return late.select("id", "ts", "prev_max", F.timestamp_diff("SECOND", F.col("ts"), F.col("prev_max")).alias("lag_seconds"))


def client_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per (client, agent): a gap of more than ``gap_minutes`` starts a new one.

    Each visitor's hour is split into visits on its own, so a busy visitor is
    shared out. An hour's first visit continues the last one before it when the
    gap between them is small, which a window over one short row per hour finds.
    Only visits that reach over an hour's end are put together from their parts.
    Visitors are told apart by a digest, so their long texts travel once.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    rows = logs.where(F.col("client").isNotNull() & F.col("ts").isNotNull())
    rows = rows.select(row_digest("client", "agent").alias("visitor"), hour.alias("hour"), "client", "agent", "ts", "request")
    in_hour = Window.partitionBy("visitor", "hour").orderBy("ts")
    opens = F.coalesce(F.col("ts") > F.lag("ts").over(in_hour) + gap, F.lit(True))
    opened = rows.repartition("visitor", "hour").withColumn("opens", opens.cast("int"))
    local = opened.withColumn("local_no", F.sum("opens").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = local.groupBy("visitor", "hour", "local_no").agg(
        F.first("client").alias("client"), F.first("agent").alias("agent"), F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("hits"), F.collect_set("request").alias("paths"),
    )
    hours = local.groupBy("visitor", "hour").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max("local_no").alias("n_local")
    )
    by_hour = Window.partitionBy("visitor").orderBy("hour")
    continues = F.coalesce(F.col("first_ts") <= F.lag("last_ts").over(by_hour) + gap, F.lit(False))
    hours = hours.withColumn("continues", continues.cast("int"))
    earlier = F.sum(F.col("n_local") - F.col("continues")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(
        "visitor", "hour", "n_local", "continues", (F.coalesce(earlier, F.lit(0)) - F.col("continues")).alias("offset"),
        F.coalesce(F.lead("continues").over(by_hour), F.lit(0)).alias("goes_on"),
    )
    is_part = ((F.col("local_no") == 1) & (F.col("continues") == 1)) | ((F.col("local_no") == F.col("n_local")) & (F.col("goes_on") == 1))
    numbered = parts.join(hours, ["visitor", "hour"]).withColumn("session_no", (F.col("offset") + F.col("local_no")).cast("int"))
    columns = ["client", "agent", "session_no", "session_start", "session_end", "hits"]
    whole = numbered.where(~is_part).select(*columns, F.size("paths").cast("long").alias("endpoints"))
    pieces = numbered.where(is_part).select("visitor", *columns, F.posexplode_outer("paths").alias("place", "path"))
    once = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("hits"))  # a part's hits stand in each of its rows
    joined = pieces.withColumn("hits", once).groupBy("visitor", "session_no", "path").agg(
        F.first("client").alias("client"), F.first("agent").alias("agent"), F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"), F.sum("hits").alias("hits"),
    ).groupBy("visitor", "session_no").agg(
        F.first("client").alias("client"), F.first("agent").alias("agent"), F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"), F.sum("hits").alias("hits"), F.count("path").alias("endpoints"),
    )
    return whole.unionByName(joined.drop("visitor"))


def latency_spike_hours(logs: DataFrame, min_hits: int = 20, min_hours: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Hours in which a path's mean latency exceeded its usual hourly mean by ``sigmas`` deviations."""
    rows = logs.withColumn("hour", time_bucket("ts", "hour")).where(
        F.col("hour").isNotNull() & F.col("duration").isNotNull()
    )
    hours = (
        rows.groupBy("request", "hour")
        .agg(F.count(F.lit(1)).alias("hits"), F.avg("duration").alias("duration"))
        .where(F.col("hits") >= min_hits)
    )
    per_request = Window.partitionBy("request")
    stats = hours.select(
        "request",
        "hour",
        "hits",
        "duration",
        F.avg("duration").over(per_request).alias("baseline"),
        F.stddev_pop("duration").over(per_request).alias("sigma"),
        F.count(F.lit(1)).over(per_request).alias("n_hours"),
    )
    spikes = stats.where(
        (F.col("n_hours") >= min_hours) & (F.col("duration") > F.col("baseline") + F.lit(sigmas) * F.col("sigma"))
    )
    return spikes.select("request", "hour", "hits", "duration", "baseline", "sigma")


def drill_to_peak_minute(logs: DataFrame, month: str) -> DataFrame:
    """Per endpoint, its busiest day of ``month``, busiest hour of that day and minute of that hour.

    Ties go to the earliest bucket. Works on minute counts, so each step
    ranks aggregated rows only.
    """
    rows = logs.where(
        F.col("request").isNotNull() & F.col("param").isNotNull() & (time_bucket("ts", "month") == F.lit(month))
    )
    minutes = rows.groupBy(*ENDPOINT, time_bucket("ts", "minute").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    minutes = minutes.withColumn("day", F.substring("minute", 1, 10)).withColumn("hour", F.substring("minute", 1, 13))

    def peak(df: DataFrame, bucket: str) -> DataFrame:
        counts = df.groupBy(*ENDPOINT, bucket).agg(F.sum("n").alias("hits"))
        best = top_k(counts, list(ENDPOINT), [F.col("hits").desc(), F.col(bucket).asc()], 1, "_r")
        return best.drop("_r")

    day = peak(minutes, "day").withColumnRenamed("day", "peak_day").withColumnRenamed("hits", "day_hits")
    in_day = minutes.join(day, [*ENDPOINT]).where(F.col("day") == F.col("peak_day"))
    hour = peak(in_day, "hour").withColumnRenamed("hour", "peak_hour").withColumnRenamed("hits", "hour_hits")
    in_hour = in_day.join(hour, [*ENDPOINT]).where(F.col("hour") == F.col("peak_hour"))
    minute = peak(in_hour, "minute").withColumnRenamed("minute", "peak_minute").withColumnRenamed("hits", "minute_hits")
    return (
        day.join(hour, [*ENDPOINT])
        .join(minute, [*ENDPOINT])
        .select("request", "param", "peak_day", "day_hits", "peak_hour", "hour_hits", "peak_minute", "minute_hits")
    )


# Agent substrings (ASCII case ignored) that mark automated clients: crawlers,
# bots, uptime and health monitors.
BOT_MARKERS = ("bot", "crawler", "spider", "probe", "monitor", "uptime", "synthmon")


def is_bot_agent(agent: Column | str = "agent") -> Column:
    """True when the user agent contains one of :data:`BOT_MARKERS`; False for NULL."""
    lowered = ascii_lower(F.col(agent) if isinstance(agent, str) else agent)
    hit = F.lit(False)
    for marker in BOT_MARKERS:
        hit = hit | lowered.contains(marker)
    return F.coalesce(hit, F.lit(False))


def bot_traffic_share(logs: DataFrame) -> DataFrame:
    """Per month and path: hits, hits from automated agents, and their share."""
    rows = _month(logs)
    stats = rows.groupBy("month", "request").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(is_bot_agent()).alias("bot_hits")
    )
    return stats.withColumn("bot_share", F.col("bot_hits") / F.col("hits"))


def status_family(status: Column | str = "status") -> Column:
    """``2xx`` … ``5xx`` for statuses 200-599, ``other`` for anything else or NULL."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.between(200, 599), F.concat((s / 100).cast("int").cast("string"), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def endpoint_status_trend(logs: DataFrame) -> DataFrame:
    """Weekly hits per path and status family with the family's share of that week's path traffic.

    Weeks start on Monday (wall-clock, no zone). A rising ``5xx`` share flags
    a path that is degrading.
    """
    rows = logs.where(F.col("ts").isNotNull()).withColumn(
        "week_start", F.date_format(F.date_trunc("week", F.col("ts")), "yyyy-MM-dd")
    )
    counts = rows.groupBy("week_start", "request", status_family().alias("status_family")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    total = F.sum("hits").over(Window.partitionBy("week_start", "request"))
    return counts.withColumn("share", F.col("hits") / total)
