"""Bounded-memory estimates: distinct clients, latency quantiles, heavy hitters, samples, forecasts.

All of them aggregate with mergeable sketches or per-partition summaries, so
a hot group is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.time import time_bucket


def _month(logs: DataFrame) -> DataFrame:
    return logs.withColumn("month", time_bucket("ts", "month")).where(F.col("month").isNotNull())


def approx_distinct_clients(logs: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Distinct clients per month and endpoint within 10%, with exact hit counts.

    One HyperLogLog sketch per group, merged map-side. It counts small groups
    exactly in practice and gives 0 where every client is NULL.
    """
    clients = F.hll_sketch_estimate(F.hll_sketch_agg("client", sketch_bits))
    return _month(logs).groupBy("month", "request", "param").agg(
        F.coalesce(clients, F.lit(0)).alias("clients_est"), F.count(F.lit(1)).alias("hits")
    )


def approx_latency_quantiles(logs: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 1000) -> DataFrame:
    """Greenwald-Khanna quantile estimates per month and path; rank error about n / ``accuracy``."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = _month(logs).groupBy("month", "request").agg(
        F.count("duration").alias("n"),
        F.percentile_approx("duration", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select("month", "request", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_endpoints(logs: DataFrame, support: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Heavy-hitter paths per month from one pass that keeps at most ``counters`` paths per month.

    Lists every path with at least ``support`` of its month's rows and none with
    less than half of that. NULL paths are counted beside the sketch, which skips them.
    """
    most = int(2 / support)
    months = _month(logs).groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("request").isNull()).alias("nameless"),
        F.expr(f"approx_top_k(request, {most}, {counters})").alias("top"),
    )
    named = F.transform(
        F.filter("top", lambda x: x["item"].isNotNull()), lambda x: F.struct(x["item"].alias("item"), x["count"].alias("count"))
    )
    nameless = F.array(F.struct(F.lit(None).cast("string").alias("item"), F.col("nameless").alias("count")))
    rows = months.select("month", "n", F.explode(F.concat(named, nameless)).alias("top"))
    listed = rows.where(F.col("top.count") >= F.lit(0.75 * support) * F.col("n"))
    return listed.select("month", F.col("top.item").alias("request"), F.col("top.count").alias("hits_est"))


def sampled_overview(logs: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Monthly hits per path estimated from a Bernoulli row sample, scaled back up."""
    sample = _month(logs.sample(withReplacement=False, fraction=fraction, seed=seed))
    return sample.groupBy("month", "request").agg(
        (F.count(F.lit(1)) * F.lit(int(round(1 / fraction)))).cast("long").alias("hits_est"),
        F.avg("duration").alias("duration_est"),
    )


def hourly_hits_forecast(logs: DataFrame, half_life_days: float = 7.0, min_hits_per_hour: float = 1.0) -> DataFrame:
    """Next day's hits per hour for busy paths: the mean of the same hour over all past days, recent days weighing more.

    The forecast day follows the last day with traffic. A day's weight halves
    every ``half_life_days``; hours without traffic count as zero. A path is
    busy when it is forecast at least ``min_hits_per_hour`` on average.
    """
    rows = logs.where(F.col("ts").isNotNull())
    first_day, last_day = rows.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    days = (last_day - first_day).days + 1 if last_day else 0
    total = sum(0.5 ** (age / half_life_days) for age in range(days)) or 1.0
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last_day).cast("date"), F.to_date("ts")) / F.lit(half_life_days))
    hours = [F.sum(F.when(F.hour("ts") == hour, weight).otherwise(0.0)) / F.lit(total) for hour in range(24)]
    paths = rows.groupBy("request").agg(F.array(*hours).alias("hours"))
    busy = paths.where(F.aggregate("hours", F.lit(0.0), lambda a, b: a + b) >= F.lit(24 * min_hits_per_hour))
    forecast = busy.select("request", F.posexplode("hours").alias("hour_of_day", "hits_forecast"))
    return forecast.select(
        "request",
        F.date_add(F.lit(last_day).cast("date"), 1).cast("string").alias("forecast_day"),
        "hour_of_day",
        "hits_forecast",
        F.lit(days).alias("history_days"),
    )
