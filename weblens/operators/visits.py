"""What visitors do next, and how busy servers are at one moment: questions about neighbours in time.

Both sort the whole log into ranges and carry a little from one range to the
next, so a client or server with a large share of all requests is shared out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.time import time_bucket
from weblens.operators.rollup import dealt_out
from weblens.operators.running import RANGE, ordered_ranges, sum_before

# Requests that took longer than this many milliseconds (a thousand years) began before any log and are left out.
LONGEST_MS = 3.2e13


def page_transitions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``request, next_request, moves, share``: how often each path is followed by each other in a visit.

    A visit is a run of requests of one client and agent without a silence of
    more than ``gap_minutes``. Requests without a path hold a visit together but
    are no steps in it. ``next_request`` is NULL where the visit ends; ``share``
    is the part of all moves from ``request``.
    """
    rows = logs.where("client IS NOT NULL AND ts IS NOT NULL").select(F.struct("client", "agent").alias("visitor"), "ts", "id", "request")
    order = ["visitor", "ts", "id"]
    ranges = ordered_ranges(rows, order)
    ahead = Window.orderBy(RANGE)  # a row per range

    # A request opens a visit unless the one before it, maybe in the range before, is near and of the same visitor.
    place = F.struct("visitor", "ts")
    edges = ranges.groupBy(RANGE).agg(F.max(place).alias("last"))
    edges = edges.select(RANGE, F.lag("last").over(ahead).alias("before_range"))
    in_range = Window.partitionBy(RANGE).orderBy(*order)
    marked = ranges.join(edges, RANGE).withColumn("before", F.coalesce(F.lag(place).over(in_range), "before_range"))
    near = F.col("ts") <= F.col("before.ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    opens = ~F.coalesce(near & F.col("before.visitor").eqNullSafe(F.col("visitor")), F.lit(False))
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = marked.withColumn("visit", F.count_if(opens).over(so_far)).select(*order, RANGE, "request", "visit")
    totals = numbered.groupBy(RANGE).agg(
        F.max("visit").alias("opened"),
        F.min(F.when(F.col("request").isNotNull(), F.struct(*order, "visit", "request"))).alias("first"),
    )
    earlier = F.coalesce(F.sum("opened").over(ahead.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.withColumn("earlier", earlier)
    step = F.when(F.col("first").isNotNull(), F.struct((F.col("first.visit") + F.col("earlier")).alias("visit"), "first.request"))
    following = F.first(step, ignorenulls=True).over(ahead.rowsBetween(1, Window.unboundedFollowing))
    totals = totals.select(RANGE, "earlier", following.alias("after_range"))

    steps = numbered.where("request IS NOT NULL").join(totals, RANGE)
    steps = steps.withColumn("visit", F.col("visit") + F.col("earlier"))
    after = F.coalesce(F.lead(F.struct("visit", "request")).over(in_range), "after_range")
    moves = steps.withColumn("after", after).select(
        "request", F.when(F.col("after.visit") == F.col("visit"), F.col("after.request")).alias("next_request")
    )
    counts = moves.groupBy("request", "next_request").agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("request")))


def peak_concurrency_hourly(logs: DataFrame) -> DataFrame:
    """``server, hour, started, peak, peak_at``: the most requests that each server handled at one moment, per hour.

    A request runs from its logged time less its duration until just before the
    logged time. Only moments at which a request starts count, in the hour of that
    start; requests from earlier hours that still run are included.
    """
    timed = logs.where(f"server IS NOT NULL AND ts IS NOT NULL AND duration > 0 AND duration < {LONGEST_MS}")
    length = F.make_dt_interval(secs=(F.ceil("duration") / F.lit(1000)).cast("decimal(18,6)"))
    events = timed.select("server", F.explode(F.array(
        F.struct((F.col("ts") - length).alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
        F.struct(F.col("ts").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")),
    )).alias("event"))
    # Few events share a moment, so they are dealt out before they are grouped: a task would else hold a whole input split.
    events = dealt_out(events.select("server", "event.*"), "server", "at")
    moments = events.groupBy("server", "at").agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
    # Every request of a server ends, so the changes of the servers before it add up to zero.
    running = sum_before(moments, ("server", "at"), "change", "before").withColumn("running", F.col("before") + F.col("change"))
    return running.where("starts > 0").groupBy("server", time_bucket("at", "hour").alias("hour")).agg(
        F.sum("starts").alias("started"),
        F.max("running").alias("peak"),
        F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"),
    )
