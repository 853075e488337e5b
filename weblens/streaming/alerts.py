"""Per-minute server-error alerts from a stream of request rows.

A streaming aggregation keeps errors and hits per (minute, path) in the
checkpointed state store (no watermark: a late row still counts, however
late). In update mode every micro-batch emits the keys it changed with their
new totals; those at or above the threshold are written as that batch's
alert rows. Errors never decrease, so an alert once raised stays, and the
latest row per key holds its final counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions.time import time_bucket
from weblens.sources.tables import with_log_time
from weblens.streaming.common import read_batches, run, state_on_disk, write_batch

ALERT_SCHEMA = "minute string, request string, errors long, hits long, batch_id long"


def minute_error_counts(logs_stream: DataFrame) -> DataFrame:
    """Streaming errors (5xx) and hits per minute and path."""
    rows = with_log_time(logs_stream).withColumn("minute", time_bucket("ts", "minute")).where(F.col("minute").isNotNull())
    return rows.groupBy("minute", "request").agg(
        F.count_if(F.col("status").between(500, 599)).alias("errors"), F.count(F.lit(1)).alias("hits")
    )


def start_alert_stream(
    logs_stream: DataFrame, root: str, checkpoint: str, threshold: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Write alert rows for (minute, path) keys with at least ``threshold`` errors."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("errors") >= threshold), f"{root}/alerts", batch_id)

    writer = minute_error_counts(logs_stream).writeStream.outputMode("update").foreachBatch(process)
    with state_on_disk(logs_stream.sparkSession):  # it holds every minute and path ever seen
        return run(writer, checkpoint, available_now)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts: the latest counts of every alerted (minute, path)."""
    alerts = read_batches(spark, f"{root}/alerts", ALERT_SCHEMA)
    latest = alerts.groupBy("minute", "request").agg(F.max_by(F.struct("errors", "hits"), "batch_id").alias("c"))
    return latest.select("minute", "request", F.col("c.errors").alias("errors"), F.col("c.hits").alias("hits"))
