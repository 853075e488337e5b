"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


# Every batch has fixed costs for each task and state partition, so waiting files are taken together up to this size.
BATCH_BYTES = 1 << 30

LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def files_arriving(spark: SparkSession, schema, folder: str, pattern: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first; without ``files_per_batch``, about ``BATCH_BYTES`` at a time."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern).option(*limit).parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside the block keep their state on the executors' disks instead of in their heaps."""
    before = {key: spark.conf.get(key, None) for key in LARGE_STATE}
    for key, value in LARGE_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows idempotently: only its own ``batch_id`` partitions are replaced.

    Rows of one folder come together first; else every task would write a file
    to almost every folder, and report each of them to Spark's driver.
    """
    df = df.hint("rebalance", *partition_by) if partition_by else df
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch` (optionally only batches before ``before``); empty when none."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df if before is None else df.where(F.col("batch_id") < F.lit(before))


def run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` stream with a checkpoint; with ``available_now`` it drains the input and stops."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
