"""Minute rollup maintained from a stream of request rows.

The stored rollup is a short list of parts, whose key-wise merge it is; a late
row simply adds to its old minute. Each micro-batch adds a part. Whenever
``FAN`` parts of the same number of batches come together, they are merged into
one, so a reader meets few parts however many batches there were, and a row is
written again only a few times. One small file per batch lists the parts then
current: it switches readers to them and marks the batch as done, so a batch
that is replayed after a stop changes nothing.

Layout: ``parts/<id>`` and ``states/<batch>.json``. A folder belongs to one
checkpoint. Merged parts are left in place for readers that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weblens.operators.rollup import materialize_rollup, merge_rollups
from weblens.schema import ROLLUP_SCHEMA, STORED_LOG_SCHEMA
from weblens.session import write_new_file
from weblens.sources.tables import with_log_time
from weblens.streaming.common import files_arriving, run

FAN = 8
STATE_SCHEMA = "batch_id long, parts array<struct<path: string, batches: long>>"


def current_state(spark: SparkSession, root: str) -> dict:
    """The latest batch and the parts that make up the rollup after it."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(f"{root}/states")
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    names = [found.getPath().getName() for found in files.listStatus(folder)] if files.exists(folder) else []
    if not names:
        return {"batch_id": -1, "parts": []}
    return spark.read.schema(STATE_SCHEMA).json(f"{root}/states/{max(names)}").first().asDict(recursive=True)


def _read_part(spark: SparkSession, part: dict) -> DataFrame:
    return spark.read.schema(ROLLUP_SCHEMA).parquet(part["path"])


def _write_part(minutes: DataFrame, root: str, batches: int) -> dict:
    path = f"{root}/parts/{uuid.uuid4().hex}"
    minutes.write.parquet(path)
    return {"path": path, "batches": batches}


def add_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Merge one micro-batch of stored request rows into the rollup, unless that was done before."""
    spark = rows.sparkSession
    state = current_state(spark, root)
    if batch_id <= state["batch_id"]:
        return
    kept, merged, batches = state["parts"], [], 1
    while [part["batches"] for part in kept[1 - FAN :]] == [batches] * (FAN - 1):
        kept, merged, batches = kept[: 1 - FAN], merged + kept[1 - FAN :], batches * FAN
    part = _write_part(materialize_rollup(with_log_time(rows)), root, 1)
    if merged:
        part = _write_part(merge_rollups(*[_read_part(spark, x) for x in [*merged, part]]), root, batches)
    write_new_file(spark, f"{root}/states/{batch_id:012d}.json", json.dumps({"batch_id": batch_id, "parts": [*kept, part]}))


def start_rollup_stream(
    logs_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the minute rollup of ``logs_stream`` (stored request rows) under ``root``."""
    process = lambda batch, batch_id: add_batch(batch, root, batch_id)
    return run(logs_stream.writeStream.foreachBatch(process), checkpoint, available_now)


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The current rollup: its parts merged by key."""
    parts = [_read_part(spark, part) for part in current_state(spark, root)["parts"]]
    return merge_rollups(*parts) if parts else spark.createDataFrame([], ROLLUP_SCHEMA)


def log_stream_of(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Parquet files of stored request rows arriving in ``folder``, oldest first."""
    return files_arriving(spark, STORED_LOG_SCHEMA, folder, pattern, files_per_batch)
