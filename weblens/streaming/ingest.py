"""Continuous ingest of uploaded log files.

Files arrive whole, in upload order. Each micro-batch is parsed like a batch
load, except that an upload's layout in effect before the batch comes from
a small state table: one row per upload whose layout changed, tagged with
the batch that set it. Rows are appended to a table partitioned by
``log_day`` (and ``batch_id``, which makes a replayed batch overwrite
itself instead of appending twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from weblens.operators import ingest as I
from weblens.schema import LOG_LINES_SCHEMA, LOG_SCHEMA
from weblens.streaming.common import files_arriving, read_batches, run, write_batch

STATE_SCHEMA = "upload_id long, fields array<string>, batch_id long"
TABLE_SCHEMA = StructType(
    [f for f in LOG_SCHEMA.fields if f.name != "id"]
    + [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("upload_id", LongType()),
        StructField("batch_id", LongType()),
    ]
)
ROW_COLUMNS = (
    "date", "server", "method", "request", "param", "port", "user", "client", "agent", "referer",
    "status", "substatus", "win32", "duration", "ts", "log_day", "file", "line_no", "upload_id",
)


def layouts_before(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """Each upload's layout in effect before ``batch_id``: its latest state row from an earlier batch."""
    state = read_batches(spark, state_path, STATE_SCHEMA, before=batch_id)
    return state.groupBy("upload_id").agg(F.max_by("fields", "batch_id").alias("fields"))


def ingest_batch(lines: DataFrame, uploads: DataFrame, root: str, batch_id: int) -> None:
    """Parse one micro-batch of whole files and append its rows and layout state."""
    spark = lines.sparkSession
    state_path, table_path = f"{root}/layout_state", f"{root}/table"
    before = layouts_before(spark, state_path, batch_id)
    resolved = I.resolve_layouts(lines, uploads, initial_layouts=before)
    keep = ("file", "line_no", "upload_id")
    typed = I.conform(I.map_fields(I.rows_of(resolved), *keep), *keep)
    write_batch(typed, table_path, batch_id, partition_by=("log_day",))
    write_batch(I.final_layouts(lines, uploads), state_path, batch_id)


def start_ingest_stream(
    lines_stream: DataFrame, uploads: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run the continuous ingest of ``lines_stream`` (``file, line_no, line``) into ``root``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, uploads, root, batch_id)

    return run(lines_stream.writeStream.foreachBatch(process), checkpoint, available_now)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The appended table without its batch column."""
    return read_batches(spark, f"{root}/table", TABLE_SCHEMA).select(*ROW_COLUMNS)


def lines_stream_of(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Parquet files of raw lines arriving in ``folder``, oldest first."""
    return files_arriving(spark, LOG_LINES_SCHEMA, folder, pattern, files_per_batch)
