"""Read W3C log files from storage into numbered lines.

Each file becomes rows ``file, line_no, line``. Lines are split on ``\\n``
only (a lone CR stays in the line), large files are read by several tasks,
and ``.gz`` files are decompressed by the text reader.

Line numbers come without a shuffle of the lines: within one input split the
row ids of ``monotonically_increasing_id`` are consecutive, so a line's number
is the count of lines in the file's earlier splits plus its distance from the
split's first row. Only one small row per split is aggregated and windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.functions.text import ascii_lower
from weblens.operators.ingest import line_text

# Characters that no text log holds.
CONTROL_CHARACTERS = r"[\x00-\x06\x0E-\x19]"


def read_text_logs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of the log files at ``paths`` as ``file, line_no, line``.

    ``file`` is the full path of the file. Directory scans follow Spark's rules
    (files named ``_*`` or ``.*`` are skipped); an empty file yields no row.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file", "block").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "block", "first_pos", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return raw.join(splits, ["file", "block"]).select(
        "file",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )


def content_types(lines: DataFrame) -> DataFrame:
    """``file, mime_type`` of every file of ``lines``, judged by its content alone.

    A control character anywhere makes a file ``application/octet-stream``; a
    first non-blank line that opens an HTML page makes it ``text/html``; any other
    is ``text/plain``. Each input split adds its part of the evidence.
    """
    text = line_text()
    opens_page = ascii_lower(F.substring(text, 1, 14)).rlike("^(<!doctype html|<html)")
    evidence = lines.groupBy("file").agg(
        F.bool_or(F.col("line").rlike(CONTROL_CHARACTERS)).alias("binary"),
        F.min(F.when(text != "", F.col("line_no"))).alias("first"),
        F.min(F.when(opens_page, F.col("line_no"))).alias("page"),
    )
    kind = F.when(F.col("binary"), "application/octet-stream").when(F.col("page") == F.col("first"), "text/html")
    return evidence.select("file", kind.otherwise("text/plain").alias("mime_type"))


def uploads_for_files(spark: SparkSession, lines: DataFrame, upload_id: int = 1) -> DataFrame:
    """An ``uploads`` frame for files without upload records: one upload, types judged by content.

    Files are ordered by path within the upload, standing in for arrival order.
    """
    return content_types(lines).select(
        "file",
        F.lit(upload_id).cast("long").alias("upload_id"),
        F.regexp_extract("file", r"([^/]*)$", 1).alias("client_name"),
        "mime_type",
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("uploaded_at"),
    )
