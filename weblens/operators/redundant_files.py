"""Uploaded logs whose whole content another uploaded log begins with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.operators.ingest import LINES_PER_CHUNK, chunk_of, text_uploads


def redundant_upload_files(lines: DataFrame, uploads: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """``file, lines, covered_by, more_lines`` for each plain-text log that another one covers.

    A file covers another if it begins with all of its lines, as exact text;
    of equal files the earliest covers the rest. ``covered_by`` is the covering
    file with most lines, ties to the earliest.

    The first n lines of a file have a fingerprint of 128 bits. Every file keeps
    those of its beginnings that are as long as some whole file, and equal
    beginnings choose their longest file together, so no two files are compared
    and a log sent a million times costs no more than its lines.
    """
    key = ["file", "chunk"]
    chunked = lines.withColumn("chunk", chunk_of(lines_per_chunk)).join(text_uploads(uploads).select("file"), "file", "left_semi")
    in_chunk = Window.partitionBy(*key).orderBy("line_no")
    before = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)  # a row per chunk

    sizes = chunked.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select(*key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = chunked.join(starts, key).select(*key, "line", (F.col("start") + F.row_number().over(in_chunk)).alias("place"))
    marks = {"a": F.xxhash64("place", "line"), "b": F.xxhash64(F.lit("second"), "line", "place")}
    hashed = placed.select(*key, "place", *[mark.alias(name) for name, mark in marks.items()])

    carried = hashed.groupBy(*key).agg(*[F.bit_xor(name).alias(name) for name in marks])
    carried = carried.select(*key, *[F.coalesce(F.bit_xor(name).over(before), F.lit(0)).alias(f"{name}0") for name in marks])
    so_far = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    print_of = [F.col(f"{name}0").bitwiseXOR(F.bit_xor(name).over(so_far)).alias(name) for name in marks]
    beginnings = hashed.join(carried, key).select("file", "place", *print_of)

    files = beginnings.groupBy("file").agg(F.max(F.struct("place", "a", "b")).alias("whole")).select("file", "whole.*")
    about = files.join(uploads.select("file", "uploaded_at"), "file").select(
        "file", F.struct((-F.col("place")).alias("n"), "uploaded_at", F.col("file").alias("name")).alias("choice")
    )
    content = ["place", "a", "b"]
    kept = beginnings.join(files.select(*content).distinct(), content, "left_semi").join(about, "file")
    best = kept.groupBy(*content).agg(F.min("choice").alias("best"))
    return files.join(best, content).where("best.name != file").select(
        "file",
        F.col("place").cast("long").alias("lines"),
        F.col("best.name").alias("covered_by"),
        (-F.col("best.n") - F.col("place")).cast("long").alias("more_lines"),
    )
