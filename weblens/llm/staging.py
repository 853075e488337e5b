"""Intermediate tables in the cluster's shared folder, removed when the Python driver ends."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.session import fresh_dir


def scratch_path(spark: SparkSession, job: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that this process removes when it ends."""
    path = fresh_dir(spark, job)
    atexit.register(_remove, spark, path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jsc is None:  # the session has ended; nothing can reach the folder's file system any more
        return
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat its work nor depend on lost executors."""
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(table: DataFrame, column: str) -> DataFrame:
    """Add ``column``, each row's number from 0 in a table read from Parquet files.

    Numbers follow the files by path and the rows in them, so every later
    reading of the same files gives the same ones and no copy of the table is needed.
    """
    file, start = f"{column}_file", f"{column}_start"
    placed = table.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(column))
    earlier = Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = placed.groupBy(file).agg(F.count("*").alias("n")).select(file, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(start))
    numbered = placed.join(F.broadcast(stage(starts, "file_starts")), file)
    return numbered.select(*table.columns, (F.col(start) + F.col(column)).alias(column))
