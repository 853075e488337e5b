"""Tables that a job writes for its own use in the shared folder, and removes again."""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from weblens.session import fresh_dir

# Folders to remove at the end of each open scope; those of the outermost go when Python ends.
_scopes: list[list[tuple[SparkSession, str]]] = [[]]


def stage(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` once and read them back, so that later steps neither repeat their work nor need lost executors."""
    spark = rows.sparkSession
    path = fresh_dir(spark, f"staging/{job}")
    _scopes[-1].append((spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _remove(folders: list[tuple[SparkSession, str]]) -> None:
    for spark, name in folders:
        context = spark.sparkContext
        if context._jsc is not None:  # else the session has ended and nothing reaches the folder any more
            path = context._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables staged inside the block at its end, also after an error.

    Results that still read staged tables must be written before the block ends.
    """
    _scopes.append([])
    try:
        yield
    finally:
        _remove(_scopes.pop())


atexit.register(lambda: _remove(_scopes[0]))
