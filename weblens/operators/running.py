"""Running values over a whole ordered table, without one task seeing all of it.

Rows are sorted into ranges. Each range is summed up on its own, the few range
totals are carried forward, and a window inside every range does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.staging import stage

RANGE = "range_no"


def ordered_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``range_no``: ranges of ``rows`` that follow each other in ``order``, each small enough for one task.

    They are stored, since sorting again could cut them elsewhere. With their
    number given, Spark does not join short rows into ranges of many millions.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage(rows.repartitionByRange(ranges, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def _carried(rows: DataFrame, order: Sequence[str], per_range, within, together) -> DataFrame:
    ranges = ordered_ranges(rows, order)
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    totals = ranges.groupBy(RANGE).agg(per_range.alias("total")).select(RANGE, within(F.col("total")).over(before).alias("carried"))
    inside = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(totals, RANGE).select(*rows.columns, together(within, inside))


def sum_before(rows: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows earlier in ``order`` (0 for the first)."""
    zero = F.lit(0).cast("long")
    together = lambda within, inside: (F.coalesce("carried", zero) + F.coalesce(F.sum(value).over(inside), zero)).alias(name)
    return _carried(rows, order, F.sum(value), F.sum, together)


def last_before(rows: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that is not null among all rows earlier in ``order``."""
    last = lambda c: F.last(c, ignorenulls=True)
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    together = lambda within, inside: F.coalesce(within(F.col(value)).over(inside), "carried").alias(name)
    return _carried(rows, order, latest, last, together)
