"""Mix document sources along a training run by weight schedules.

Each source has a weight that changes over training time. Its integral sets how
many words the source gives; inverting its cumulative demand gives every
document copy the moment at which training should read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents of a source are shuffled into this many runs by hash, so that even
# a source with a third of all rows is ordered by many tasks.
RUNS_BITS = 12


def word_count(text: str) -> Column:
    """Words of a text column: runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A key that is never null: equality joins and windows then share one partitioning."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _targets(totals: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add each source's ``target``: words in proportion to ``weight``, at most ``most_repeats`` times its size.

    Sources fill up in the order of size per weight. The first source that the
    remaining words cannot fill sets the level which all later ones share.
    """
    everything = Window.partitionBy()  # one row per source
    fill = Window.orderBy(F.col("room") / F.col("weight"), "source_key")
    before, later = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        totals.withColumn("room", most_repeats * F.col("source_size"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(later))
        .withColumn("fits", F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("room") / F.col("weight")))
    )
    common = F.min_by("level", "fits").over(everything)
    level = F.coalesce(common * F.col("weight"), F.col("room"))
    return levels.withColumn("target", F.least("room", level)).drop("room", "left", "level", "fits")


def _integrated(schedule: DataFrame) -> DataFrame:
    """Per source its total ``weight`` and the ``segments`` of its schedule with the weight spent before each."""
    spans = F.zip_with(
        F.slice("knots", 1, F.size("knots") - 1),
        F.slice("knots", 2, F.size("knots") - 1),
        lambda a, b: F.struct(
            a["time"].alias("begin"), (b["time"] - a["time"]).alias("length"), a["weight"].alias("first"), b["weight"].alias("last")
        ),
    )
    area = lambda s: s["length"] * (s["first"] + s["last"]) / 2
    spent = lambda i: F.aggregate(F.slice("spans", 1, i), F.lit(0.0), lambda total, s: total + area(s))
    rows = schedule.select(_source_key(F.col("source")).alias("source_key"), spans.alias("spans"))
    return rows.select(
        "source_key",
        spent(F.size("spans")).alias("weight"),
        F.transform("spans", lambda s, i: F.struct(s.alias("span"), spent(i).alias("spent"))).alias("segments"),
    )


def _moment(demand: Column) -> Column:
    """The training time at which a source's schedule has spent ``demand`` of its weight."""
    reached = F.element_at(F.filter("segments", lambda s: s["spent"] <= demand), -1)
    span, rest = reached["span"], demand - reached["spent"]
    slope = (span["last"] - span["first"]) / span["length"]
    speed = span["first"] + F.sqrt(F.greatest(F.pow(span["first"], F.lit(2)) + 2 * slope * rest, F.lit(0.0)))
    return span["begin"] + F.least(span["length"], F.coalesce(F.try_divide(2 * rest, speed), F.lit(0.0)))


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    share: float = 1.5,
    most_repeats: int = 2,
    source_column: str = "source",
    order: Column | None = None,
) -> DataFrame:
    """Decide how many words of every document a training mix reads, and when.

    ``schedule`` has a row per source with ``knots``, an array of (time, weight)
    from time 0 to 1 between which the weight changes linearly and stays above
    zero. The mix holds ``share`` times all words; no source gives more than
    ``most_repeats`` times its size, and what it cannot give goes to the others
    by weight. A null source is a source of its own. Equal rows are taken one
    after the other; a document without words, and an empty table, give nothing.

    Returns ``document`` (the input row), ``size``, ``source_size``, ``target``,
    ``taken`` and ``placements``, an array of (position, words) with the training
    time and length of each copy. Only a source's last copy may be cut short.
    ``order`` fixes the pseudo-random order within a source, by default a hash
    of the whole row.
    """
    mark = F.xxhash64(*docs.columns) if order is None else order
    rows = docs.select(
        F.struct("*").alias("document"),
        _source_key(F.col(source_column)).alias("source_key"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        mark.alias("mark"),
        F.shiftrightunsigned(mark, 64 - RUNS_BITS).alias("run"),
    )
    runs = rows.groupBy("source_key", "run").agg(F.sum("size").alias("run_size"))
    totals = runs.groupBy("source_key").agg(F.sum("run_size").alias("source_size"))
    sources = _targets(totals.join(_integrated(schedule), "source_key"), share, float(most_repeats))
    earlier = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("run_start", F.coalesce(F.sum("run_size").over(earlier), F.lit(0))).join(sources, "source_key")
    within = Window.partitionBy("source_key", "run").orderBy("mark", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["source_key", "run"]).withColumn(
        "start", F.col("run_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    )
    begin = lambda copy: F.col("start") + copy * F.col("source_size")
    copies = F.transform(
        F.array(*[F.lit(i) for i in range(most_repeats)]),
        lambda copy: F.struct(
            _moment(F.col("weight") * F.least(begin(copy) / F.col("target"), F.lit(1.0))).alias("position"),
            F.least(F.col("size"), F.floor("target") - begin(copy)).alias("words"),
        ),
    )
    placements = F.when(F.col("target") > 0, F.filter(copies, lambda copy: copy["words"] > 0))
    result = placed.withColumn("placements", F.coalesce(placements, F.array().cast("array<struct<position:double,words:long>>")))
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return result.select("document", "size", "source_size", "target", taken.alias("taken"), "placements")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row ``document, position, words`` per copy, range-sorted by position."""
    copies = mixed.select("document", F.explode("placements").alias("copy")).select("document", "copy.position", "copy.words")
    return copies.repartitionByRange("position").sortWithinPartitions("position")
