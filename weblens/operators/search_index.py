"""Match many search terms against many texts by the character sequences that they share.

Each text is listed under the sequences of up to three characters that it holds.
A term is looked up under the rarest sequence that any match must hold, and only
the texts listed there are compared with it. No term meets all texts unless it
has no literal character at all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.text import like_contains_pattern_col

LONGEST = 3


def sequences(text: Column, lengths: Iterable[int]) -> Column:
    """The distinct runs of each of ``lengths`` characters in a text; lengths that exceed the text give none."""

    def of_length(letters: Column, n: int) -> Column:
        return F.transform(letters, lambda _, i: F.concat(*[F.get(letters, i + k) for k in range(n)]))

    def runs(letters: Column) -> Column:
        return F.array_distinct(F.array_compact(F.concat(*[of_length(letters, n) for n in lengths])))

    # As the value of a lambda's argument, the letters are split once and not per run.
    return F.get(F.transform(F.array(F.split(text, "")), runs), 0)


def required_sequences(term: Column) -> Column:
    """Sequences that every text matching a term holds: the longest kind that its literal parts give, or an empty one."""
    parts = F.filter(F.split(term, "[%_]"), lambda part: part != "")

    def of_parts(length: int) -> Column:
        return F.array_distinct(F.flatten(F.transform(parts, lambda part: sequences(part, [length]))))

    found = [of_parts(length) for length in range(LONGEST, 0, -1)]
    return F.coalesce(*[F.when(F.size(x) > 0, x) for x in found], F.array(F.lit("")))


def match_terms(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """``term, text`` for every distinct text that contains a term; both hold folded values, not null, and terms are distinct.

    ``%`` and ``_`` in a term are wildcards and a backslash is literal.
    """
    wanted = terms.select("term", F.explode(required_sequences(F.col("term"))).alias("seq"))
    # Texts are listed by a hash; texts that share one are both compared, so it need not be unique.
    # Cutting texts is work beyond their bytes, so they stay spread over all tasks instead of joining into few.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = texts.repartition(tasks, "text").distinct().select("text", F.xxhash64("text").alias("text_id"))
    held = F.array_union(F.array(F.lit("")), sequences(F.col("text"), range(1, LONGEST + 1)))
    lists = known.select("text_id", F.explode(held).alias("seq"))
    lists = lists.join(wanted.select("seq").distinct(), "seq", "left_semi")
    sizes = wanted.join(lists.groupBy("seq").agg(F.count(F.lit(1)).alias("n")), "seq", "left")
    rarest = sizes.groupBy("term").agg(F.min_by("seq", F.struct(F.coalesce("n", F.lit(0)), "seq")).alias("seq"))
    # A few terms may match most texts, so what they find is spread before anything is joined to it.
    candidates = rarest.join(lists, "seq").select("term", "text_id").repartition(tasks, "text_id").join(known, "text_id")
    matches = F.when(F.col("term").rlike("[%_]"), F.like("text", like_contains_pattern_col(F.col("term")))).otherwise(F.contains("text", "term"))
    return candidates.where(matches).select("term", "text")
