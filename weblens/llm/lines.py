"""Remove runs of three lines or more that already occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_removed, kept`` for every row; ``kept`` is the text without the removed lines.

    Lines with a word are hashed without surrounding white space, and every
    three such lines in a row are a window. The first occurrence of a window, by
    document id and then by place, stays; the lines of all later ones go, in the
    same document too. Shorter repeats, blank lines and texts of fewer than
    three lines stay. Rows that repeat both id and text are one document. Rows
    with a null id come last; a null text counts as an empty one, which is one blank line.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")).select(
        F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("mark")).alias("row"),
        "text",
        F.split("text", "\n", -1).alias("lines"),
    )
    trimmed = F.transform("lines", lambda line, i: F.struct(F.btrim(line, F.lit(WHITE_SPACE)).alias("line"), i.alias("at")))
    filled = rows.select("row", F.filter(trimmed, lambda x: x["line"] != "").alias("filled"))
    hashed = filled.select("row", F.transform("filled", lambda x: F.struct(F.xxhash64(x["line"]).alias("h"), x["at"])).alias("x"))
    spans = F.transform(
        F.slice("x", 1, F.greatest(F.size("x") - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.struct(
            F.xxhash64(*[F.get("x", i + k)["h"] for k in range(WINDOW)]).alias("w1"),
            F.xxhash64(F.lit(1), *[F.get("x", i + k)["h"] for k in range(WINDOW)]).alias("w2"),
            F.array(*[F.get("x", i + k)["at"] for k in range(WINDOW)]).alias("places"),
        ),
    )
    windows = hashed.select("row", F.explode(spans).alias("w")).select("row", "w.*")
    # Counted before they travel, so the windows of a text with many copies are one row each.
    place = F.struct("row", F.get("places", 0).alias("at"))
    first = windows.groupBy("w1", "w2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    later = windows.join(first, ["w1", "w2"]).filter(place > F.col("first"))
    covered = later.select("row", F.explode("places").alias("place")).groupBy("row").agg(F.collect_set("place").alias("gone"))
    key = lambda df: df.withColumns({"mark": F.col("row.mark"), "id": F.coalesce("row.doc_id", F.lit(0)), "nameless": F.col("row.nameless")})
    joined = key(rows.select("row", "text")).join(key(covered).drop("row"), ["mark", "id", "nameless"], "left")
    lines = joined.withColumn("lines", F.split("text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return lines.select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept"),
    )
