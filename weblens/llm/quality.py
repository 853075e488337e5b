"""Quality rules for prose: a table of thresholds compiled into Spark projections.

Every measure is a built-in expression over the whole text, so documents are
scored where they are scanned: nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is was that it for on are with as this be by or an at from he have not "
    "le la les de des et un une est dans que pour en du il au qui sur par ce "
    "der die das und ist nicht ein eine zu den mit von auf für dem sich als auch im "
    "el los las una y por con del se lo como su al más para no"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails when ``measure`` lies below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        """The rule as an expression; an unbounded side always passes."""
        value = F.col(self.measure)
        return (F.lit(True) if self.least is None else value >= self.least) & (
            F.lit(True) if self.most is None else value <= self.most
        )


RULES = (
    Rule("word_length", least=2.0, most=15.0),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
    Rule("wordy_share", least=0.7),
    Rule("shouted_share", most=0.5),
    Rule("echo_share", most=0.3),
)


def _count(parts: Column) -> Column:
    return F.size(parts).cast("long")


def _covered(starts: Column) -> Column:
    """Words covered by windows beginning at ascending ``starts``."""
    reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)


def score_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """Measure every whole text and judge it by ``rules``.

    Returns ``document`` (the input row, whatever its columns are called), the
    counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, the ratios the rules name, ``base_failed`` and ``kept``.
    A text is base-failed with fewer than 20 words, or when more than 30% of
    its words lie in 8-word windows that occur twice or more in it. A null or
    empty text has no words and fails. Rows are judged one by one, so repeated
    rows get equal verdicts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    flat = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    read = docs.select(
        F.struct("*").alias("document"),
        text.alias("text"),
        F.array_remove(F.split(flat, " ", -1), "").alias("words"),
        lines.alias("lines"),
    )
    counted = read.select(
        "document",
        _count(F.col("words")).alias("n_words"),
        F.char_length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _count(F.col("lines")).alias("n_lines"),
        (_count(F.col("lines")) - _count(F.array_distinct("lines"))).alias("n_dup_lines"),
        _count(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        _count(F.filter("words", lambda w: F.upper(w) != F.lower(w))).alias("n_wordy"),
        _count(F.filter("words", lambda w: (F.char_length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w))).alias("n_shouted"),
        _count(F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1)))).alias("n_echoes"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    places = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")))
    windows = counted.withColumn(
        "windows",
        F.transform(
            F.coalesce(places, F.array().cast("array<int>")),
            lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(WINDOW)]),
        ),
    ).drop("codes")
    # Most texts repeat no window; only the others sort theirs to find the repeats.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn(
        "ordered",
        F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))),
    ).drop("windows")
    twin = F.filter(
        F.transform(
            "ordered",
            lambda x, k: F.when(
                (x["w"] == F.get("ordered", k + 1)["w"]) | ((k > 0) & (x["w"] == F.get("ordered", k - 1)["w"])), x["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    starts = ordered.withColumn("starts", F.sort_array(twin)).drop("ordered")
    measured = starts.withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts")), F.lit(0))).drop("starts")

    def per(count: str, total: str) -> Column:
        return F.coalesce(F.try_divide(F.col(count), F.col(total)), F.lit(0.0))

    ratios = measured.select(
        "*",
        per("word_chars", "n_words").alias("word_length"),
        per("n_symbols", "n_words").alias("symbols_per_word"),
        per("n_stop_words", "n_words").alias("stop_word_share"),
        per("n_dup_lines", "n_lines").alias("repeated_line_share"),
        per("n_wordy", "n_words").alias("wordy_share"),
        per("n_shouted", "n_words").alias("shouted_share"),
        per("n_echoes", "n_words").alias("echo_share"),
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
    )
    verdict = ~F.col("base_failed")
    for rule in rules:
        verdict = verdict & rule.passes()
    return ratios.withColumn("kept", verdict)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that :func:`score_documents` keeps, with their own columns.

    The counts observed on the way also hold the filter above the measures. The
    optimizer would otherwise move it below them and replace every use of a
    measure by a copy of its whole expression.
    """
    scored = score_documents(docs, rules)
    counted = scored.observe("quality rules", F.count("*").alias("documents"), F.count_if("kept").alias("kept"))
    return counted.filter("kept").select("document.*")
