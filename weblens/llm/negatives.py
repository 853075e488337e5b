"""Hard negatives for contrastive training: rows of another label nearly as close to an anchor as its positives.

Scores are inner products of vectors rounded down to whole numbers, so they
are exact and ties are real. Rows are scanned in blocks held by dimension. For
each anchor the dimensions are read in the order of its largest components; the
least and greatest values that a block holds in the dimensions not yet read
bound what every row can still score, and rows that cannot matter any more leave
the candidates. Anchors go to the tasks in groups of a fixed size, so neither a
broadcast nor a task grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.staging import scratch_path, stage

SCALE = 256
# Whole components beyond this could overflow a score.
LARGEST = 1 << 27
POSITIVES, NEGATIVES = 5, 5
# A negative scores from this percentage of its positive's score up to the whole of it.
LEAST_PERCENT = 80
# Score windows of anchors that one pass over the table serves, and dimensions read between two looks at the bounds.
WINDOWS_PER_PASS, STRIDE = 1 << 16, 8
ANY_SCORE = 1 << 62


def _matrices(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a batch, for each length of vector that occurs."""
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        values = pc.list_flatten(batch["vector"].take(pa.array(at))).to_numpy()
        yield at, values.astype(np.int64).reshape(len(at), length)


class Block:
    """Rows held by dimension, with the range of each."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that score from ``least`` to ``most``, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What the dimensions from each place on can still add, at least and at most.
        fewest, greatest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
        scores = np.zeros(len(rows), np.int64)
        for begin in range(0, len(order), STRIDE):
            read = order[begin : begin + STRIDE]
            scores += anchor[read] @ self.columns[np.ix_(read, rows)]
            after = min(begin + STRIDE, len(order))
            alive = (scores + greatest[after] >= least) & (scores + fewest[after] <= most)
            rows, scores = rows[alive], scores[alive]
            if not len(rows):
                break
        return rows, scores


class Best:
    """The best rows found for every window of scores of every anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.scores = [np.zeros(0, np.int64)] * len(low)
        self.ids = [np.zeros(0, np.int64)] * len(low)

    def least(self, window: int) -> int:
        """The least score that could still enter a window."""
        full = len(self.scores[window]) == self.keep
        return int(self.scores[window][-1]) if full else int(self.low[window])

    def add(self, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.least(window)) & (scores <= self.high[window])
        if fits.any():
            ids, scores = np.append(self.ids[window], ids[fits]), np.append(self.scores[window], scores[fits])
            first = np.lexsort((ids, -scores))[: self.keep]
            self.ids[window], self.scores[window] = ids[first], scores[first]


def _search(rows: DataFrame, queries: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """``anchor_id, low, high, vec_id, score``: the ``keep`` best rows in every window of scores of every anchor.

    ``queries`` hold ``vec_id, label, vector`` and the window's ``low`` and
    ``high``. Each task keeps its own best rows; the best of those are chosen
    at the end.
    """
    spark = rows.sparkSession
    found_type = "anchor_id long, low long, high long, vec_id long, score long"
    path = scratch_path(spark, "best_rows")
    spark.createDataFrame([], found_type).write.parquet(path)
    groups = -(-queries.count() // WINDOWS_PER_PASS)
    for turn in range(groups):
        mine = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == turn).orderBy("vec_id", "low", "high")
        sent = spark.sparkContext.broadcast(mine.toArrow())

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked = sent.value
            anchors, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
            low, high = asked["low"].to_numpy(), asked["high"].to_numpy()
            best = Best(low, high, keep)
            by_length = {vectors.shape[1]: (at, vectors) for at, vectors in _matrices(asked)}
            for batch in batches:
                for at, vectors in _matrices(batch):
                    if vectors.shape[1] not in by_length or not vectors.shape[1]:
                        continue
                    ids, own = batch["vec_id"].to_numpy()[at], batch["label"].to_numpy()[at]
                    block = Block(vectors)
                    windows, matrix = by_length[vectors.shape[1]]
                    # Windows of one anchor follow each other and share a scan.
                    begins = np.flatnonzero(np.append(True, anchors[windows][1:] != anchors[windows][:-1]))
                    for a, b in zip(begins, np.append(begins[1:], len(windows)), strict=True):
                        group = windows[a:b]
                        eligible = np.flatnonzero(((own == labels[group[0]]) == same_label) & (ids != anchors[group[0]]))
                        least, most = min(map(best.least, group)), int(high[group].max())
                        near, scores = block.scan(matrix[a], eligible, least, most)
                        for window in group if len(near) else ():
                            best.add(window, ids[near], scores)
            counts = [len(x) for x in best.ids]
            if sum(counts):
                columns = [np.repeat(x, counts) for x in (anchors, low, high)] + [np.concatenate(x) for x in (best.ids, best.scores)]
                yield pa.record_batch([pa.array(x) for x in columns], ["anchor_id", "low", "high", "vec_id", "score"])

        rows.mapInArrow(search, found_type).write.mode("append").parquet(path)
        sent.destroy()
    window = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(found_type).parquet(path).withColumn("rank", F.row_number().over(window))
    return found.filter(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, anchors: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, label, embedding``.

    ``anchors`` says by ``vec_id`` which rows are anchors. The positives of an
    anchor are the five best other rows of its label. For each, the five best
    rows of other labels follow that score from 80% of the positive's score to
    all of it. Higher scores come first, ties by smaller id; a window with fewer
    rows gives them all.

    Rows without id, label or vector and vectors with a component that is
    missing, not finite or beyond 2^27 once scaled take no part. Of rows that
    repeat an id, the one with the least label and vector counts. Vectors are
    compared with those of their own length only.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    valid = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
    one = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row")
    )
    table = stage(one.select("vec_id", "row.label", "row.vector"), "vectors")
    asked = table.filter(anchors)

    any_score = asked.withColumn("low", F.lit(-ANY_SCORE)).withColumn("high", F.lit(ANY_SCORE))
    best = _search(table, any_score, same_label=True, keep=POSITIVES)
    positives = stage(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high")), "positives")
    windows = positives.selectExpr("anchor_id AS vec_id", f"({LEAST_PERCENT} * high + 99) DIV 100 AS low", "high")
    windows = windows.filter("low <= high").distinct()
    found = _search(table, asked.join(windows, "vec_id"), same_label=False, keep=NEGATIVES)
    return positives.join(found, ["anchor_id", "high"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
