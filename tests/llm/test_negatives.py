"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from weblens.llm import negatives
from weblens.llm.negatives import hard_negatives

COLUMNS = "vec_id long, label int, embedding array<float>, score string, low string"


def all_pairs(rows):
    kept = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        kept[vec_id] = min(row, kept.get(vec_id, row))
    out = set()
    for anchor in (i for i in kept if i % 10 == 0):
        label, vector = kept[anchor]
        scored = [
            (-sum(a * b for a, b in zip(vector, other, strict=True)), i, name == label)
            for i, (name, other) in kept.items()
            if i != anchor and len(other) == len(vector)
        ]
        scored.sort()
        for positive, positive_id, _ in [x for x in scored if x[2]][:5]:
            near = [x for x in scored if not x[2] and 80 * -positive <= 100 * -x[0] <= 100 * -positive]
            out |= {(anchor, positive_id, k, i, -positive, -score) for k, (score, i, _) in enumerate(near[:5], 1)}
    return out


def made_up_rows():
    """Clustered vectors with ties, copies, odd components and lengths, and a repeated id."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    near = lambda centre: [round(x + rng.gauss(0, 0.06), 2) for x in centre]
    rows = [(i, rng.choice([0, 1, 1, 2]), near(rng.choice(centres)), "a", None) for i in range(300)]
    rows += [(300 + i, i % 3, rows[40][2], "copy", None) for i in range(12)]
    rows += [(320, None, rows[0][2], "", ""), (330, 1, None, "", ""), (340, 1, [float("nan")] * 20, "", "")]
    rows += [(350, 1, [None] * 20, "", ""), (360, 1, [1.0, 0.5], "", ""), (361, 1, [1.0, 0.5], "", ""), (362, 0, [0.9, 0.5], "", "")]
    rows += [(370, 1, [], "", ""), (None, 1, rows[0][2], "", ""), (20, 2, rows[30][2], "", ""), (380, 1, [0.0] * 20, "", "")]
    return rows


def test_matches_all_pairs(spark, monkeypatch):
    table = spark.createDataFrame(made_up_rows(), COLUMNS).repartition(3)
    expected = all_pairs([tuple(row) for row in table.collect()])
    every_tenth = F.col("vec_id") % 10 == 0
    assert len(expected) > 200
    assert {tuple(row) for row in hard_negatives(table, every_tenth).collect()} == expected
    monkeypatch.setattr(negatives, "WINDOWS_PER_PASS", 13)  # many passes over the table
    assert {tuple(row) for row in hard_negatives(table, every_tenth).collect()} == expected


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame(made_up_rows(), COLUMNS)
    assert hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert hard_negatives(table.limit(0), F.col("vec_id") >= 0).count() == 0
