"""Source mixing against targets filled step by step, and its training order."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weblens.llm.mixing import in_training_order, mix_sources, word_count
from weblens.llm.queries import curriculum_schedule


def fill(sizes: dict, weights: dict, share: float, repeats: float) -> dict:
    targets = dict.fromkeys(sizes, 0.0)
    left, open_ = share * sum(sizes.values()), set(sizes)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for source in open_:
            targets[source] += left * weights[source] / total
        left = sum(max(0, targets[s] - repeats * sizes[s]) for s in open_)
        targets = {s: min(t, repeats * sizes[s]) for s, t in targets.items()}
        open_ = {s for s in open_ if targets[s] < repeats * sizes[s]}
    return targets


@pytest.fixture(scope="module")
def mixed(documents):
    docs = documents.drop("size").filter("doc_id < 75")
    return mix_sources(docs, curriculum_schedule(docs), word_count("text")).cache()


def test_sources_reach_their_targets(mixed, texts):
    rows = mixed.select("document.*", "size", "source_size", "target", "taken").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        assert row["size"] == len((texts[row.doc_id] or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).replace(" ", "\n").split("\n")) - (
            (texts[row.doc_id] or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ").count("")
        )
        assert 0 <= row.taken <= 2 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    weights = dict(zip(["B", "a", "b", None], [5, 2, 1, 5], strict=True))
    expected = fill(sizes, weights, 1.5, 2)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 1


def test_positions_follow_the_schedules(mixed):
    order = in_training_order(mixed).collect()
    positions = [row.position for row in order]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    words = defaultdict(lambda: [0, 0])
    for row in order:
        words[row.document.source][row.position >= 0.5] += row.words
    assert words["B"][0] < words["B"][1] and words["b"][0] > words["b"][1]


def test_odd_inputs(spark, documents):
    docs = documents.select("doc_id", "source", "text")
    none = docs.limit(0)
    assert mix_sources(none, curriculum_schedule(docs), word_count("text")).count() == 0
    same = docs.filter("doc_id = 12").select(F.lit(None).cast("long").alias("doc_id"), "source", "text")
    rows = mix_sources(same.union(same).union(same), curriculum_schedule(docs), word_count("text")).collect()
    assert len(rows) == 3 and abs(sum(r.taken for r in rows) - rows[0].target) <= 1
