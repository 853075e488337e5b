"""Near-duplicate groups against a comparison of all pairs of small sets."""

from __future__ import annotations

import random

import pytest

from weblens.llm import jaccard
from weblens.llm.components import connected_components
from weblens.llm.jaccard import jaccard_components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    names = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]) and names[a] != names[b]:
                low, high = sorted((names[a], names[b]))
                names = {k: low if v == high else v for k, v in names.items()}
    return {(doc_id, len(sets[doc_id]), names[doc_id]) for doc_id in sets}


def near_copies(texts):
    """Random prose with groups of copies edited more or less, and a passage that many texts share."""
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    rows, passage = list(texts), prose(40)
    for size, length in ((2, 30), (5, 100), (40, 120)):
        base = prose(length)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + length // 25)):
                copy[rng.randrange(length)] = rng.choice(["new", "X", "y z"])
            rows.append(" ".join(copy))
    rows += [" ".join([*passage, *prose(rng.randrange(5, 60))]) for _ in range(25)]
    rows += ["one two", "ONE two", "one two three", "one two three four five", "a"]
    order = list(enumerate(rows))
    rng.shuffle(order)
    return order


def test_groups_match_all_pairs(spark, texts, monkeypatch):
    rows = near_copies(texts)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = groups(rows)
    assert {tuple(row) for row in jaccard_components(docs).collect()} == expected
    monkeypatch.setattr(jaccard, "BLOCK", 7)  # families searched block against block
    monkeypatch.setattr(jaccard, "FREQUENT", 0.5)
    assert {tuple(row) for row in jaccard_components(docs).collect()} == expected


@pytest.mark.parametrize("partitions", ["1", "200"])
def test_tables_without_links(spark, partitions):
    """Unlike texts share no shingle, and whole batches may hold no word at all."""
    unlike = [(i, " ".join(f"{i}w{k}" for k in range(20))) for i in range(5)]
    wordless = [(i, [None, "", " \n"][i % 3]) for i in range(100, 106)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for rows in (unlike, wordless, unlike + wordless):
            docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
            assert {tuple(row) for row in jaccard_components(docs).collect()} == groups(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text), (9, None)], "doc_id long, text string")
    found = sorted((tuple(row) for row in jaccard_components(docs).collect()), key=str)
    assert found == [(2, 4, 2), (3, 4, 2), (3, 4, 2), (9, 0, 9), (None, 4, None)]
    assert jaccard_components(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (8, 7), (7, 8)]
    found = {tuple(row) for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 100) for i in range(100, 141)} | {(i, 7) for i in [7, 8, *range(200, 260)]} | {(5, 5)}
