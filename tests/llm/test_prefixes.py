"""The prefix tree of conversations against a tree built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from weblens.llm.prefixes import prefix_tree


def tree(conversations):
    """Every node of ``{conv_id: [(role, text)]}``, from plain dictionaries."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[x] for x in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode().split()) if path else 0
        saved[path] = own + sum(saved[x] for x in below)
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
    return {
        (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children.get(path, [])), leaves[path], saved[path], digest(path))
        for path, ids in members.items()
    }


def made_up(seed):
    """Invented chats that share openings, with copies, one very common opening and one long chat."""
    rng = random.Random(seed)
    words = ["hello", "hello there", "what is it", "a b c d", "", "thanks"]
    chats = {i: [(rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randrange(1, 7))] for i in range(0, 300, 3)}
    opening = [("system", "be kind and brief"), ("user", "hello"), ("assistant", "hello there")]
    chats |= {i: opening + chats[3 * (i % 40)][: rng.randrange(4)] for i in range(301, 500, 2)}
    chats |= {i: list(chats[9]) for i in range(600, 640)}
    return chats | {-5: opening * 200, 700: opening * 150 + [("user", "bye now")], 701: opening * 150}


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_matches_a_plain_tree(spark, partitions):
    chats = made_up(int(partitions))
    rows = [(i, k, role, text, "x") for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    everyone = spark.createDataFrame([(i,) for i in [*chats, 800, 801]], "conv_id long")
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = [tuple(row) for row in prefix_tree(table, everyone).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len(set(found)) and set(found) == tree(chats | {800: [], 801: []})


def test_odd_turns(spark):
    rows = [
        (1, 1, "user", "b"), (1, None, None, "a"), (1, 1, "user", "b"), (2, 0, "", "a"), (2, 4, "user", None),
        (None, 0, "user", "no conversation"), (3, 0, "u", "sera"), (4, 0, "us", "era"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = tree({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "")], 3: [("u", "sera")], 4: [("us", "era")]})
    assert {tuple(row) for row in prefix_tree(table).collect()} == expected
    assert prefix_tree(table.limit(0)).count() == 0
    lonely = spark.createDataFrame([(5,)], "conv_id long")
    assert {tuple(row) for row in prefix_tree(table.limit(0), lonely).collect()} == tree({5: []})
