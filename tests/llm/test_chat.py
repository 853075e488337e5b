"""Role repair against a search over all repairs of short conversations (made up for the test)."""

from __future__ import annotations

import itertools
import random
import re

from weblens.llm import chat
from weblens.llm.chat import INSERT, MERGE, NAME, RELABEL, repair_conversations

NAMES = [None, "system", "user", "assistant"]


def legal(roles):
    body = roles[1:] if roles[:1] == ["system"] else roles
    return all(role == ("user", "assistant")[i % 2] for i, role in enumerate(body))


def cheapest(roles):
    """Least cost over every relabelling, merge and single insertion."""
    best = float("inf")
    for labels in itertools.product(NAMES[1:], repeat=len(roles)):
        named = sum(0 if a == b else NAME if a is None else RELABEL for a, b in zip(roles, labels, strict=True))
        for ways in itertools.product(["keep", "merge", *NAMES[1:]], repeat=len(roles)):
            out, cost = [], named
            for label, way in zip(labels, ways, strict=True):
                if way == "merge":
                    cost += MERGE if out[-1:] == [label] else float("inf")
                    continue
                if way != "keep":
                    out.append(way)
                    cost += INSERT
                out.append(label)
            if legal(out):
                best = min(best, cost)
    return best


def test_costs_are_least():
    codes = {name: i for i, name in enumerate(NAMES)}
    for n in range(1, 4):
        for roles in itertools.product(NAMES, repeat=n):
            assert chat.part_costs([codes[role] for role in roles])[0].min() == cheapest(roles)


def test_repairs_are_legal_and_keep_all_texts(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(c, t, rng.choice([*NAMES, "user", "assistant"]), f"text {c} {t}") for c in range(30) for t in range(rng.randint(1, 12))]
    table = spark.createDataFrame([*rows, *rows[:9], (None, None, None, None)], "conv_id long, turn long, role string, text string")
    whole = {row.conv_id: row for row in repair_conversations(table).collect()}
    assert len(whole) == 31
    for row in whole.values():
        assert legal(re.findall(r"<\|im_start\|>(\w+)\n", row.rendered))
        assert re.findall(r"text \d+ \d+", row.rendered) == [r[3] for r in rows if r[0] == row.conv_id]
    monkeypatch.setattr(chat, "TURNS_PER_PART", 3)
    parts = sorted(repair_conversations(table.filter("conv_id IS NOT NULL")).collect(), key=lambda row: (row.conv_id, row.part))
    costs = lambda rows: sum(MERGE * r.n_merged + INSERT * r.n_inserted for r in rows)
    for conv_id, group in itertools.groupby(parts, key=lambda row: row.conv_id):
        group = list(group)
        joined = "".join(row.rendered for row in group)
        assert legal(re.findall(r"<\|im_start\|>(\w+)\n", joined)) and joined.count("<|im_end|>") == joined.count("<|im_start|>")
        assert costs(group) == costs([whole[conv_id]])
    assert repair_conversations(table.limit(0)).count() == 0


def test_turn_numbers_may_be_far_apart(spark):
    """Made-up turns numbered by time or not at all stay one conversation, and a lone turn is the user's."""
    rows = [(1, 3, "assistant", "b"), (1, -5, "user", "a"), (1, 1 << 61, "user", "c"), (1, None, "assistant", "d"), (2, 0, None, "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in repair_conversations(table).collect()}
    assert found[1].n_turns == 4 and re.findall(r"\n(\w)<", found[1].rendered) == ["a", "b", "c", "d"]
    assert len(found) == 2 and found[2].rendered == "<|im_start|>user\nalone<|im_end|>\n"


def test_turns_that_share_their_numbers_are_cut_into_parts(spark, monkeypatch):
    """Made-up turns without a conversation id, as many of them with the numbers 0 and 1."""
    monkeypatch.setattr(chat, "TURNS_PER_PART", 10)
    rows = [(None, i % 2, ("user", "assistant")[i % 3 % 2], f"text {i:03}") for i in range(95)]
    rows += [(1, 0, "user", "text a"), (1, 1, "assistant", "text b")]
    table = spark.createDataFrame([*rows, *rows[:20]], "conv_id long, turn long, role string, text string").repartition(3)
    found = sorted(repair_conversations(table).collect(), key=lambda row: (row.conv_id or 0, row.part))
    assert [row.n_turns for row in found] == [10] * 9 + [5, 2] and [row.part for row in found] == [*range(10), 0]
    joined = "".join(row.rendered for row in found[:-1])
    assert legal(re.findall(r"<\|im_start\|>(\w+)\n", joined)) and joined.count("<|im_end|>") == joined.count("<|im_start|>")
    in_order = sorted(rows[:95], key=lambda row: (row[1], NAMES.index(row[2]), row[3]))
    assert re.findall(r"text \d+", joined) == [row[3] for row in in_order]
