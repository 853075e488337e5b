"""Repair the role sequence of conversations at the least cost, then render them.

A legal conversation may open with a system turn and then alternates between
user and assistant. Dynamic programming over that automaton decides for every
turn whether to keep it, relabel it, merge it into the turn before, or put an
empty turn ahead of it. Costs add up along a conversation, so a very long one is
cut into parts: each part is summarised by its cost between any two states, the
summaries fix the states at the cuts, and all parts are then repaired at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.staging import stage

ROLES = ("system", "user", "assistant")
# States are the role of the last turn written; 0 is the start.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, INSERT, NAME = 1.0, 2.0, 3.0, 0.5
TURNS_PER_PART = 4096
TURN_ORDER = ("late", "turn", "rank", "role", "text")

OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"


def _choices() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost, inserted role (0: none) and whether it merges, by (given role, state before, state after).

    Given role 0 stands for an unknown or missing role, which is cheaply named.
    """
    cost = np.full((4, 4, 4), np.inf)
    inserted, merged = np.zeros((4, 4, 4), int), np.zeros((4, 4, 4), bool)
    for given in range(4):
        for before in range(4):
            for after in range(1, 4):
                label = 0.0 if given == after else NAME if given == 0 else RELABEL
                ways = [(label, 0, False)] if after in FOLLOWS[before] else []
                ways += [(label + MERGE, 0, True)] if after == before else []
                ways += [(label + INSERT, k, False) for k in FOLLOWS[before] if after in FOLLOWS[k]]
                if ways:
                    cost[given, before, after], inserted[given, before, after], merged[given, before, after] = min(ways)
    return cost, inserted, merged


COST, INSERTED, MERGED = _choices()
# Among equally cheap repairs, a first turn without a role is not taken for a system turn.
CHOICE = COST.copy()
CHOICE[0, 0, 1] += 1e-6


def _codes(turns: list[dict]) -> list[int]:
    names = {role: k for k, role in enumerate(ROLES, 1)}
    return [names.get((turn["role"] or "").strip().lower(), 0) for turn in turns]


def part_costs(codes: list[int], cost: np.ndarray = COST) -> np.ndarray:
    """Least cost of a run of turns from each state to each state."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for code in codes:
        total = (total[:, :, None] + cost[code]).min(axis=1)
    return total


def cheapest_states(steps: list[np.ndarray], start: int, end: int | None = None) -> list[int]:
    """States before, between and after ``steps`` on the cheapest way from ``start`` (to ``end``, if given)."""
    total, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for step in steps:
        ways = total[:, None] + step
        back.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    states = [int(total.argmin()) if end is None else end]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def repair_part(turns: list[dict], start: int, end: int, last: bool) -> dict:
    """Render one part of a conversation between two known states and count its repairs."""
    codes = _codes(turns)
    states = cheapest_states([CHOICE[code] for code in codes], start, end)
    out, counts = [], {"n_merged": 0, "n_relabelled": 0, "n_inserted": 0}
    for turn, code, before, after in zip(turns, codes, states, states[1:], strict=False):
        text, extra = turn["text"] or "", int(INSERTED[code, before, after])
        counts["n_relabelled"] += code != after
        if MERGED[code, before, after]:
            counts["n_merged"] += 1
            out.append("\n" + text)
            continue
        for role in (extra, after) if extra else (after,):
            out.append((CLOSE if before else "") + OPEN.format(role=ROLES[role - 1]))
            before = role
        counts["n_inserted"] += extra > 0
        out.append(text)
    return {"n_turns": len(turns), **counts, "rendered": "".join(out) + (CLOSE if last else "")}


def _cut_by_rows(turns: DataFrame) -> DataFrame:
    """Add ``cut``, which counts the parts of ``TURNS_PER_PART`` rows within each conversation.

    Turns are sorted across tasks and numbered from the counts of the ranges
    before, so no task needs to hold a whole conversation.
    """
    ranges = turns.repartitionByRange("conv_id", *TURN_ORDER).withColumn("range", F.spark_partition_id())
    ranges = stage(ranges, "crowded_turns")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    counts = ranges.groupBy("conv_id", "range").agg(F.count("*").alias("n"))
    starts = counts.select(F.col("conv_id").alias("c"), F.col("range").alias("r"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("range") == F.col("r"))
    within = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*TURN_ORDER)) - 1
    numbered = ranges.withColumn("within", within).join(starts, same)
    return numbered.select(*turns.columns, F.floor((F.col("start") + F.col("within")) / TURNS_PER_PART).alias("cut"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, n_merged, n_relabelled, n_inserted, rendered`` from ``conv_id, turn, role, text``.

    A conversation gives one row, or one per 4096 turns if it has more; its parts
    joined in order are the rendered conversation. Turns are taken by number,
    missing numbers last; turns of one number go user first, then by text. A turn
    delivered several times (equal in all four columns) counts once. A missing or
    unknown role is named as the sequence needs, a null text is an empty turn, and
    turns without a ``conv_id`` form one conversation.
    """
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")), F.lit(0))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n")).filter(F.col("n") > TURNS_PER_PART)
    crowded = stage(sizes.select(F.col("conv_id").alias("c")), "crowded")
    once = turns.distinct().withColumns({"late": F.col("turn").isNull(), "rank": rank})
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    if crowded.isEmpty():
        cut = once.withColumn("cut", F.lit(0).cast("long"))
    else:
        cut = once.join(crowded, same, "left_anti").withColumn("cut", F.lit(0).cast("long"))
        cut = cut.unionByName(_cut_by_rows(once.join(crowded, same, "left_semi")))
    ordered = F.sort_array(F.collect_list(F.struct(*TURN_ORDER)))
    grouped = stage(cut.groupBy("conv_id", "cut").agg(ordered.alias("turns")), "conversations")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = [part_costs(_codes(turns), CHOICE).ravel() for turns in batch["turns"].to_pylist()]
            yield pa.record_batch([batch["conv_id"], batch["cut"], pa.array(costs)], ["conv_id", "cut", "costs"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, parts in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                states = cheapest_states([np.reshape(part["costs"], (4, 4)) for part in parts], 0)
                for k, part in enumerate(parts):
                    rows.append((conv_id, part["cut"], k, states[k], states[k + 1], k == len(parts) - 1))
            types = batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()
            names = ["conv_id", "cut", "number", "start", "end", "last"]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [repair_part(row["turns"], row["start"], row["end"], row["last"]) for row in batch.to_pylist()]
            if rows:
                found = pa.RecordBatch.from_pylist(rows)
                yield pa.record_batch([batch["conv_id"], batch["number"], *found.columns], ["conv_id", "part", *found.schema.names])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    costs = grouped.mapInArrow(summarise, f"conv_id {kind}, cut long, costs array<double>")
    whole = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("cut", "costs"))).alias("parts"))
    routes = whole.mapInArrow(route, f"conv_id {kind}, cut long, number long, start int, end int, last boolean")
    routes = routes.withColumnsRenamed({"conv_id": "c", "cut": "k"})
    same = same & (F.col("cut") == F.col("k"))
    joined = grouped.join(routes, same)
    counts = "n_turns long, n_merged long, n_relabelled long, n_inserted long, rendered string"
    return joined.select("conv_id", "turns", "number", "start", "end", "last").mapInArrow(render, f"conv_id {kind}, part long, {counts}")
