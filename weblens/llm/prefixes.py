"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns, so those that share an opening are
neighbours, and neighbours share as many first turns as the tree's branches need
to know. Edges between neighbours are joined by union-find, those with the most
shared turns first: every merge of groups makes the node where they part. A task
does this for its own range of the order and leaves only the groups at its two
ends open; a last step joins those few across all ranges.

A conversation travels as one row of 16 bytes a turn, never with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.mixing import word_count
from weblens.llm.staging import stage

NO_ID = np.iinfo(np.int64).min
NODE = "low long, size long, depth long, above long, first_end long, children long, leaves long, shared long, parent long"
# What a task says about its range: finished nodes, groups still open, and who ends where.
RANGE = f"kind string, range long, place long, {NODE}, edge long, words long, head binary, head_words array<long>, tail binary, ends string"


@dataclass
class Groups:
    """Neighbouring groups of conversations, in order; each shares ``depth`` turns.

    ``low`` is the least id, ``first_end`` the least one that ends at ``depth``;
    ``children`` and ``leaves`` count nodes below; ``shared`` adds up the words of
    the openings that neighbours inside the group share.
    """

    low: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    first_end: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    shared: np.ndarray

    def take(self, at: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[at] for name, values in vars(self).items()}


def merge(groups: Groups, edge: np.ndarray, words: np.ndarray, joined: np.ndarray) -> tuple[list[dict], np.ndarray]:
    """Union-find over neighbours, most shared turns first; ``groups`` change in place.

    ``edge[i]`` counts the turns that group ``i`` shares with the one before it
    and ``words[i]`` their words; only edges marked in ``joined`` are used. A
    merged group stands at its first place. Returns the groups that became
    children of a node (``above``: its depth, ``parent``: its least id, ``place``:
    where it stands), and for every group the least id of its own node.
    """
    begin, end = np.arange(len(edge)), np.arange(len(edge))  # right at a group's last and first place
    home, children = groups.low.copy(), []
    places = np.flatnonzero(joined)
    places = places[np.lexsort((places, -edge[places]))]
    for cut in np.split(places, np.flatnonzero(np.diff(edge[places])) + 1) if len(places) else ():
        depth = edge[cut[0]]
        runs = np.flatnonzero(np.append(True, cut[1:] != end[cut[:-1]] + 1))  # edges in a chain join one group
        heads, tails = begin[cut[runs] - 1], end[cut[np.append(runs[1:], len(cut)) - 1]]
        parts = np.sort(np.append(heads, cut))
        at = np.searchsorted(parts, heads)
        run = np.repeat(np.arange(len(heads)), np.diff(np.append(at, len(parts))))
        same = groups.depth[parts] == depth  # this very node, as far as it was known
        low = np.minimum.reduceat(groups.low[parts], at)
        home[parts[same]] = low[run[same]]
        below = {"above": np.full((~same).sum(), depth), "parent": low[run[~same]], "place": heads[run[~same]]}
        children.append(groups.take(parts[~same]) | below)
        n_children = np.add.reduceat(np.where(same, groups.children[parts], 1), at)
        leaves = np.add.reduceat(np.where(same & (groups.children[parts] == 0), 0, groups.leaves[parts]), at)
        groups.first_end[heads] = np.where(groups.depth[heads] == depth, groups.first_end[heads], NO_ID)
        groups.shared[heads] = np.add.reduceat(groups.shared[parts], at) + np.add.reduceat(words[cut], runs)
        groups.size[heads] = np.add.reduceat(groups.size[parts], at)
        groups.low[heads], groups.children[heads], groups.depth[heads] = low, n_children, depth
        groups.leaves[heads] = np.where(n_children > 0, leaves, 1)
        end[heads], begin[tails] = tails, heads
    return children, home


def _shared_turns(paths: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each path has in common with the one before it (the first path: none)."""
    turns = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    common = np.minimum(lengths, np.append(0, lengths[:-1]))
    row = np.repeat(np.arange(len(lengths)), common)
    place = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differ = (turns[starts[row] + place] != turns[starts[row - 1] + place]).any(axis=1)
    at, first = np.unique(row[differ], return_index=True)
    common[at] = place[differ][first]
    return common


def _words_in(upto: pa.Array, lengths: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The words in the given number of first turns of each row."""
    values = np.append(upto.flatten().to_numpy(), 0)
    return np.where(turns > 0, values[np.cumsum(lengths) - lengths + turns - 1], 0)


def _table(kind: str, n: int, **columns) -> pa.RecordBatch:
    """``n`` rows of the ``RANGE`` type; columns not given are null, as are missing ids."""
    types = {"kind": pa.string(), "head": pa.binary(), "tail": pa.binary(), "ends": pa.string()}
    types["head_words"] = pa.list_(pa.int64())
    out = {}
    for name in (field.split()[0] for field in RANGE.split(", ")):
        values = [kind] * n if name == "kind" else columns.get(name)
        out[name] = pa.nulls(n, types.get(name, pa.int64())) if values is None else pa.array(values, types.get(name, pa.int64()))
    missing = pa.array(columns["first_end"] == NO_ID) if "first_end" in columns else None
    if missing is not None:
        out["first_end"] = pc.if_else(missing, None, out["first_end"])
    return pa.record_batch(out)


def _join_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted conversations of one range as far as they can be without the ranges beside it."""
    seen, keys, last, first = [], [], None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        first = first or batch.slice(0, 1).to_pylist()[0]
        rows = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks().to_batches()[0]
        lengths = _turn_counts(rows["path"])
        edge = _shared_turns(rows["path"], lengths)
        words = _words_in(rows["upto"], lengths, edge)
        old = 1 if last else 0
        seen.append(np.array([rows["conv_id"].to_numpy(), lengths, edge, words])[:, old:])
        keys += [hashlib.md5(path).digest() for path in batch["path"].to_pylist()]
        last = rows.slice(rows.num_rows - 1)
    if not seen:
        return
    ids, lengths, edge, words = np.concatenate(seen, axis=1)
    n, number = len(ids), TaskContext.get().partitionId()

    # Copies of one conversation are neighbours, in the order of their ids.
    runs = np.flatnonzero(np.append(True, (edge[1:] < lengths[1:]) | (lengths[1:] != lengths[:-1])))
    listed = pa.ListArray.from_arrays(pa.array(np.append(runs, n).astype(np.int32)), pa.array(ids).cast(pa.string()))
    yield _table("ends", len(runs), low=ids[runs], head=[keys[i] for i in runs], ends=pc.binary_join(listed, ","))

    # An edge that shares less than all edges on one side of it may belong to a group that goes on beyond the range.
    inner = edge[1:]
    left = np.append(True, inner[1:] < np.minimum.accumulate(inner)[:-1])[: n - 1]
    right = np.append(inner[:-1] < np.minimum.accumulate(inner[::-1])[::-1][1:], True)[: n - 1]
    joined = np.append(False, ~(left | right))
    one = np.ones(n, np.int64)
    groups = Groups(ids.copy(), one, lengths.copy(), ids.copy(), 0 * one, one.copy(), 0 * one)
    children, _ = merge(groups, edge, words, joined)
    is_open = ~joined
    for nodes in children:
        unknown = is_open[nodes["place"]] & (groups.depth[nodes["place"]] == nodes["above"])
        nodes["place"] = pa.array(nodes["place"], mask=~unknown)
        yield _table("node", len(unknown), range=np.full(len(unknown), number), **nodes)
    at = np.flatnonzero(is_open)
    blank = [None] * (len(at) - 1)
    ends = {"head": [first["path"], *blank], "head_words": [first["upto"], *blank], "tail": [*blank, last["path"][0].as_py()]}
    yield _table("open", len(at), range=np.full(len(at), number), place=at, edge=edge[at], words=words[at], **groups.take(at), **ends)


def _join_ranges(table: pa.Table) -> pa.Table:
    """Join the open groups of all ranges; what is left at the end is the root."""
    rows = table.sort_by([("range", "ascending"), ("place", "ascending")]).combine_chunks()
    column = lambda name: rows[name].fill_null(NO_ID).to_numpy()
    edge, words = column("edge").copy(), column("words").copy()
    starts = np.flatnonzero(np.append(True, np.diff(column("range")) != 0))
    for at in starts[1:].tolist():
        pair = pa.array([rows["tail"][at - 1].as_py(), rows["head"][at].as_py()], pa.binary())
        edge[at] = _shared_turns(pair, _turn_counts(pair))[1]
        words[at] = rows["head_words"][at].as_py()[edge[at] - 1] if edge[at] else 0
    groups = Groups(*(column(name).copy() for name in Groups.__dataclass_fields__))
    children, home = merge(groups, edge, words, np.arange(len(edge)) > 0)
    root = groups.take(np.zeros(1, int)) | {"above": np.array([-1])}
    out = [_table("node", len(nodes["low"]), **{k: v for k, v in nodes.items() if k != "place"}) for nodes in [*children, root]]
    out.append(_table("home", len(home), range=column("range"), place=column("place"), low=home))
    return pa.Table.from_batches(out)


def _turn_counts(paths: pa.Array) -> np.ndarray:
    """Turns of each path."""
    return pc.binary_length(paths).to_numpy().astype(np.int64) // 16


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal keys, over its lists of ids in order."""
    key = first = digest = None
    for batch in batches:
        done = []
        for head, low, ends in zip(*(batch[name].to_pylist() for name in ("head", "low", "ends")), strict=True):
            if head == key:
                digest.update(b"," + ends.encode())
                continue
            if key is not None:
                done.append((first, digest.hexdigest()))
            key, first, digest = head, low, hashlib.sha256(ends.encode())
        yield pa.record_batch([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.int64(), pa.string()))], ["first_end", "ends_sha256"])
    if key is not None:
        yield pa.record_batch([pa.array([first]), pa.array([digest.hexdigest()])], ["first_end", "ends_sha256"])


def prefix_tree(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id, turn, role, text``), one row each.

    A node is a distinct sequence of first turns; the root has none. Columns:
    ``conv_id`` (least member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (childless nodes at or below it), ``saved_tokens`` (words in the last turns of
    the nodes at or below it, times the members but one of each) and
    ``ends_sha256`` (digest of the ids that end here, ascending, joined by commas).

    Turns follow each other by ``turn``, nulls first, then by role and text. A
    null role or text is empty. Repeated turns count each time. Rows without
    ``conv_id`` belong to no conversation. ``everyone`` may name conversations
    (``conv_id``) that have no turns. Without any conversation there is no node.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = known.select(
        "conv_id", F.row_number().over(order).cast("long").alias("depth"), digest.alias("digest"),
        word_count("text").alias("words"), F.sum(word_count("text")).over(so_far).alias("upto"),
    )
    placed = stage(placed, "turns")

    one = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "digest", "upto"))).alias("turns"))
    if everyone is not None:
        ids = everyone.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        one = ids.join(one, "conv_id", "full")
    digests, upto = F.coalesce("turns.digest", F.array().cast("array<string>")), F.coalesce("turns.upto", F.array().cast("array<long>"))
    paths = one.select("conv_id", F.unhex(F.array_join(digests, "")).alias("path"), upto.alias("upto"))
    by_path = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    joined = stage(by_path.mapInArrow(_join_range, RANGE), "joined_ranges")
    top = stage(joined.filter("kind = 'open'").groupBy("kind").applyInArrow(_join_ranges, RANGE), "joined_ends")

    home = top.filter("kind = 'home'").select("range", "place", F.col("low").alias("home"))
    below = joined.filter("kind = 'node'").join(home, ["range", "place"], "left").withColumn("parent", F.coalesce("home", "parent"))
    names = [field.split()[0] for field in NODE.split(", ")]
    nodes = below.select(names).union(top.filter("kind = 'node'").select(names))

    lists = joined.filter("kind = 'ends'").select("head", "low", "ends")
    ends = lists.repartition("head").sortWithinPartitions("head", "low").mapInArrow(_hash_lists, "first_end long, ends_sha256 string")
    # Conversations that agree for several turns make one group; it is a node at each of those depths.
    each = nodes.join(ends, "first_end", "left").withColumn("at", F.explode(F.sequence(F.col("above") + 1, "depth")))
    before = placed.select(F.col("conv_id").alias("low"), F.col("depth").alias("at"), (F.col("upto") - F.col("words")).alias("before"))
    is_last, is_first = F.col("at") == F.col("depth"), F.col("at") == F.col("above") + 1
    return each.join(before, ["low", "at"], "left").select(
        F.col("low").alias("conv_id"),
        F.col("at").alias("depth"),
        F.when(is_first, F.col("parent")).otherwise(F.col("low")).alias("parent_conv_id"),
        F.col("size").alias("n_convs"),
        F.when(is_last, F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("shared") - (F.col("size") - 1) * F.coalesce("before", F.lit(0))).alias("saved_tokens"),
        F.coalesce(F.when(is_last, F.col("ends_sha256")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
