"""Link documents whose sets of five-word shingles overlap by three quarters.

The search never looks at pairs of all documents:

1. Inverted lists are counted. A shingle found in one document only can link
   nothing, and a document needs three quarters of its shingles in lists of two
   or more, which few documents have.
2. Linked documents must meet in one of their shortest lists. Documents that
   meet there form families, which stay small because rare shingles come first.
3. Each family is searched by T-occurrence (DivideSkip): short lists are merged
   and counted, the few longest ones are only probed for what is left.

Equal sets are one document throughout, and a search returns a spanning forest
of its links, so a large group of copies costs its size and not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.components import connected_components
from weblens.llm.staging import stage
from weblens.llm.words import U64, Words, in_chunks

SHINGLE = 5
# Shingles keep 56 bits of their hash: two sets of a thousand then share one by chance once in 10^11 pairs.
DROPPED_BITS = U64(8)
# A shingle in this share of all documents is frequent; sets of n shingles allow at most 100 n such ones.
FREQUENT = 0.01
# Shingles that one task counts at once; more of them only make more buckets.
SHINGLES_PER_BUCKET = 1 << 22
# Documents of one family searched together; a larger family is searched block against block.
BLOCK = 4096
# Weight of probing against merging when DivideSkip chooses how many lists are long.
PROBE_COST = 0.01


def _pack(values: np.ndarray) -> bytes:
    """64-bit values by byte planes, which compress well where the values are close."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(column: pa.ChunkedArray, gaps: bool = False) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(U64).ravel() for x in column.to_pylist()]
    return np.concatenate([np.cumsum(x, dtype=U64) for x in parts] if gaps else parts)


def _runs(sorted_values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of every run of equal values; none if there are no values."""
    cuts = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    bounds = np.concatenate([[0], cuts, [len(sorted_values)]]) if len(sorted_values) else np.zeros(1, int)
    return zip(bounds[:-1], bounds[1:], strict=True)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, bounds = Words(texts, lower=True).shingle_sets(SHINGLE)
    return values >> DROPPED_BITS, bounds


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size; a chunk's first row also lists the shingles frequent in the chunk."""
    for batch in in_chunks(batches, "text"):
        values, bounds = _sets(batch["text"])
        distinct, counts = np.unique(values, return_counts=True)
        often = counts >= max(2, FREQUENT / 2 * batch.num_rows)
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.full(batch.num_rows, often.sum())).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(distinct[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]),
        )
        yield pa.record_batch([batch["doc_id"], pa.array(np.diff(bounds)), lists], ["doc_id", "n_shingles", "frequent"])


def _shared_lists(docs: DataFrame, frequent: np.ndarray, n_shingles: int) -> DataFrame:
    """``doc_id, shared``: each document's shingles that other documents have, those with short lists first."""
    spark = docs.sparkSession
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), n_shingles // SHINGLES_PER_BUCKET)
    known = spark.sparkContext.broadcast(frequent)
    block = ["bucket", "values", "docs"]

    def cut(bucket: np.ndarray, values: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        for a, b in _runs(bucket):
            yield int(bucket[a]), _pack(np.diff(values[a:b], prepend=U64(0))), _pack(docs[a:b])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            values, bounds = _sets(batch["text"])
            ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
            order = np.argsort(values, kind="stable")
            values, ids = values[order], ids[order]
            hot = np.isin(values, known.value)
            rest = values[~hot]
            rows = list(cut(((rest >> U64(24)) * U64(buckets)) >> U64(32), rest, ids[~hot]))
            if hot.any():  # the list of a frequent shingle is spread over all buckets
                rows += cut(np.full(hot.sum(), int(ids[0]) % buckets), values[hot], ids[hot])
            yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], block) if rows else _no_blocks()

    def count(table: pa.Table) -> pa.Table:
        values, ids = _unpack(table["values"], gaps=True), _unpack(table["docs"]).view(np.int64)
        order = np.argsort(values, kind="stable")
        values, ids = values[order], ids[order]
        begin = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        lengths = np.repeat(np.diff(np.append(begin, len(values))), np.diff(np.append(begin, len(values))))
        lengths[np.isin(values, known.value)] = np.iinfo(np.int64).max
        values, ids, lengths = values[lengths > 1], ids[lengths > 1], lengths[lengths > 1]
        bucket = (ids % buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        values, ids, lengths, bucket = values[order], ids[order], lengths[order], bucket[order]
        rows = [(int(bucket[a]), _pack(values[a:b]), _pack(ids[a:b]), _pack(lengths[a:b])) for a, b in _runs(bucket)]
        types = pa.int64(), pa.binary(), pa.binary(), pa.binary()
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], [*block, "lengths"])

    def gather(table: pa.Table) -> pa.Table:
        values, ids = _unpack(table["values"]), _unpack(table["docs"]).view(np.int64)
        order = np.lexsort((values, _unpack(table["lengths"]), ids))
        values, ids = values[order], ids[order]
        begin = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(values.view(np.int64)))
        return pa.table([pa.array(ids[begin]), lists], ["doc_id", "shared"])

    posted = docs.mapInArrow(post, "bucket long, values binary, docs binary")
    counted = posted.groupBy("bucket").applyInArrow(count, "bucket long, values binary, docs binary, lengths binary")
    return counted.groupBy("bucket").applyInArrow(gather, "doc_id long, shared array<long>")


def _no_blocks() -> pa.RecordBatch:
    return pa.record_batch([pa.array([], t) for t in (pa.int64(), pa.binary(), pa.binary())], ["bucket", "values", "docs"])


def linked_within(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Per document the least id it is linked with, directly or through others, by a DivideSkip search.

    ``sets`` hold the shingles that a document may share; ``sizes`` count all of them.
    """
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    members, ranks = owners[order], np.empty(len(values), np.int64)
    begin = np.flatnonzero(np.append(True, values[order][1:] != values[order][:-1]))
    ranks[order] = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(values))))
    end = np.append(begin[1:], len(values))
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    labels = np.array(ids)
    for x in range(len(sets)):
        lists = ranks[bounds[x] : bounds[x + 1]]
        lengths = end[lists] - begin[lists]
        lists, lengths = lists[np.argsort(lengths)], np.sort(lengths)
        needed = -(-3 * int(sizes[x]) // 4)
        n_long = min(needed - 1, int(needed / (PROBE_COST * np.log2(lengths[-1] + 1) + 1)), int((lengths > 8).sum()))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.concatenate([members[begin[i] : end[i]] for i in short])
        counts = np.bincount(merged, minlength=len(sets))
        found = np.flatnonzero(counts >= needed - n_long)
        found = found[found > x]
        overlap = counts[found]
        for i in long:
            if not len(found):
                break
            one = members[begin[i] : end[i]]
            overlap += one[np.minimum(np.searchsorted(one, found), len(one) - 1)] == found
        found = found[100 * overlap >= 75 * (sizes[x] + sizes[found] - overlap)]
        if len(found):
            joined = np.unique(labels[np.append(found, x)])
            if len(joined) > 1:
                labels[np.isin(labels, joined)] = joined[0]
    return labels


def _search(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    sets = [np.asarray(x.values) for x in table["shared"]]
    return pa.table([pa.array(ids), pa.array(linked_within(ids, table["n_shingles"].to_numpy(), sets))], ["a", "b"])


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are lower-cased in A-Z; a text of fewer than five words is one shingle
    and a text without words links with nothing. ``component_id`` is the least
    id reachable over links of similarity 0.75 or more. Rows that repeat an id
    share a component, and their links are those of all their texts together. A
    row with a null id cannot name a component and gets a null one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    frequent_type = "array<struct<shingle:long,n:long>>"
    sizes = stage(rows.mapInArrow(_sizes, f"doc_id long, n_shingles long, frequent {frequent_type}"), "set_sizes")
    often = sizes.select(F.explode("frequent").alias("x")).groupBy("x.shingle").agg(F.sum("x.n").alias("n"))
    n_rows, n_shingles = sizes.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    frequent = often.filter(F.col("n") > FREQUENT * n_rows).select("shingle").toArrow()["shingle"].to_numpy().view(U64)

    named = rows.filter("doc_id IS NOT NULL")
    totals = sizes.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    needed = F.ceil(F.col("n_shingles") * 0.75)
    candidates = _shared_lists(named, frequent, n_shingles).join(totals, "doc_id").filter(F.size("shared") >= needed)
    key = [F.xxhash64("n_shingles", "shared").alias("k1"), F.xxhash64("shared", "n_shingles").alias("k2")]
    candidates = stage(candidates.select("*", *key), "candidates")

    # Sets that are equal: one document stands for all.
    copies = candidates.filter(F.size("shared") == F.col("n_shingles"))
    first = copies.groupBy("k1", "k2").agg(F.min("doc_id").alias("first"))
    same = copies.select("doc_id", "k1", "k2").join(first, ["k1", "k2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    same = stage(same.filter("a != b"), "copies")
    single = candidates.join(same.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")

    # Documents that could link meet in one of their shortest lists.
    reach = (F.size("shared") - needed + 1).cast("int")
    meets = single.select("doc_id", F.explode(F.slice("shared", 1, reach)).alias("shingle"))
    heads = meets.groupBy("shingle").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).filter("n > 1")
    families = connected_components(meets.join(heads, "shingle").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    counts = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))
    )
    members = single.join(families.withColumnRenamed("node", "doc_id"), "doc_id").join(counts, "component")
    blocks = members.select("component", F.explode(meetings).alias("block"), "doc_id", "n_shingles", "shared")
    links = blocks.groupBy("component", "block").applyInArrow(_search, "a long, b long").filter("a != b")

    components = connected_components(links.union(same)).withColumnRenamed("node", "doc_id")
    found = sizes.join(components, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
