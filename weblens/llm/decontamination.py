"""Find benchmark items inside documents of any length.

An item is short and a document may be long, so their similarity as whole sets
says little. Items are grouped by size, and for each group documents are cut
into overlapping blocks of matching size. MinHash signatures of blocks and items
then meet with near certainty (at least 0.99999 per leaked item) when a block
holds three quarters of an item's shingles; every meeting is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.words import U64, Words, in_chunks, mix

SHINGLE = 5
CONTAINMENT = 0.75
HASHES = 64
# Items held by a task at once; a larger benchmark takes more passes over the documents.
ITEMS_PER_PASS = 20_000
FILTER_BITS = 20
# Shingles of a document hashed at a time, so that a long text needs little more than a short one.
SPAN = 1 << 15

STEPS = mix(np.arange(1, HASHES + 1, dtype=U64)) | U64(1)
SALTS = mix(np.arange(1001, 1001 + HASHES, dtype=U64))


class ItemIndex:
    """Signatures of benchmark items by size class, and their shingles."""

    def __init__(self, texts: list[str | None]):
        words = Words(pa.array(texts, pa.string()), lower=True)
        values, at = words.windows(SHINGLE)
        owners = np.searchsorted(words.bounds, at, side="right") - 1
        self.items = [np.unique(own) for own in np.split(values, np.searchsorted(owners, np.arange(1, len(texts))))]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.classes = []
        sizes = np.array([len(item) for item in self.items])
        for exponent in sorted({int(size).bit_length() for size in sizes if size}):
            members = np.flatnonzero((sizes >= 1 << (exponent - 1)) & (sizes < 1 << exponent))
            least = np.array([(self.items[i] * STEPS[:, None]).argmin(axis=1) for i in members])
            minima = np.array([self.items[i][k] for i, k in zip(members, least, strict=True)])
            self.filter[minima.ravel() & U64(len(self.filter) - 1)] = True
            keys = ((minima * STEPS) ^ SALTS).ravel()
            order = np.argsort(keys)
            self.classes.append((1 << exponent, keys[order], np.repeat(members, HASHES)[order]))

    def candidates(self, values: np.ndarray) -> np.ndarray:
        """Items whose signature meets that of some block of a document's shingles."""
        found = []
        widest = max([size for size, _, _ in self.classes], default=0)
        span = max(SPAN, widest)
        for begin in range(0, len(values), span):
            hashed = values[begin : begin + span + widest] * STEPS[:, None]
            for size, keys, members in self.classes:
                own = hashed[:, : span + size]  # up to the first block of the next stretch
                blocks = np.minimum.reduceat(own, np.arange(0, own.shape[1], size), axis=1)
                if blocks.shape[1] > 1:
                    blocks = np.minimum(blocks[:, :-1], blocks[:, 1:])
                wanted = np.unique(blocks ^ SALTS[:, None])
                low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
                found += [members[a:b] for a, b in zip(low[high > low], high[high > low], strict=True)]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) for every item that a text contains."""
        words = Words(texts, lower=True)
        values, at = words.windows(SHINGLE)
        # A block can only meet an item if it holds one of the item's least shingles.
        seen = at[self.filter[values & U64(len(self.filter) - 1)]]
        for text in np.unique(np.searchsorted(words.bounds, seen, side="right") - 1):
            own = values[np.searchsorted(at, words.bounds[text]) : np.searchsorted(at, words.bounds[text + 1])]
            candidates = self.candidates(own)
            distinct = np.unique(own) if len(candidates) else own
            for item in candidates:
                shingles = self.items[item]
                place = np.minimum(np.searchsorted(distinct, shingles), len(distinct) - 1)
                shared = int((distinct[place] == shingles).sum())
                if shared >= CONTAINMENT * len(shingles):
                    yield int(text), int(item), shared


def _passes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[int | None, str | None]]]:
    rows = benchmark.select(F.col(item_column).cast("long"), F.col(text_column)).toLocalIterator()
    while items := [tuple(row) for row in islice(rows, ITEMS_PER_PASS)]:
        yield items


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles`` for every benchmark item that a document contains.

    A document contains an item when it holds at least 75% of the item's
    distinct five-word shingles, ignoring the case of A-Z, within a stretch of
    about the item's length. Items of fewer than five words say too little to
    identify a leak and match nothing, nor do null texts. Repeated items and
    repeated documents are all reported; empty tables give no rows.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, n_shared long, n_shingles long"
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    result = spark.createDataFrame([], schema)
    for items in _passes(benchmark, item_column, text_column):
        shared_items = spark.sparkContext.broadcast((ItemIndex([text for _, text in items]), [item for item, _ in items]))

        def search(batches: Iterator[pa.RecordBatch], sent=shared_items) -> Iterator[pa.RecordBatch]:
            index, names = sent.value
            for batch in in_chunks(batches, "text"):
                found = list(index.search(batch["text"]))
                ids = batch["doc_id"].take(pa.array([text for text, _, _ in found], pa.int64()))
                columns = [[names[i] for _, i, _ in found], [n for _, _, n in found], [len(index.items[i]) for _, i, _ in found]]
                yield pa.record_batch(
                    [ids, *[pa.array(column, pa.int64()) for column in columns]], ["doc_id", "item_id", "n_shared", "n_shingles"]
                )

        result = result.union(rows.mapInArrow(search, schema))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item (see :func:`find_leaks`), with all their columns."""
    spark = docs.sparkSession
    for items in _passes(benchmark, "item_id", "text"):
        sent_index = spark.sparkContext.broadcast(ItemIndex([text for _, text in items]))

        def keep(batches: Iterator[pa.RecordBatch], sent=sent_index) -> Iterator[pa.RecordBatch]:
            for batch in in_chunks(batches, text_column):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, _, _ in sent.value.search(batch[text_column])]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
