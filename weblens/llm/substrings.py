"""Remove passages of 50 words or more that an earlier document already has.

Every run of 50 consecutive words is a window. A window's minimiser is the least
hash among its eight-word parts, so equal windows have equal minimisers, and
neighbouring windows mostly share one. Such neighbours travel together as one
packed string to the bucket of their minimiser, where sorting brings equal
windows together and finds the first document of each. Strings of a minimiser
that very many runs share are dealt out, and their windows are grouped by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.staging import stage
from weblens.llm.words import BYTE_STEP, U64, WORD_STEP, Words, in_chunks

WINDOW = 50
PART = 8
# Neighbouring windows with one minimiser are cut into strings of at most this many windows.
LONGEST_RUN = 256
# Size of the bitmap that tells tasks which minimisers occur in several documents. Unshared
# minimisers that fall on a set bit are shipped in vain, so a larger corpus wants a larger one.
FILTER_BITS = 26
# A minimiser of more runs than this is too much for one task's memory.
CROWDED = 4096

DIGEST = "digest struct<a:long,b:long>"
RUNS = "doc_id long, mark long, first int, minimiser long, crowded boolean, packed string"


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window's first word, number of windows, minimiser) of each super-k-mer."""
    parts = np.full(len(words.hashes), np.iinfo(np.uint64).max, U64)
    values, at = words.windows(PART)
    parts[at] = values
    width, least = 1, parts
    wanted = WINDOW - PART + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
        width *= 2
    rest = wanted - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
    ends = np.repeat(words.bounds[1:], words.counts())[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + WINDOW <= ends)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),)
    owners, least = np.searchsorted(words.bounds, starts, side="right") - 1, least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (least[1:] != least[:-1])
    begin = np.flatnonzero(new)
    since = np.arange(len(starts)) - np.repeat(begin, np.diff(np.append(begin, len(starts))))
    begin = np.flatnonzero(since % LONGEST_RUN == 0)
    return owners[begin], starts[begin], np.diff(np.append(begin, len(starts))), least[begin]


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        owners, _, _, least = _runs(Words(batch["text"]))
        yield pa.record_batch([batch["doc_id"].take(pa.array(owners)), pa.array(least.view(np.int64))], ["doc_id", "minimiser"])


def _shared_filter(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of the minimisers that occur in more than one document, and the places in it of crowded ones.

    Both have a fixed size at most, whatever the corpus holds.
    """
    seen = rows.select("doc_id", "text").mapInArrow(_minimisers, "doc_id long, minimiser long")
    shared = seen.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    shared = shared.filter("low < high")
    bit = F.col("minimiser").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    one = F.expr("shiftleft(1L, int(minimiser & 63))")
    crowded = F.when(F.col("n") > CROWDED, one).otherwise(F.lit(0).cast("long"))
    cells = shared.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(one).alias("bits"), F.bit_or(crowded).alias("crowded"))
    table = cells.toArrow()

    def bitmap(column: str) -> np.ndarray:
        words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        words[table["cell"].to_numpy()] = table[column].to_numpy()
        return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").view(bool)

    return bitmap("bits"), np.flatnonzero(bitmap("crowded")).astype(U64)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut strings sorted by minimiser into tables of about a chunk's text, each with all strings of its minimisers."""
    waiting: list[pa.RecordBatch] = []  # strings of one minimiser, of which more may come
    for batch in in_chunks(batches, "packed"):
        minimisers = batch["minimiser"].to_numpy()
        if not len(minimisers):
            continue
        last = int(np.searchsorted(minimisers, minimisers[-1]))
        if last or (waiting and waiting[0]["minimiser"][0].as_py() != minimisers[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For strings sorted by minimiser, with all of each one: the least document of every window of each string."""
    for table in _whole_buckets(batches):
        yield _first_in_buckets(table)


def _first_in_buckets(table: pa.Table) -> pa.RecordBatch:
    words = Words(table["packed"].combine_chunks())
    one, at = words.windows(WINDOW)
    two, _ = words.windows(WINDOW, step=BYTE_STEP ^ WORD_STEP | 1)
    owners = np.searchsorted(words.bounds, at, side="right") - 1
    documents = table["low"].to_numpy()[owners]
    order = np.lexsort((documents, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    begin = np.flatnonzero(new)
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(documents[order][begin], np.diff(np.append(begin, len(order))))
    bounds = np.searchsorted(owners, np.arange(table.num_rows + 1)).astype(np.int32)
    return pa.record_batch(
        [table["digest"].combine_chunks(), pa.ListArray.from_arrays(pa.array(bounds), pa.array(first))], ["digest", "firsts"]
    )


def _string_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each string by two hashes, a chunk of strings at a time."""
    for batch in in_chunks(batches, "packed"):
        words = Words(batch["packed"])
        one, at = words.windows(WINDOW)
        two, _ = words.windows(WINDOW, step=BYTE_STEP ^ WORD_STEP | 1)
        owners = np.searchsorted(words.bounds, at, side="right") - 1
        place = pa.array((at - words.bounds[owners]).astype(np.int32))
        hashes = [pa.array(x.view(np.int64)) for x in (one, two)]
        rows = pa.array(owners)
        yield pa.record_batch([batch["digest"].take(rows), place, *hashes, batch["low"].take(rows)], ["digest", "at", "one", "two", "low"])


def _first_documents_of_crowded(strings: DataFrame) -> DataFrame:
    """What ``_first_documents`` finds, for strings that no task could hold together."""
    windows = strings.select("digest", "packed", "low").mapInArrow(_string_windows, f"{DIGEST}, at int, one long, two long, low long")
    least = windows.groupBy("one", "two").agg(F.min("low").alias("first"), F.max("low").alias("last")).filter("first < last")
    found = windows.join(stage(least.drop("last"), "crowded_windows"), ["one", "two"], "left")
    in_order = F.sort_array(F.collect_list(F.struct("at", F.coalesce("first", "low").alias("first"))))  # a string has few windows
    return found.groupBy("digest").agg(in_order.alias("windows")).select("digest", F.col("windows.first").alias("firsts"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        out = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            words = (text or "").encode().split()
            kept = words
            if spans:
                change = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    change[span["begin"]] += 1
                    change[span["end"]] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = [pa.array(column) for column in zip(*out, strict=True)]
        yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row; ``kept`` has the remaining words joined by one space.

    A word goes when some window of 50 words over it also starts in a document
    with a smaller id, judged on the texts as they came. A null text has no
    words. Rows with a null id are kept whole and remove nothing, as do rows
    that repeat an id among themselves. Texts of under 50 words stay whole.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    named = rows.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    shared, crowded = _shared_filter(named)
    bitmap, crowds = (docs.sparkSession.sparkContext.broadcast(x) for x in (shared, crowded))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            words = Words(batch["text"])
            owners, starts, count, least = _runs(words)
            keep = bitmap.value[least & U64((1 << FILTER_BITS) - 1)]
            owners, starts, count, least = owners[keep], starts[keep], count[keep], least[keep]
            last = starts + count + WINDOW - 2
            data, stops = words.data.tobytes(), words.ends()
            packed = [data[a:b] for a, b in zip(words.starts[starts], stops[last], strict=True)]
            yield pa.record_batch(
                [
                    batch["doc_id"].take(pa.array(owners)),
                    batch["mark"].take(pa.array(owners)),
                    pa.array((starts - words.bounds[owners]).astype(np.int32)),
                    pa.array(least.view(np.int64)),
                    pa.array(np.isin(least & U64((1 << FILTER_BITS) - 1), crowds.value)),
                    pa.array(packed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "mark", "first", "minimiser", "crowded", "packed"],
            )

    marked = named.withColumn("mark", F.xxhash64("text"))
    digest = F.struct(F.xxhash64("packed").alias("a"), F.xxhash64(F.lit(1), "packed").alias("b"))
    runs = stage(marked.mapInArrow(pack, RUNS).withColumn("digest", digest), "passages")
    # Copies of a string collapse before they travel, so a passage that a third of all documents share is one row.
    strings = runs.groupBy("minimiser", "crowded", "digest", "packed").agg(F.min("doc_id").alias("low"))
    # Sorted, a partition's buckets are searched a few at a time, so that a task's memory does not grow with its partition.
    buckets = strings.filter("NOT crowded").repartition("minimiser").sortWithinPartitions("minimiser")
    firsts = buckets.mapInArrow(_first_documents, f"{DIGEST}, firsts array<long>")
    if len(crowded):
        firsts = firsts.union(_first_documents_of_crowded(strings.filter("crowded")))
    placed = runs.select("doc_id", "mark", "first", "digest").join(firsts, "digest")
    windows = F.filter(
        F.transform("firsts", lambda low, i: F.when(low < F.col("doc_id"), F.col("first") + i)), lambda at: at.isNotNull()
    )
    # A string's covered windows are consecutive far more often than not, so they are kept as few spans.
    found = placed.withColumn("at", windows).filter(F.size("at") > 0)
    opens = F.filter("at", lambda x, i: (i == 0) | (F.get("at", i - 1) != x - 1))
    closes = F.filter("at", lambda x, i: F.get("at", i + 1).isNull() | (F.get("at", i + 1) != x + 1))
    spans = F.zip_with(opens, closes, lambda a, b: F.struct(a.alias("begin"), (b + WINDOW).alias("end")))
    of_rows = found.select("doc_id", "mark", F.explode(spans).alias("span")).groupBy("doc_id", "mark")
    covered = of_rows.agg(F.collect_set("span").alias("spans"))  # at most a document's own words
    texts = rows.withColumn("mark", F.xxhash64("text")).join(covered, ["doc_id", "mark"], "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string")
