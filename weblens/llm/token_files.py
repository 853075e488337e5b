"""Token ids of documents in ORC files that many tasks can read at once.

Documents are range-partitioned and sorted by id, so every file, stripe and row
group covers a narrow span of ids. ORC keeps integers run-length encoded, with
minima and maxima per row group and a Bloom filter on the ids: a reader asking
for a few documents skips all other stripes by metadata alone. Files for training
may have the order in which a run reads them instead; the Bloom filter still helps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.tokens import encoder
from weblens.llm.words import in_chunks

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
TOKEN_ROWS = "part int, doc_id long, offset long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    order_column: str | None = None,
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of ``order_column``.

    Without an ``order_column``, and where its values are equal, documents are
    ordered by id. A null text counts as empty and gives the end id alone. Rows
    with equal ids are kept and ordered by text; nulls come first. An empty
    table gives an empty set of files. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in in_chunks(batches, "text"):
            texts = [text or "" for text in batch["text"].to_pylist()]
            ids = [found + end for found in encoder(tokenizer).encode(texts)]
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.record_batch(
                {
                    "part": pa.array(np.full(len(ids), part, dtype=np.int32)),
                    "doc_id": batch["doc_id"],
                    "offset": pa.array(offset + bounds[:-1]),
                    "n_tokens": pa.array(lengths),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values),
                }
            )
            offset += int(bounds[-1])

    place = F.col(order_column or id_column).alias("place")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), place)
    order = ["place", "doc_id"] if order_column else ["doc_id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").select("doc_id", "text")
    ordered.mapInArrow(encode, TOKEN_ROWS).write.format("orc").options(**ORC_OPTIONS).save(f"{path}/tokens")
    parts = docs.sparkSession.read.schema(TOKEN_ROWS).orc(f"{path}/tokens").groupBy("part")
    totals = parts.agg(F.sum("n_tokens").alias("n_tokens"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per written part
    starts = totals.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    starts.write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` per document; ``start`` counts the ids of all documents before it.

    Filters on ``doc_id`` reach the files' statistics and Bloom filters.
    """
    tokens = spark.read.schema(TOKEN_ROWS).orc(f"{path}/tokens")
    parts = spark.read.schema("part int, start long").orc(f"{path}/parts")
    # One row per written part, whatever the documents hold, so the copy sent to executors stays small.
    rows = tokens.join(F.broadcast(parts), "part")
    return rows.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            data = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<u4").view(np.uint8)
            at = ids.offsets.to_numpy().astype(np.int64) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.record_batch([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = tokens.select("doc_id", "start", "n_tokens", "ids")
    return columns.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
