"""Token counts of documents, kept in a cache of content digests.

Counting tokens costs far more than hashing a text. The cache maps the digest
of a text to its count, in one folder per tokenizer digest, so that a new
vocabulary or library version never meets old counts. Only texts that the cache
lacks are encoded, each distinct one once, and their counts are appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.staging import stage
from weblens.llm.tokens import encoder, tokenizer_digest
from weblens.llm.words import in_chunks

CACHE_ROWS = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame, cache: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``cache`` is a folder that all executors reach; it is created when missing.
    Content is normalised only where that cannot change a count: a null text
    counts as the empty text, which has no tokens. Repeated rows and null ids
    are kept, each with its count. Other columns are ignored.
    """
    spark = docs.sparkSession
    content = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = stage(content.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "digests")
    known = f"{cache}/{tokenizer_digest(tokenizer)}"
    spark.createDataFrame([], CACHE_ROWS).write.mode("append").parquet(known)
    stored = spark.read.schema(CACHE_ROWS).parquet(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            ids = encoder(tokenizer).encode(batch["text"].to_pylist())
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            yield pa.record_batch([batch["digest"], pa.array(counts)], ["digest", "n_tokens"])

    # One row stands for each new text, so copies of it cost nothing however many there are.
    first = keys.join(stored, "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    chosen = (content["digest"] == first["digest"]) & content["doc_id"].eqNullSafe(first["first_id"])
    misses = content.join(first, chosen, "left_semi").select("digest", "text")
    misses.mapInArrow(count, CACHE_ROWS).write.mode("append").parquet(known)

    counts = spark.read.schema(CACHE_ROWS).parquet(known).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
