"""Named jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.chat import repair_conversations
from weblens.llm.chunks import round_trip
from weblens.llm.decontamination import find_leaks
from weblens.llm.jaccard import jaccard_components
from weblens.llm.lines import remove_repeated_lines
from weblens.llm.mixing import mix_sources, word_count
from weblens.llm.quality import score_documents
from weblens.llm.staging import scratch_path, stage
from weblens.llm.substrings import remove_repeated_passages
from weblens.llm.token_counts import count_tokens
from weblens.llm.token_files import id_checksums, read_token_files, write_token_files
from weblens.llm.tokens import default_tokenizer

END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and report each document's place, length and checksum from them."""
    path = scratch_path(spark, "token_files")
    write_token_files(_documents(spark, folder), path, default_tokenizer(), END_OF_DOCUMENT)
    return id_checksums(read_token_files(spark, path))


def token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of a small model.

    Name a ``cache`` folder to keep the counts, so that later runs encode only
    texts that no earlier one has met; without one, every run starts anew.
    """
    counts = count_tokens(_documents(spark, folder), cache or scratch_path(spark, "token_cache"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return round_trip(_documents(spark, folder), default_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document's text and say which documents the quality rules keep."""
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    return score_documents(_documents(spark, folder)).select("document.doc_id", *columns)


def curriculum_schedule(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 for the sources in turn: the first kind fades in, the second stays, the third fades out."""
    knots = F.array(
        *[
            F.array(*[F.struct(F.lit(float(time)).alias("time"), F.lit(float(weight)).alias("weight")) for time, weight in shape])
            for shape in (((0, 2.5), (1, 7.5)), ((0, 2), (1, 2)), ((0, 1.5), (1, 0.5)))
        ]
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    return docs.select("source").distinct().select("source", F.get(knots, (place - 1) % 3).alias("knots"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by the curriculum and report how many words the mix takes of each, in training order."""
    docs = _documents(spark, folder)
    # Only ids, sources and sizes travel; the hash of the text keeps the order independent of row order.
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("mark"))
    rows = stage(rows, "document_sizes")
    mixed = mix_sources(rows, curriculum_schedule(rows), F.col("size"), order=F.col("mark"))
    first = F.get("placements", 0)["position"]
    result = mixed.select("document.doc_id", "size", "source_size", "target", "taken", first.alias("position"))
    return result.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document, with the number of shingles they share."""
    return find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat long passages of earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_components(_documents(spark, folder))


def chat_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with a legal order of roles, rendered for chat training."""
    return repair_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document repeat earlier runs of three lines, and a digest of the rest."""
    kept = remove_repeated_lines(_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
