"""Prepare a text corpus for language-model training, from raw documents to token files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.decontamination import drop_leaks
from weblens.llm.jaccard import jaccard_components
from weblens.llm.mixing import in_training_order, mix_sources, word_count
from weblens.llm.quality import keep_good_documents
from weblens.llm.queries import END_OF_DOCUMENT, curriculum_schedule
from weblens.llm.staging import number_rows, scratch_path
from weblens.llm.token_files import id_checksums, read_token_files, write_token_files
from weblens.llm.tokens import default_tokenizer


def keep_good_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the least id, or any if none has an id.

    Rows are told apart by their place in the table, as ids may be missing or repeated.
    """
    rows = number_rows(docs, "row_number")
    groups = jaccard_components(rows, id_column="row_number").select(F.col("doc_id").alias("row_number"), "component_id")
    choice = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))["row_number"]
    first = rows.select("row_number", "doc_id").join(groups, "row_number").groupBy("component_id").agg(choice.alias("row_number"))
    return rows.join(first, "row_number", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents as the source weights ask; a copy taken in part stays whole.

    ``position`` is the moment at which training reads a copy, and the table's order.
    """
    mixed = mix_sources(docs, curriculum_schedule(docs), word_count("text"), order=F.xxhash64("doc_id", "text"))
    return in_training_order(mixed).select(*[f"document.{name}" for name in docs.columns if name != "position"], "position")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files in training order and report each document's place, length and checksum in them."""
    path = scratch_path(spark, "corpus_tokens")
    write_token_files(docs, path, default_tokenizer(), END_OF_DOCUMENT, order_column="position")
    return id_checksums(read_token_files(spark, path))


STAGES = [
    ("quality rules", keep_good_prose),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_curriculum),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the table that the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
