"""Stages of the corpus pipeline, each on a table that the stage before it could have written."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture
def stored(spark, tmp_path):
    """Writes a table and reads it back, as the pipeline does between its stages."""

    def store(table, name):
        table.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    return store


def test_token_files_keep_the_training_order(spark, documents, tokenizer, stored, monkeypatch, tmp_path):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer.rpartition("/")[0])
    docs = stored(documents.filter("doc_id < 75"), "documents")
    mixed = stored(corpus_pipeline.mix_by_curriculum(spark, docs, str(tmp_path)), "mixed")
    wanted = [row.doc_id for row in mixed.orderBy("position", "doc_id").collect()]
    assert len(set(wanted)) < len(wanted) and wanted != sorted(wanted)
    tokens = corpus_pipeline.write_tokens(spark, mixed, str(tmp_path))
    assert [row.doc_id for row in tokens.orderBy("start").collect()] == wanted


def test_one_row_stays_of_each_group_whatever_the_ids(spark, stored, tmp_path):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(7, a), (3, a), (3, a), (None, a + " end"), (None, b), (None, b), (5, c), (5, "other words"), (None, None), (None, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "documents")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()
    wanted = [(3, a), (None, b), (5, c), (5, "other words"), (None, None), (None, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(wanted, key=str)
