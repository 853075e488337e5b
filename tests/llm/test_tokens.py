"""Token files and counts against the tokenizer library's own whole-text results."""

from __future__ import annotations

import random
import struct
import zlib
from types import SimpleNamespace

import pytest

from weblens.llm.token_counts import CACHE_ROWS, count_tokens
from weblens.llm.token_files import id_checksums, read_token_files, write_token_files
from weblens.llm.tokens import Encoder, tokenizer_digest


@pytest.fixture(scope="module")
def whole(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_whole_texts(tokenizer, whole):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "B", "'s", "1", ".", "　", "<|endoftext|>", "é", "\t", "\x1c", "\0"]
    samples = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    encoder = Encoder(tokenizer, remembered=50)
    for begin in range(0, len(samples), 500):
        batch = samples[begin : begin + 500]
        assert encoder.encode(batch) == [struct.pack(f"<{len(ids)}I", *ids) for ids in map(whole, batch)]


def test_every_character_splits_words_as_in_whole_texts(tokenizer, whole):
    characters = [chr(x) for x in range(1, 0x20000, 3) if not 0xD800 <= x < 0xE000]
    samples = [f"a{x}b {x}{x} {x}1 '{x}s" for x in characters]
    assert Encoder(tokenizer).encode(samples) == [struct.pack(f"<{len(ids)}I", *ids) for ids in map(whole, samples)]


def test_a_known_word_is_not_encoded_again_beside_punctuation(tokenizer, whole):
    encoder = Encoder(tokenizer)
    encoder.encode(["some words"])
    model, asked = encoder.model, []
    encoder.model = SimpleNamespace(tokenize=lambda word: asked.append(word) or model.tokenize(word))
    text = "some words, words. words"
    ids = whole(text)
    assert encoder.encode([text]) == [struct.pack(f"<{len(ids)}I", *ids)]
    assert asked == [",", "."]


def test_files_hold_every_id_in_document_order(spark, documents, texts, tokenizer, whole, tmp_path):
    write_token_files(documents.repartition(5, "text"), str(tmp_path / "files"), tokenizer, end_id=2)
    files = read_token_files(spark, str(tmp_path / "files"))
    found = {row.doc_id: row for row in files.collect()}
    sums = {row.doc_id: row.ids_crc32 for row in id_checksums(files).collect()}
    start = 0
    for doc_id, text in enumerate(texts):
        ids = [*whole(text), 2]
        assert found[doc_id].ids == ids
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        assert sums[doc_id] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert "doc_id" in files.filter("doc_id = 3")._jdf.queryExecution().toString().split("PushedFilters")[1]


def test_files_of_no_and_of_nameless_documents(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, str(tmp_path / "none"), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    rows = spark.createDataFrame([(None, "b"), (None, None), (4, "a"), (4, "a")], "doc_id long, text string")
    write_token_files(rows, str(tmp_path / "odd"), tokenizer, 2)
    found = read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [(row.doc_id, row.start, row.n_tokens) for row in found] == [(None, 0, 1), (None, 1, 2), (4, 3, 2), (4, 5, 2)]


def test_counts_come_from_the_cache_when_it_has_them(spark, documents, texts, tokenizer, whole, tmp_path):
    cache = str(tmp_path / "cache")
    expected = {i: (len((text or "").encode()), len(whole(text))) for i, text in enumerate(texts)}
    for _ in range(2):
        counts = count_tokens(documents, cache, tokenizer).collect()
        assert {row.doc_id: (row.n_bytes, row.n_tokens) for row in counts} == expected
        stored = spark.read.schema(CACHE_ROWS).parquet(f"{cache}/{tokenizer_digest(tokenizer)}")
        assert stored.count() == len({text or "" for text in texts})


def test_counts_of_no_and_of_nameless_documents(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, str(tmp_path / "none"), tokenizer).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    counts = count_tokens(rows, str(tmp_path / "odd"), tokenizer).collect()
    assert sorted((row.doc_id or 0, row.n_tokens) for row in counts) == [(0, 0), (0, 2), (0, 2), (1, 2)]
