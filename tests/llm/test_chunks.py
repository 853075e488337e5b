"""Chunked encoding against the library's own encoding of each whole text."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from weblens.llm import chunks
from weblens.llm.chunks import ChunkEncoder, chunk_texts, round_trip
from weblens.llm.tokens import Encoder

# Made-up texts in which cuts fall at awkward places.
AWKWARD = [
    "x" * 9000,
    " " * 5000 + "end",
    "中文没有空格" * 900,
    ("don't  stop\t now\n\n" * 300) + "<|endoftext|>" * 200,
    "a b 　c \x1c d\x00e " * 400,
    "😀" * 2000 + " tail",
]


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "AVERAGE", 24)
    monkeypatch.setattr(chunks, "LEAST", 4)
    monkeypatch.setattr(chunks, "SLICE", 1000)


def test_ids_and_texts_match_the_library(spark, documents, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    found = {row["doc_id"]: row for row in round_trip(documents, tokenizer).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert round_trip(documents.limit(0), tokenizer).count() == 0


def test_every_join_is_repaired(texts, tokenizer, small_chunks):
    library = Tokenizer.from_file(tokenizer)
    rng = random.Random(3)
    mixed = ["".join(rng.choices([" ", "  ", "\n", "é", "ab", "'s", "1", "<|endoftext|>", "zu", "."], k=400)) for _ in range(30)]
    column = pa.array([*texts, *AWKWARD, *mixed])
    encoder = ChunkEncoder(Encoder(tokenizer), remembered=2000)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(column.to_pylist(), encoder.encode(column), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_chunks_join_to_the_text_and_follow_its_content(small_chunks):
    rng = random.Random(1)
    shared = " ".join(rng.choices(["some", "words", "à", "of", "a", "passage"], k=500))
    split = chunk_texts(pa.array([*AWKWARD, None, "new start " + shared, "another, longer start " + shared]))
    assert ["".join(x) for x in split[:-3]] == AWKWARD and split[-3] == []
    assert len(set(split[-1]) & set(split[-2])) > 0.8 * len(set(split[-1]))


def test_other_vocabularies_are_encoded_whole(spark, tokenizer):
    path = tokenizer.replace("byte_bpe_50k", "word_bpe_49k")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(1, "Some Words here"), (2, None)], "doc_id long, text string")
    found = {row["doc_id"]: (row["ids"], row["decoded"]) for row in round_trip(docs, path).collect()}
    ids = library.encode("Some Words here", add_special_tokens=False).ids
    assert found == {1: (ids, library.decode(ids, skip_special_tokens=False)), 2: ([], "")}


def test_digests_of_a_folder(spark, documents, texts, tokenizer, tmp_path):
    from weblens.llm.queries import token_round_trip

    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in token_round_trip(spark, str(tmp_path)).collect()}
    library = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        listed = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(ids), listed, hashlib.sha256((text or "").encode()).hexdigest())
