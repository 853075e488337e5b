"""Rows that the tests of this folder build themselves."""

from __future__ import annotations

import os
import random

import pytest

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "no break and  two  spaces\r\n\r\n",
    "A b C d e f\x0bg\x0ch",
    "same words again " * 30,
    "# * | < > & % $ symbols",
    "<|endoftext|> inside <|endoftext|>",
    "é à ß ñ 中文 😀 " * 5,
]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: odd cases, random prose, repeated rows and one very long text."""
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("the", "on", "Re", "ti", "und", "é") for b in ("", "a", "ing", "x.", "o,", "m\n")]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(60)]
    return [*ODD_TEXTS, *prose, *prose[:5], " ".join(rng.choices(vocabulary, k=30_000))]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with columns whose names clash with the operators' own."""
    rows = [(i, text, [None, "a", "b", "B"][i % 4], 1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, n_words string")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
