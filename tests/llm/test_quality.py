"""Quality measures against a plain count of every text."""

from __future__ import annotations

import re
from collections import Counter

from weblens.llm.quality import Rule, keep_good_documents, score_documents

SPACE = "\x20\x09-\x0d"


def measure(text: str | None) -> tuple[int, ...]:
    words = re.findall(f"[^{SPACE}]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(f"[^{SPACE}]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_counts(documents, texts):
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    rows = score_documents(documents).select("document.doc_id", *names, "base_failed", "kept").collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = measure(texts[row.doc_id])
        assert tuple(row[name] for name in names) == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.kept and row.base_failed)


def test_rules_are_thresholds(spark):
    # Made-up texts: one plain, one shouted, one mostly symbols.
    plain = "the cat sat on a mat and it was happy to be there with all of its friends that day"
    rows = [(1, plain), (2, plain.upper()), (3, " ".join(f"{w} #|" for w in plain.split()))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(row) for row in keep_good_documents(docs).collect()] == [(1, plain)]
    assert keep_good_documents(docs, [Rule("n_words", most=5)]).count() == 0
    assert score_documents(docs.limit(0)).count() == 0
