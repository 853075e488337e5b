"""Benchmark leaks and repeated passages against brute force over small rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from weblens.llm import decontamination, substrings
from weblens.llm.decontamination import drop_leaks, find_leaks
from weblens.llm.substrings import remove_repeated_passages


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    return lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_exact_containment(spark, prose):
    items = [" ".join(prose(n)) for n in (5, 6, 9, 20, 33, 64, 90)] + ["too short", None, ""]
    texts = [None, "", "one", " ".join(prose(40))]
    for k, item in enumerate(items[:7]):
        around = prose(3000 if k % 2 else 30)
        texts.append(" ".join([*around[: 7 * k], item.upper(), *around[7 * k :]]))
        broken = item.split()
        broken[len(broken) // 2] = "changed"
        texts.append(" ".join([*around, *broken]))
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.75 * len(shingles(item))
    }
    assert {(row.doc_id, row.item_id) for row in find_leaks(docs, bench).collect()} == expected
    clean = {row.doc_id for row in drop_leaks(docs, bench).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in expected}
    assert find_leaks(docs, bench.limit(0)).count() == 0 and find_leaks(docs.limit(0), bench).count() == 0


def removed(rows):
    """Words left of each (id, text) by comparing all windows."""
    first = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            if doc_id is not None:
                first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, words in split:
        covered = set()
        for i in range(len(words) - 49):
            if doc_id is not None and first[tuple(words[i : i + 50])] < doc_id:
                covered.update(range(i, i + 50))
        yield doc_id, len(words), len(covered), " ".join(w.decode() for i, w in enumerate(words) if i not in covered)


def test_repeated_passages_match_brute_force(spark, prose, texts):
    shared, long = prose(60), prose(400)
    rows = list(enumerate(texts))
    for k in range(12):
        own = prose(80)
        rows.append((100 + k, "\n".join([*own[: 5 * k], *shared[k % 9 :], *own[5 * k :]])))
    rows += [(200, " ".join(long)), (150, " ".join(long[100:349])), (201, " ".join(long[:49])), (202, " ".join(long[:50]))]
    rows += [(203, "a " * 900), (204, "a " * 700), (205, " ".join(long + long)), (205, " ".join(long)), (None, " ".join(long))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = [tuple(row) for row in remove_repeated_passages(docs).collect()]
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(found, key=key) == sorted(removed(rows), key=key)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_no_task_holds_all_strings_around_a_common_footer(spark, prose, monkeypatch):
    """Footers too short to be removed, and longer ones, each time with other words around them."""
    short, long = prose(35), prose(70)
    rows = [(i, " ".join([*prose(60), *(long if i % 5 == 0 else short), *prose(60)])) for i in range(80)]
    search = substrings._first_documents

    def few_strings(batches):
        batches = list(batches)
        if sum(batch.num_rows for batch in batches) > 40:
            raise MemoryError("too many strings in one task")
        yield from search(batches)

    monkeypatch.setattr(substrings, "_first_documents", few_strings)
    monkeypatch.setattr(substrings, "CROWDED", 8, raising=False)
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(removed(rows))
    assert any(row.n_removed for row in found)


def test_a_task_searches_few_buckets_at_a_time(prose, monkeypatch):
    """Sorted strings of many minimisers, some with more strings than one batch holds."""
    texts = [" ".join(prose(55)) for _ in range(40)]
    rows = [(m, texts[m], 10 * m + k) for m in range(40) for k in range(30 if m % 7 == 0 else 2)]
    digests = [{"a": m, "b": low} for m, _, low in rows]
    table = pa.table({
        "minimiser": [m for m, _, _ in rows], "packed": [text for _, text, _ in rows],
        "digest": pa.array(digests, pa.struct([("a", pa.int64()), ("b", pa.int64())])), "low": [low for _, _, low in rows],
    })
    whole, held = substrings.Words, []

    def words(packed):
        held.append(len(packed))
        return whole(packed)

    monkeypatch.setattr(substrings, "Words", words)
    monkeypatch.setattr(substrings.in_chunks, "__defaults__", (2000,))
    found = pa.Table.from_batches(list(substrings._first_documents(iter(table.to_batches(max_chunksize=9)))))
    assert found["digest"].to_pylist() == digests
    assert found["firsts"].to_pylist() == [[10 * m] * 6 for m, _, _ in rows]
    assert sum(held) == len(rows) and max(held) < 45


@pytest.mark.parametrize("span", [64, 1 << 15])
def test_leaks_in_long_texts_do_not_depend_on_the_stretches(prose, monkeypatch, span):
    """Made-up items at many places of one text, some across the ends of stretches."""
    monkeypatch.setattr(decontamination, "SPAN", span)
    items = [prose(8 + k) for k in range(50)]
    text = " ".join(word for k, item in enumerate(items) for word in [*prose(5 + 3 * k), *item])
    index = decontamination.ItemIndex([" ".join(item) for item in items])
    assert {item for _, item, _ in index.search(pa.array([text]))} == set(range(50))
