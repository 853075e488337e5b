"""Indexed term search against LIKE on every pair of term and text."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from weblens.operators.search_index import match_terms, required_sequences
from weblens.plans import requests as P


def contains(term, text):
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term)
    return re.search(pattern, text, re.DOTALL) is not None


def test_matches_every_pair(spark):
    """Terms and texts are made up, with wildcards, backslashes, short, wide and repeated characters."""
    rng = random.Random(2)
    letters = ["a", "b", "é", "/", "\\", "-", "😀", "ß", "c"]
    texts = {"".join(rng.choices(letters, k=rng.randrange(0, 12))) for _ in range(300)} | {"", "a\nb", "100%", "x_y"}
    terms = {"".join(rng.choices([*letters, "%", "_"], k=rng.randrange(1, 6))) for _ in range(150)} | {"%", "_", "____", "%_%", "zzz", "\\"}
    found = match_terms(
        spark.createDataFrame([(x,) for x in terms], "term string"), spark.createDataFrame([(x,) for x in texts], "text string")
    )
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in terms for b in texts if contains(a, b))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_overview_answers(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    answers = P.answer_overview_requests(spark, path)
    assert "NestedLoop" not in answers._jdf.queryExecution().executedPlan().toString()
    same_rows(answers, path, P.ANSWER_OVERVIEW_REQUESTS_SQL)


def test_terms_are_looked_up_under_their_longest_sequences(spark):
    terms = {"cart": {"car", "art"}, "a%bc_d": {"bc"}, "%_": {""}, "_é": {"é"}}
    rows = spark.createDataFrame([(x,) for x in terms], "term string").select("term", required_sequences(F.col("term"))).collect()
    assert {term: set(found) for term, found in rows} == terms
