"""Loading log files that have no upload records."""

import os

import pytest

from tests.compare import same_rows
from weblens.plans import ingest as P
from weblens.plans.store import LogStore
from weblens.session import fresh_dir
from weblens.sources.text_logs import content_types, uploads_for_files

FIELDS = "#Fields: date time cs-uri-stem sc-status"
# Invented files: some only look like logs.
FILES = {
    "a.log": [FIELDS, "2024-01-01 10:00:00 /a 200"],
    "b.html": ["", " \t<!DOCTYPE HTML PUBLIC>", FIELDS, "2024-01-01 10:00:00 /b 200"],
    "c.log": ["2024-01-01 10:00:01 /c 200", "<html> is fine here"],
    "d.bin": [FIELDS.replace("time", ""), "x" * 5, "late \x02 byte"],
    "e.log": ["", "2024-01-01 10:00:02 /e 404\r"],
    "f.htm": ["﻿<HTML>"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert same_rows(P.load_raw_log_files(spark, path), path, P.LOAD_RAW_LOG_FILES_SQL) > 0


def test_content_decides_whatever_the_splits(spark):
    rows = [(file, i, line) for file, lines in FILES.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    expected = {"a.log": "text/plain", "b.html": "text/html", "c.log": "text/plain", "e.log": "text/plain"}
    expected |= {"d.bin": "application/octet-stream", "f.htm": "text/html"}
    for partitions in (1, 9):
        assert {row.file: row.mime_type for row in content_types(lines.repartition(partitions)).collect()} == expected

    store = LogStore(spark, fresh_dir(spark, "raw-test"))
    P.load_into(store, lines, uploads_for_files(spark, lines), keep_source=True)
    loaded = store.read(P.SOURCE_SCHEMA).orderBy("id").select("id", "file", "line_no", "request").collect()
    # The layout of a.log carries on over the rejected files.
    assert [tuple(row) for row in loaded] == [(1, "a.log", 2, "/a"), (2, "c.log", 1, "/c"), (3, "c.log", 2, "fine"), (4, "e.log", 2, "/e")]
    accepted = {row.file: (row.accepted, row.rows) for row in store.read_manifest().collect()}
    assert accepted == {"a.log": (True, 1), "b.html": (False, 0), "c.log": (True, 2), "d.bin": (False, 0), "e.log": (True, 1), "f.htm": (False, 0)}


def test_no_staged_table_is_left(spark):
    lines = spark.createDataFrame([("a", 1, FIELDS), ("a", 2, "2024-01-01 10:00:00 /a 200")], "file string, line_no long, line string")
    store = LogStore(spark, fresh_dir(spark, "raw-test"))
    staging = os.path.dirname(os.path.dirname(fresh_dir(spark, "staging/records")))
    folders = lambda: {os.path.join(a, x) for a, b, _ in os.walk(staging) for x in b if len(x) == 32}
    before = folders()
    P.load_into(store, lines, uploads_for_files(spark, lines))
    assert folders() == before
