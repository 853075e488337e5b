"""Next steps, load at one moment, redundant files, stored reports and pseudonyms."""

import hashlib
import hmac
import os

import pytest

from tests.compare import same_rows
from weblens.operators.redundant_files import redundant_upload_files
from weblens.operators.visits import page_transitions, peak_concurrency_hourly
from weblens.plans import ingest, storage, visits
from weblens.sources.tables import read_request_log, table_path

JOBS = [
    (visits.page_transitions, visits.PAGE_TRANSITIONS_SQL),
    (visits.peak_concurrency_hourly, visits.PEAK_CONCURRENCY_HOURLY_SQL),
    (ingest.redundant_upload_files, ingest.REDUNDANT_UPLOAD_FILES_SQL),
    (storage.report_cache_from_rollup, storage.REPORT_CACHE_FROM_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert same_rows(job(spark, path), path, sql) > 0


def test_visits_across_ranges(spark):
    """One made-up client sends every request, so its visits span all ranges."""
    rows = [(i, "c", None, "s", [None, "/a", "/b"][i % 3], 60_000.0, i // 50 * 7200 + i % 50) for i in range(1000)]
    logs = spark.createDataFrame(rows, "id long, client string, agent string, server string, request string, duration double, t int")
    logs = logs.selectExpr("*", "timestamp_ntz'2024-01-01 00:30:00' + make_dt_interval(0, 0, 0, t) AS ts")
    moves = {(row.request, row.next_request): row.moves for row in page_transitions(logs.repartition(3)).collect()}
    expected = {}
    for visit in range(20):
        steps = [f"/{' ab'[i % 3]}" for i in range(50 * visit, 50 * visit + 50) if i % 3]
        for pair in zip(steps, [*steps[1:], None]):
            expected[pair] = expected.get(pair, 0) + 1
    assert moves == expected
    peaks = peak_concurrency_hourly(logs).collect()
    assert len(peaks) == 20 and {(row.started, row.peak) for row in peaks} == {(50, 50)}


@pytest.mark.parametrize("chunk", [2, 1 << 17])
def test_redundant_files(spark, chunk):
    """Made-up logs: copies, one that grew, one that only ends alike, and one of another type."""
    texts = {"a": "xyz", "b": "xyz", "c": "xyzw", "d": "xyzw", "e": "yz", "f": "xzy", "g": "xyzwv", "h": "q"}
    lines = [(file, 3 * i + 1, line) for file, text in texts.items() for i, line in enumerate(text)]
    uploads = [(file, 1, f"2024-01-01 00:00:0{9 - i}", "text/html" if file == "g" else "text/plain") for i, file in enumerate(texts)]
    found = redundant_upload_files(
        spark.createDataFrame(lines, "file string, line_no long, line string"),
        spark.createDataFrame(uploads, "file string, upload_id long, uploaded_at string, mime_type string"), chunk,
    )
    assert sorted(map(tuple, found.collect())) == [("a", 3, "d", 1), ("b", 3, "d", 1), ("c", 4, "d", 0)]


def test_reports_end_with_the_table(spark, sf_small):
    storage.report_cache_from_rollup(spark, sf_small)
    store = storage.current_rollup(spark, sf_small)
    assert store.read_reports().count() > 0
    store.replace(store.read().limit(5))
    with pytest.raises(FileNotFoundError):
        store.read_reports()
    storage._rolled_up.clear()


def test_pseudonyms(spark, odd_dir):
    key = b"made up for this test"
    before = {row.id: row for row in read_request_log(spark, table_path(odd_dir, "request_log")).collect()}
    after = {row.id: row for row in storage.pseudonymise_log_table(spark, odd_dir, key).collect()}
    assert after.keys() == before.keys()
    for i, row in after.items():
        for column in row.asDict():
            old = before[i][column]
            if column in ("client", "user") and old not in (None, "-"):
                assert row[column] == hmac.new(key, f"{column}:{old}".encode(), hashlib.sha256).hexdigest()
            else:
                assert row[column] == old
    other = storage.pseudonymise_log_table(spark, odd_dir, b"x" * 100).where("client NOT IN ('-')").select("client").distinct()
    assert not {row.client for row in other.collect()} & {row.client for row in after.values()}
