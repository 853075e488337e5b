"""Streaming jobs: several micro-batches, a stop and a restart, against the batch results."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import same_rows
from weblens.operators import ingest as I
from weblens.operators.rollup import materialize_rollup
from weblens.plans import streams as P
from weblens.schema import STORED_LOG_SCHEMA
from weblens.sources.tables import lines_in, logs_in, uploads_in, with_log_time
from weblens.streaming import alerts, ingest, rollup


def _arrive(folder, tables):
    """Write each table as its own file with increasing modification times (arrival order)."""
    for i, t in enumerate(tables):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_resumes_and_matches_batch(spark, sf_mid, tmp_path):
    lines_t = pq.read_table(os.path.join(sf_mid, "log_lines.parquet"))
    uploads = uploads_in(spark, sf_mid)
    order = [r.file for r in uploads.orderBy("uploaded_at", "file").collect()]
    by_file = lines_t.to_pandas().groupby("file")
    files = [pa.Table.from_pandas(by_file.get_group(f).sort_values("line_no"), preserve_index=False)
             for f in order if f in by_file.groups]
    incoming, root = tmp_path / "in", str(tmp_path / "out")
    incoming.mkdir()
    half = len(files) // 2
    _arrive(incoming, files[:half])
    source = ingest.lines_stream_of(spark, str(incoming), files_per_batch=3)
    ingest.start_ingest_stream(source, uploads, root, root + "/_checkpoint")
    for i, t in enumerate(files[half:], half):
        path = os.path.join(incoming, f"part-{i:05d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    source = ingest.lines_stream_of(spark, str(incoming), files_per_batch=3)
    ingest.start_ingest_stream(source, uploads, root, root + "/_checkpoint")
    got = ingest.read_ingested(spark, root)
    want = I.ingest_with_lineage(lines_in(spark, sf_mid), uploads).select(*got.columns)
    _same(got, want)


def test_rollup_stream_equals_batch_rollup_with_late_rows(spark, sf_mid, tmp_path):
    logs_t = pq.read_table(os.path.join(sf_mid, "request_log.parquet")).sort_by("id")
    n = logs_t.num_rows
    parts = [logs_t.slice(i, 5000) for i in range(0, n, 5000)]
    incoming, root = tmp_path / "in", str(tmp_path / "out")
    incoming.mkdir()
    _arrive(incoming, parts[:3])
    rollup.start_rollup_stream(rollup.log_stream_of(spark, str(incoming)), root, root + "/_checkpoint")
    for i, t in enumerate(parts[3:], 3):
        path = os.path.join(incoming, f"part-{i:05d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    rollup.start_rollup_stream(rollup.log_stream_of(spark, str(incoming)), root, root + "/_checkpoint")
    rollup.start_rollup_stream(rollup.log_stream_of(spark, str(incoming)), root, root + "/_checkpoint")
    _same(rollup.read_rollup(spark, root), materialize_rollup(logs_in(spark, sf_mid)))


def test_rollup_parts_stay_few(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(rollup, "FAN", 3)
    logs = spark.read.schema(STORED_LOG_SCHEMA).parquet(f"{sf_small}/request_log.parquet").limit(400).toArrow()
    root, batches = str(tmp_path), [logs.slice(i * 30, 30) for i in range(14)]
    for i, batch in enumerate(batches):
        rollup.add_batch(spark.createDataFrame(batch, STORED_LOG_SCHEMA), root, i)
    rollup.add_batch(spark.createDataFrame(batches[-1], STORED_LOG_SCHEMA), root, 13)  # replayed after a stop
    assert [part["batches"] for part in rollup.current_state(spark, root)["parts"]] == [9, 3, 1, 1]
    _same(rollup.read_rollup(spark, root), materialize_rollup(with_log_time(spark.createDataFrame(logs, STORED_LOG_SCHEMA))))


def test_alert_stream_keeps_final_counts(spark, tmp_path):
    # Made-up request rows for the test: bursts of 5xx, a late row, NULL paths and unreadable dates.
    schema = STORED_LOG_SCHEMA
    def row(i, date, request, status):
        return (i, date, None, "GET", request, "-", 443, "-", "c", "a", "-", status, 0, "0", 1.0)
    batch1 = [row(i, "2024-02-01 10:00:0%d" % (i % 10), "/a", 500) for i in range(1, 5)]
    batch1 += [row(10, "2024-02-01 10:00:30", None, 503)] * 1 + [row(11, "2024-02-30 10:00:00", "/a", 500)]
    batch2 = [row(20, "2024-02-01 10:00:40", "/a", 502), row(21, "2024-02-01 10:00:41", "/a", 200)]
    batch2 += [row(22 + i, "2024-02-01 10:01:00", None, 500) for i in range(5)]
    batch3 = [row(40, "2024-02-01 10:00:59.5", "/a", 599), row(41, "2024-02-01 10:01:10", None, 404)]
    incoming, root = tmp_path / "in", str(tmp_path / "out")
    incoming.mkdir()
    tables = [spark.createDataFrame(b, schema).toArrow() for b in (batch1, batch2, batch3)]
    _arrive(incoming, tables[:2])
    alerts.start_alert_stream(rollup.log_stream_of(spark, str(incoming)), root, root + "/_checkpoint")
    path = os.path.join(incoming, "part-00002.parquet")
    pq.write_table(tables[2], path)
    os.utime(path, (1_700_000_010, 1_700_000_010))
    alerts.start_alert_stream(rollup.log_stream_of(spark, str(incoming)), root, root + "/_checkpoint")
    got = sorted(tuple(r) for r in alerts.read_alerts(spark, root).collect())
    assert got == [("2024-02-01 10:00", "/a", 6, 7), ("2024-02-01 10:01", None, 5, 6)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_alert_job_matches_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    same_rows(P.stream_error_alerts(spark, folder), folder, P.STREAM_ERROR_ALERTS_SQL)


def test_with_log_time_is_idempotent(spark, sf_mid):
    logs = logs_in(spark, sf_mid)
    assert with_log_time(logs).columns == logs.columns


def test_tables_may_be_folders_of_files(spark, sf_small, tmp_path):
    # Lines arrive in the order of their log files, so their folder keeps them in one part.
    for name, parts in (("request_log", 3), ("log_lines", 1), ("uploads", 2)):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (table.coalesce(1) if parts == 1 else table.repartition(parts)).write.parquet(str(tmp_path / f"{name}.parquet"))
    # Made-up errors for the test, so that there is something to alert on.
    logs = spark.read.schema(STORED_LOG_SCHEMA).parquet(f"{sf_small}/request_log.parquet").limit(6)
    errors = logs.selectExpr("* EXCEPT (date, request, status)", "'2024-02-01 10:00:00' AS date", "'/down' AS request", "500 AS status")
    errors.select(*STORED_LOG_SCHEMA.names).write.mode("append").parquet(str(tmp_path / "request_log.parquet"))
    alerted = P.stream_error_alerts(spark, str(tmp_path)).collect()
    assert [r.errors for r in alerted if r.request == "/down"] == [6]
    _same(P.stream_minute_rollup(spark, str(tmp_path)).select("minute", "request", "hits"),
          materialize_rollup(logs_in(spark, str(tmp_path))).select("minute", "request", "hits"))
    assert P.stream_ingest_log_lines(spark, str(tmp_path)).count() == P.stream_ingest_log_lines(spark, sf_small).count() > 0
