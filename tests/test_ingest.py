"""Ingest against the line-at-a-time reference loader, at several chunk sizes."""

import os

import pytest

from tests import w3c_reference as ref
from weblens.operators import ingest as I
from weblens.sources.tables import lines_in, uploads_in

LOG_COLS = ["id", "date", "server", "method", "request", "param", "port", "user", "client", "agent",
            "referer", "status", "substatus", "win32", "duration", "ts", "log_day"]


def _inputs(spark, folder):
    lines, uploads = lines_in(spark, folder), uploads_in(spark, folder)
    return lines, uploads, ref.load([tuple(r) for r in lines.collect()], [tuple(r) for r in uploads.collect()])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return (*_inputs(spark, folder), folder)


@pytest.mark.parametrize("chunk", [I.LINES_PER_CHUNK, 5])
def test_rows_match_reference(spark, case, chunk):
    lines, uploads, (rows, _, _, _), _ = case
    got = I.ingest_w3c_logs(lines, uploads, lines_per_chunk=chunk).orderBy("id").collect()
    assert len(got) == len(rows)
    for g, e in zip(got, rows):
        assert tuple(g) == tuple(e[c] for c in LOG_COLS), (g, e)


def test_manifest_matches_reference(spark, case):
    lines, uploads, (_, manifest, _, _), _ = case
    got = I.ingest_manifest(I.resolve_layouts(lines, uploads, 7), uploads).collect()
    assert {r.file: (r.upload_id, r.accepted, r.rows, r.dropped) for r in got} == manifest


def test_quarantine_matches_reference(spark, case):
    lines, uploads, (_, _, rejected, _), _ = case
    got = I.quarantine_rejected_lines(lines, uploads, I.resolve_layouts(lines, uploads, 3)).collect()
    assert {(r.file, r.line_no): (r.line, r.reason) for r in got} == rejected


def test_layout_inventory_matches_reference(spark, case):
    lines, uploads, (_, _, _, inventory), _ = case
    got = I.layout_inventory(I.resolve_layouts(lines, uploads, 4)).collect()
    want = {(r["file"], r["first_line"]): (r["last_line"], r["fields"], r["records"], r["inherited"]) for r in inventory}
    assert {(r.file, r.first_line): (r.last_line, r.fields, r.records, r.inherited) for r in got} == want


def test_row_ids_do_not_depend_on_chunking(spark, case):
    lines, uploads, _, _ = case
    a = I.assign_row_ids(I.resolve_layouts(lines, uploads, 2)).select("file", "line_no", "id")
    b = I.assign_row_ids(I.resolve_layouts(lines.repartition(13), uploads, 1 << 20)).select("file", "line_no", "id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_manifest_from_staged_records_matches(spark, case):
    lines, uploads, (_, manifest, _, _), _ = case
    records = I.typed_records(I.resolve_layouts(lines, uploads, 6))
    got = I.manifest_from_records(records, uploads).collect()
    assert {r.file: (r.upload_id, r.accepted, r.rows, r.dropped) for r in got} == manifest
