"""Hand-worked examples: a small log file, its reports, ingest edge cases and period strings."""

import datetime as dt

import pytest

from weblens.functions.time import grain_of
from weblens.operators import ingest as I
from weblens.operators import reports as R
from weblens.operators.requests import request_periods
from weblens.schema import LOG_LINES_SCHEMA, UPLOADS_SCHEMA

# A made-up IIS log for the tests (documentation addresses, invented agents).
BASIC = """#Version: 1.0
#Date: 2024-01-31 23:59:00
#Fields: date time s-ip cs-method cs-uri-stem cs-uri-query s-port cs-username c-ip cs(User-Agent) cs(Referer) sc-status sc-substatus sc-win32-status time-taken
2024-01-31 23:59:59 10.0.0.1 GET /cart - 443 - 192.0.2.1 Agent/1.0+(Test) - 200 0 0 40
2024-02-01 09:00:05 10.0.0.1 GET /cart - 443 - 192.0.2.1 Agent/1.0+(Test) - 200 0 0 10
2024-02-01 09:00:50 10.0.0.1 GET /cart - 443 u1 192.0.2.2 Agent/1.0+(Test) - 200 0 0 15
2024-02-01 09:07:00 10.0.0.1 POST /cart - 443 u1 192.0.2.2 Agent/1.0+(Test) - 200 0 0 100
2024-02-01 11:30:00 10.0.0.1 GET /cart - 443 - 192.0.2.3 Agent/2.0+(Test) - 500 0 64 900
2024-02-03 08:00:00 10.0.0.2 GET /cart - 443 - 192.0.2.1 Agent/1.0+(Test) - 200 0 0 -
2024-02-03 08:15:00 10.0.0.2 GET /Cart item_id=7 80 - 192.0.2.4 Agent/2.0+(Test) - 404 0 2 3
2024-02-03 08:16:00 10.0.0.2 GET /help q=cart 80 - 192.0.2.4 Agent/2.0+(Test) - 200 0 0 7"""


def _load(spark, files, mime="text/plain", chunk=3):
    """Ingest ``{name: text}`` as one upload, files in name order."""
    lines, uploads = [], []
    for i, (name, text) in enumerate(sorted(files.items())):
        for n, line in enumerate(text.split("\n"), 1):
            lines.append((name, n, line))
        kind = mime if isinstance(mime, str) else mime[name]
        uploads.append((name, 1, name, kind, dt.datetime(2024, 3, 1, 0, 0, i)))
    ldf = spark.createDataFrame(lines, LOG_LINES_SCHEMA)
    udf = spark.createDataFrame(uploads, UPLOADS_SCHEMA)
    return ldf, udf, I.ingest_w3c_logs(ldf, udf, lines_per_chunk=chunk)


@pytest.fixture(scope="module")
def basic(spark):
    return _load(spark, {"basic.log": BASIC})[2].cache()


def test_overview(basic):
    rows = [tuple(r) for r in R.request_overview(basic).collect()]
    assert [r[:6] + (round(r[6], 3), r[7]) for r in rows] == [
        ("2024-02", "GET", "/cart", "-", 443, 200, 8.333, 3),
        ("2024-02", "GET", "/Cart", "item_id=7", 80, 404, 3.0, 1),
        ("2024-02", "GET", "/cart", "-", 443, 500, 900.0, 1),
        ("2024-02", "GET", "/help", "q=cart", 80, 200, 7.0, 1),
        ("2024-02", "POST", "/cart", "-", 443, 200, 100.0, 1),
        ("2024-01", "GET", "/cart", "-", 443, 200, 40.0, 1),
    ]


@pytest.mark.parametrize("term,count", [("CART", 6), ("c_rt", 6), ("item%7", 1), ("help", 1), ("a\\b", 0)])
def test_search_terms(basic, term, count):
    assert R.request_overview(basic, term).count() == count


@pytest.mark.parametrize("period,expected", [
    ("2024-02", [("2024-02-03", "GET", 200, 0.0, 1), ("2024-02-01", "GET", 200, 12.5, 2),
                 ("2024-02-01", "GET", 500, 900.0, 1), ("2024-02-01", "POST", 200, 100.0, 1)]),
    ("2024-02-01", [("2024-02-01 11:00", "GET", 500, 900.0, 1), ("2024-02-01 09:00", "GET", 200, 12.5, 2),
                    ("2024-02-01 09:00", "POST", 200, 100.0, 1)]),
    ("2024-02-01 09", [("2024-02-01 09:07", "POST", 200, 100.0, 1), ("2024-02-01 09:00", "GET", 200, 12.5, 2)]),
])
def test_drilldown(basic, period, expected):
    rows = R.request_drilldown(basic, "/cart", "-", period).collect()
    assert [(r.datetime, r.method, r.status, r.duration, r.number) for r in rows] == expected


@pytest.mark.parametrize("period,labels,hits,means,summary", [
    ("2024-02", ["01", "01", "03"], [2, 1, 1], [13, 100, 0], ("2024-02", "GET", 3, 8.333)),
    ("2024-02-01", ["09", "09"], [2, 1], [13, 100], ("2024-02-01", "GET", 2, 12.5)),
    ("2024-02-01 09", ["09:00", "09:07"], [2, 1], [13, 100], ("2024-02-01 09", "GET", 2, 12.5)),
])
def test_chart_and_summary(basic, period, labels, hits, means, summary):
    chart = R.chart_series(basic, "/cart", "-", " 200 ", period).collect()
    assert [(r.labels, r.hits, r.mean_ms) for r in chart] == [(labels, hits, means)]
    s = R.period_summary(basic, "/cart", "-", "200", period).collect()[0]
    assert (s.datetime, s.method, s.number, round(s.average, 3)) == summary


def test_empty_chart_has_no_row(basic):
    assert R.chart_series(basic, "/cart", "-", "200", "2024-03").count() == 0
    assert R.chart_series(basic, "/cart", "-", "abc", "2024-02").count() == 0


def _one(spark, text, **kw):
    return [r.asDict() for r in _load(spark, {"a.log": text}, **kw)[2].orderBy("id").collect()]


def test_record_before_layout_is_dropped(spark):
    rows = _one(spark, "/x\n#Fields: cs-uri-stem\n/a")
    assert [(r["id"], r["request"]) for r in rows] == [(1, "/a")]


def test_layout_changes_mid_file(spark):
    rows = _one(spark, "#Fields: cs-uri-stem sc-status\n/a 200\n#Fields: sc-status cs-uri-stem\n404 /b")
    assert [(r["request"], r["status"]) for r in rows] == [("/a", 200), ("/b", 404)]


def test_empty_fields_line_clears_layout(spark):
    assert [r["request"] for r in _one(spark, "#Fields: cs-uri-stem\n/a\n#Fields:\n/b")] == ["/a"]


def test_letter_case_of_directive_and_names(spark):
    rows = _one(spark, "#FIELDS:cs-uri-stem CS-METHOD\n/a GET")
    assert [(r["request"], r["method"]) for r in rows] == [("/a", None)]


def test_short_line_is_padded(spark):
    r = _one(spark, "#Fields: cs-uri-stem cs-uri-query sc-status time-taken\n/a")[0]
    assert (r["request"], r["param"], r["status"], r["duration"]) == ("/a", "-", None, 0.0)


def test_unknown_field_and_extra_token(spark):
    assert [r["request"] for r in _one(spark, "#Fields: sc-bytes cs-uri-stem\n99 /a extra")] == ["/a"]


def test_repeated_field_takes_last_position(spark):
    assert [r["request"] for r in _one(spark, "#Fields: cs-uri-stem cs-uri-stem\n/a /b")] == ["/b"]


def test_no_quoting(spark):
    r = _one(spark, '#Fields: cs(User-Agent) cs-method\n"a b" GET')[0]
    assert (r["agent"], r["method"]) == ('"a', 'b"')


def test_date_only_and_time_only(spark):
    r = _one(spark, "#Fields: date\n2024-02-01")[0]
    assert (r["date"], r["ts"], r["log_day"]) == ("2024-02-01", dt.datetime(2024, 2, 1), "2024-02-01")
    r = _one(spark, "#Date: 2024-02-01\n#Fields: time\n09:00:00")[0]
    assert (r["date"], r["ts"], r["log_day"]) == ("09:00:00", None, None)


def test_no_known_field_gives_no_row_but_counts_as_dropped(spark):
    lines, uploads, rows = _load(spark, {"a.log": "#Fields: sc-bytes\n99"})
    assert rows.count() == 0
    m = I.ingest_manifest(I.resolve_layouts(lines, uploads), uploads).collect()
    assert [(r.accepted, r.rows, r.dropped) for r in m] == [(True, 0, 1)]


def test_whitespace_variants_give_same_rows(spark, basic):
    messy = "﻿" + "\r\n".join(
        ("  " + line.replace(" ", "\t", 3) + "\r") if i % 2 else line for i, line in enumerate(BASIC.split("\n"))
    ).replace("#Fields:", "\n\n#Fields:")
    got = _load(spark, {"a.log": messy})[2]
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(tuple(r)[1:] for r in basic.collect())


def test_layout_crosses_files(spark):
    rows = _load(spark, {"a.log": "#Fields: cs-uri-stem\n/a", "b.log": "/b"})[2].orderBy("id").collect()
    assert [(r.id, r.request) for r in rows] == [(1, "/a"), (2, "/b")]


def test_binary_file_is_skipped(spark):
    files = {"a.log": BASIC, "b.bin": "\x00\x01junk\x02"}
    _, _, rows = _load(spark, files, mime={"a.log": "text/plain", "b.bin": "application/octet-stream"})
    assert rows.count() == 8


@pytest.mark.parametrize("period,grain", [
    ("2024-02", "month"), ("2024-02-29", "day"), ("2024-02-29 00", "hour"), ("2024-03-10 02", "hour"),
    ("", None), ("2024", None), ("2024-2", None), ("2024-13", None), ("2023-02-29", None),
    ("2024-02-01 24", None), ("2024-02-01 09:00", None), ("2024-02-01T09", None), ("２０２４-02", None),
])
def test_period_grain(spark, period, grain):
    assert grain_of(period) == grain
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "/", None, None, None, None, f" {period}\t")],
                               "req_id long, asked_at timestamp_ntz, route string, search string, request string, "
                               "param string, status string, date string")
    assert request_periods(df).collect()[0].grain == grain


def test_dst_gap_hour_is_not_shifted(spark):
    from weblens.functions.time import time_bucket

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = _load(spark, {"a.log": "#Fields: date time cs-uri-stem\n2024-03-10 02:30:00 /a"})[2]
        got = rows.select(time_bucket("ts", "hour"), time_bucket("ts", "minute")).first()
        assert tuple(got) == ("2024-03-10 02", "2024-03-10 02:30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
