"""Store-backed jobs: replacement, day upsert, replay with restart, and rollups."""


import pytest
from pyspark.sql import functions as F

from tests import w3c_reference as ref
from tests.compare import same_rows
from weblens.operators import ingest as I
from weblens.operators import rollup as U
from weblens.plans import storage as P
from weblens.plans.store import EmptyLoadError, LogStore
from weblens.session import fresh_dir
from weblens.sources.tables import lines_in, logs_in, uploads_in

COLS = ["id", "date", "server", "method", "request", "param", "port", "user", "client", "agent",
        "referer", "status", "substatus", "win32", "duration", "ts", "log_day"]


@pytest.fixture(scope="module")
def expected(spark, sf_mid):
    lines, uploads = lines_in(spark, sf_mid), uploads_in(spark, sf_mid)
    up = [tuple(r) for r in uploads.collect()]
    rows, manifest, _, _ = ref.load([tuple(r) for r in lines.collect()], up)
    per_upload = {}
    for u in up:
        per_upload.setdefault(u[1], {"files": 0, "accepted": 0, "rows": 0, "last": u[4]})
        p = per_upload[u[1]]
        p["files"] += 1
        p["accepted"] += u[3] == "text/plain"
        p["rows"] += manifest[u[0]][2]
        p["last"] = max(p["last"], u[4])
    latest = max((k for k, v in per_upload.items() if v["rows"] > 0), key=lambda k: (per_upload[k]["last"], k))
    mine = [r for r in rows if r["upload_id"] == latest]
    latest_rows = [tuple([i] + [r[c] for c in COLS[1:]]) for i, r in enumerate(mine, 1)]
    return per_upload, latest_rows


def test_replace_log_table_keeps_only_latest_upload(spark, sf_mid, expected):
    _, latest_rows = expected
    got = [tuple(r) for r in P.replace_log_table(spark, sf_mid).orderBy("id").collect()]
    assert got == latest_rows


def test_empty_load_is_refused_and_old_table_stays(spark, sf_mid):
    store = LogStore(spark, fresh_dir(spark, "test-refuse"))
    store.replace(logs_in(spark, sf_mid).limit(10), allow_empty=True)
    before = store.current()
    lines = lines_in(spark, sf_mid)
    no_text = uploads_in(spark, sf_mid).withColumn("mime_type", F.lit("text/html"))
    with pytest.raises(EmptyLoadError):
        P.latest_upload_rows(lines, no_text)
    empty = logs_in(spark, sf_mid).where(F.lit(False))
    with pytest.raises(EmptyLoadError):
        store.replace(empty)
    assert store.current() == before and store.read().count() == 10


def test_daily_upsert_replaces_only_new_days(spark, sf_mid, expected):
    _, latest_rows = expected
    stored = logs_in(spark, sf_mid).select(*COLS)
    new_days = {r[-1] for r in latest_rows}
    top = stored.agg(F.max("id")).collect()[0][0]
    kept = [tuple(r) for r in stored.collect() if r.log_day not in new_days]
    want = sorted(kept + [(r[0] + top,) + r[1:] for r in latest_rows], key=lambda r: r[0])
    got = [tuple(r) for r in P.daily_partition_upsert(spark, sf_mid).select(*COLS).orderBy("id").collect()]
    assert got == want


def test_replay_resumes_without_repeats(spark, sf_mid, expected):
    per_upload, latest_rows = expected
    lines, uploads = lines_in(spark, sf_mid), uploads_in(spark, sf_mid)
    resumed = LogStore(spark, fresh_dir(spark, "test-replay-a"))
    for step in (1, 2, 100):
        out = P.replay_uploads(resumed, lines, uploads, max_uploads=step)
    straight = P.replay_uploads(LogStore(spark, fresh_dir(spark, "test-replay-b")), lines, uploads)
    a = sorted(tuple(r) for r in out.collect())
    b = sorted(tuple(r) for r in straight.collect())
    assert a == b and len(a) == len(per_upload)
    assert {r[0]: (r[2], r[3], r[4]) for r in a} == {
        k: (v["files"], v["accepted"], v["rows"]) for k, v in per_upload.items()
    }
    assert [tuple(r) for r in resumed.read().orderBy("id").collect()] == latest_rows


def test_resumed_replay_needs_only_the_lines_of_pending_uploads(spark, sf_mid):
    lines, uploads = lines_in(spark, sf_mid), uploads_in(spark, sf_mid)
    whole = P.replay_uploads(LogStore(spark, fresh_dir(spark, "test-replay-c")), lines, uploads).orderBy("seq").collect()
    store = LogStore(spark, fresh_dir(spark, "test-replay-d"))
    first = [row.upload_id for row in P.replay_uploads(store, lines, uploads, max_uploads=2).collect()]
    pending = uploads.where(~F.col("upload_id").isin(first))
    rest = P.replay_uploads(store, lines.join(pending, "file", "left_semi"), uploads)
    assert rest.orderBy("seq").collect() == whole


def test_replay_stopped_between_two_uploads_keeps_the_first(spark, sf_mid, monkeypatch):
    lines, uploads = lines_in(spark, sf_mid), uploads_in(spark, sf_mid)
    store = LogStore(spark, fresh_dir(spark, "test-replay-stop"))
    commit = store.commit

    def stop_after_first(previous, **changes):
        if previous:
            raise InterruptedError
        return commit(previous, **changes)

    monkeypatch.setattr(store, "commit", stop_after_first)
    with pytest.raises(InterruptedError):
        P.replay_uploads(store, lines, uploads)
    outcomes = I.upload_outcomes(I.resolve_layouts(lines, uploads), uploads)
    first = outcomes.orderBy("seq").first()
    assert [r.upload_id for r in store.commits().collect()] == [first.upload_id]
    want = P.upload_rows(spark, lines, uploads, first.upload_id).select(*COLS)
    assert sorted(map(str, store.read().select(*COLS).collect())) == sorted(map(str, want.collect()))


def test_failed_upsert_leaves_the_old_days_and_second_writer_fails(spark, sf_mid, monkeypatch):
    store = P.stored_log_table(spark, sf_mid)
    old, count = store.current(), store.read().count()
    new = store.read().where("log_day = '2024-02-14' OR log_day IS NULL").limit(5)
    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", lambda *_, **__: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            store.upsert_days(new)
    assert store.current() == old and store.read().count() == count
    store.commit(old, note="first writer")
    with pytest.raises(Exception, match="exist"):
        store.commit(old, note="second writer")


@pytest.mark.parametrize("name", ["materialize_rollup", "overview_from_rollup", "drilldown_from_rollup_day"])
def test_rollup_jobs_match_sql(spark, sf_mid, name):
    same_rows(getattr(P, name)(spark, sf_mid), sf_mid, getattr(P, name.upper() + "_SQL"))


def test_merged_rollup_equals_rollup_of_union(spark, sf_mid):
    lines, uploads = lines_in(spark, sf_mid), uploads_in(spark, sf_mid)
    logs = logs_in(spark, sf_mid)
    new = P.latest_upload_rows(lines, uploads)
    direct = U.materialize_rollup(logs.select(*COLS).unionByName(new.select(*COLS)))
    merged = P.merge_rollup_increment(spark, sf_mid)
    assert direct.exceptAll(merged).count() == 0 and merged.exceptAll(direct).count() == 0


def test_text_files_round_trip(spark, sf_mid, tmp_path):
    """Render request rows as W3C files with a layout change mid-file, read them back, and compare."""
    from weblens.sources.text_logs import read_text_logs, uploads_for_files

    logs = logs_in(spark, sf_mid).where(F.col("id") <= 3000)
    rows = logs.select(*COLS[:15]).orderBy("id").collect()
    folder = tmp_path / "logs"
    folder.mkdir()
    fields_a = "date time s-ip cs-method cs-uri-stem cs-uri-query s-port cs-username c-ip cs(User-Agent) cs(Referer) sc-status sc-substatus sc-win32-status time-taken"
    fields_b = "time-taken sc-status cs-uri-stem cs-uri-query date time s-ip cs-method s-port cs-username c-ip cs(User-Agent) cs(Referer) sc-substatus sc-win32-status"
    usable = [r for r in rows if all(v is not None for v in r[1:]) and " " in r.date and len(r.date.split(" ")) == 2
              and all(" " not in str(v) for v in r[2:]) and r.duration == int(r.duration)]
    chunks = [usable[i:i + 400] for i in range(0, len(usable), 400)]
    for n, chunk in enumerate(chunks):
        out = [f"#Fields: {fields_a}"]
        for j, r in enumerate(chunk):
            if j == len(chunk) // 2:
                out.append(f"#Fields: {fields_b}")
            d, t = r.date.split(" ")
            dur = str(int(r.duration))
            vals_a = [d, t, r.server, r.method, r.request, r.param, str(r.port), r.user, r.client, r.agent,
                      r.referer, str(r.status), str(r.substatus), r.win32, dur]
            by = dict(zip(fields_a.split(), vals_a))
            names = fields_a if j < len(chunk) // 2 else fields_b
            out.append(" ".join(by[f] for f in names.split()))
        (folder / f"u_ex{n:04d}.log").write_text("\n".join(out) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        lines = read_text_logs(spark, str(folder))
        got = I.ingest_w3c_logs(lines, uploads_for_files(spark, lines), lines_per_chunk=50)
        got_rows = [tuple(r)[1:15] for r in got.orderBy("id").collect()]
        splits = spark.read.option("lineSep", "\n").text(str(folder)).rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert splits > len(chunks), "files should be read by several tasks each"
    assert got_rows == [tuple(r)[1:15] for r in usable]


def test_load_text_logs_commits_rows_and_manifest(spark, tmp_path):
    """The log lines are made up for the test."""
    from weblens.plans.ingest import load_text_logs

    (tmp_path / "a.log").write_text("#Fields: date time cs-uri-stem sc-status\n2024-01-01 10:00:00 /a 200\n2024-01-02 10:00:00 /b 404\n")
    (tmp_path / "b.log").write_text("#Fields: cs-uri-stem time-taken\n/c 15\n")
    store = LogStore(spark, fresh_dir(spark, "test-text"))
    assert load_text_logs(store, str(tmp_path))["rows"] == 3
    got = store.read().orderBy("id").select("id", "date", "request", "status", "duration").collect()
    assert [tuple(r) for r in got] == [
        (1, "2024-01-01 10:00:00", "/a", 200, None), (2, "2024-01-02 10:00:00", "/b", 404, None), (3, None, "/c", None, 15.0)
    ]
    assert sorted((r["rows"], r["dropped"]) for r in store.read_manifest().collect()) == [(1, 0), (2, 0)]
