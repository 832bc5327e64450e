"""User code, streams (stop and restart on one checkpoint) and JDBC
transfers against an embedded in-process database."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from weblake.operators import text as T
from weblake.operators import usercode as U
from weblake.plans import udfs
from weblake.streaming import jobs


def test_canonical_ip(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("2001:DB8:0:0::1",), ("bad",), (None,)], "ip string")
    got = [r.c for r in df.select(U.canonical_ip("ip").alias("c")).collect()]
    assert got == ["10.0.0.1", "2001:db8::1", None, None]


def test_query_parameters(spark):
    df = spark.createDataFrame([(1, "/s?q=big+data&page=2&x="), (2, "/plain"), (3, None), (4, "/p?a=%E8%AF%BE")],
                               "id bigint, url string")
    got = sorted((r.id, r.param, r.value) for r in U.query_parameters(df, "url", ["id"]).collect())
    assert got == [(1, "page", "2"), (1, "q", "big data"), (1, "x", ""), (4, "a", "课")]


def test_reduce_by_key_equals_built_in_count(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/text_corpus.parquet")
    built_in = {r.word: r["count"] for r in T.word_count(corpus, "content").collect()}
    custom = {r.word: r["count"] for r in udfs.custom_reduce(spark, sf001).collect()}
    assert custom == built_in


def test_udf_sql_registers_and_drops(spark, sf001):
    df = udfs.udf_sql(spark, sf001)
    assert df.agg(F.sum("requests")).first()[0] == udfs._parsed(spark, sf001).count()
    names = [r[0] for r in spark.sql("SHOW USER FUNCTIONS").collect()]
    assert not any("ip_canonical_" in n for n in names)


def _write_slices(spark, src, rows, n, tag):
    schema = "file_name string, line_no bigint, content string"
    for i in range(n):
        spark.createDataFrame([r for j, r in enumerate(rows) if j % n == i], schema).coalesce(1).write.parquet(
            f"{src}/arrival-{tag}-{i}")


def test_stream_word_count_survives_restart(spark, tmp_path):
    rows = [("f", i, text) for i, text in enumerate(["a b", "b  c", "", None, "a\nb", "   ", "c"])]
    src, dst, ckpt = str(tmp_path / "src"), str(tmp_path / "dst"), str(tmp_path / "ckpt")
    _write_slices(spark, src, rows[:4], 2, "a")
    jobs.word_count_stream(spark, src + "/*", dst, ckpt).stop()
    _write_slices(spark, src, rows[4:], 2, "b")
    jobs.word_count_stream(spark, src + "/*", dst, ckpt).stop()
    # Rerunning with nothing new counts nothing twice.
    jobs.word_count_stream(spark, src + "/*", dst, ckpt).stop()
    got = {r.word: r["count"] for r in jobs.latest(spark, dst, ["word"], ["count"]).collect()}
    batch = spark.createDataFrame(rows, "file_name string, line_no bigint, content string")
    want = {r.word: r["count"] for r in T.word_count(batch, "content").collect()}
    assert got == want


def _log_line(ts: dt.datetime, status: int = 200) -> str:
    # Made-up access-log line for the test.
    stamp = ts.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return (f'10.0.0.1 - - [{stamp}] "GET /x HTTP/1.1" {status} 10 "h" "-" - "curl/8" "-" - - - 0.001')


def _write_lines(spark, folder, rows):
    spark.createDataFrame(rows, "log_file string, line_no bigint, line string, received_at timestamp") \
        .coalesce(1).write.parquet(folder)


def test_traffic_windows_count_late_lines_within_bound(spark, tmp_path):
    src, dst, ckpt = str(tmp_path / "src"), str(tmp_path / "dst"), str(tmp_path / "ckpt")
    t0 = dt.datetime(2024, 3, 20, 12, 0, 0)
    now = t0 + dt.timedelta(days=10)
    _write_lines(spark, f"{src}/a-0", [("f", 1, _log_line(now), now), ("f", 2, _log_line(now, 503), now)])
    jobs.traffic_window_stream(spark, src + "/*", dst, ckpt, state_partitions=2).stop()
    late_ok = now - dt.timedelta(days=1)
    too_late = now - dt.timedelta(days=9)
    _write_lines(spark, f"{src}/a-1", [("f", 3, _log_line(late_ok), now), ("f", 4, _log_line(too_late), now)])
    jobs.traffic_window_stream(spark, src + "/*", dst, ckpt, state_partitions=2).stop()
    got = {(r.window_start, r.status_class): r.requests
           for r in jobs.traffic_windows(spark, dst).collect()}
    starts = {k[0] for k in got}
    assert got[(now, "2xx")] == 1 and got[(now, "5xx")] == 1
    assert late_ok in starts and got[(late_ok, "2xx")] == 1
    assert too_late not in starts


def test_counts_survive_a_stop_while_whole_tables_are_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "PERIOD", 2)
    src, dst, ckpt = (str(tmp_path / name) for name in ("src", "dst", "ckpt"))
    for k in range(5):
        spark.createDataFrame([("f", k, f"a b{k}")], "file_name string, line_no bigint, content string").write.parquet(f"{src}/t-{k}")
        if k == 3:
            # A whole table without its success marker is what a stop leaves behind.
            spark.createDataFrame([("a", 99)], "word string, count bigint").write.parquet(f"{dst}/whole/period=1")
            os.remove(f"{dst}/whole/period=1/_SUCCESS")
            assert {r.word: r["count"] for r in jobs.latest(spark, dst, ["word"], ["count"]).collect()}["a"] == 3
        jobs.word_count_stream(spark, src + "/*", dst, ckpt, state_partitions=2).stop()
        if k == 3:
            # The last batch runs again when its commit is lost.
            for name in os.listdir(f"{ckpt}/commits"):
                if name.strip(".").split(".")[0] == "3":
                    os.remove(f"{ckpt}/commits/{name}")
            jobs.word_count_stream(spark, src + "/*", dst, ckpt, state_partitions=2).stop()
        got = {r.word: r["count"] for r in jobs.latest(spark, dst, ["word"], ["count"]).collect()}
        assert got == {"a": k + 1, **{f"b{i}": 1 for i in range(k + 1)}}
    assert sorted(os.listdir(f"{dst}/whole")) == ["period=0", "period=1"]


def test_a_future_dated_line_does_not_make_others_late(spark, tmp_path):
    src, dst, ckpt = str(tmp_path / "src"), str(tmp_path / "dst"), str(tmp_path / "ckpt")
    now = dt.datetime(2024, 3, 20, 12, 0, 0)
    ahead, old = now + dt.timedelta(days=30), now - dt.timedelta(days=9)
    for k, t in enumerate([ahead, now, now, old]):
        _write_lines(spark, f"{src}/a-{k}", [("f", k, _log_line(t), now)])
        jobs.traffic_window_stream(spark, src + "/*", dst, ckpt, state_partitions=2).stop()
    got = {r.window_start: r.requests for r in jobs.traffic_windows(spark, dst).collect()}
    assert got == {ahead: 1, now: 2}


def test_log_ingest_lands_and_quarantines_across_restart(spark, tmp_path):
    src, dst, ckpt = str(tmp_path / "src"), str(tmp_path / "dst"), str(tmp_path / "ckpt")
    t = dt.datetime(2024, 3, 2, 8, 0, 0)
    good = _log_line(t)
    _write_lines(spark, f"{src}/a-0", [("f", 1, good, t), ("f", 1, good, t), ("f", 2, "", t)])
    jobs.ingest_logs(spark, src + "/*", dst, ckpt).stop()
    _write_lines(spark, f"{src}/a-1", [("g", 1, good[:30], t), ("g", 2, good, t)])
    jobs.ingest_logs(spark, src + "/*", dst, ckpt).stop()
    jobs.ingest_logs(spark, src + "/*", dst, ckpt).stop()
    assert sorted((r.log_file, r.line_no) for r in jobs.landed(spark, dst).collect()) == [("f", 1), ("f", 1), ("g", 2)]
    assert sorted((r.log_file, r.reason) for r in jobs.quarantined(spark, dst).collect()) == [
        ("f", "empty"), ("g", "bad_layout")]
