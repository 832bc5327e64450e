"""Laws of jobs whose exact output is left open (shards, buckets, sketches)
and the physical plans the jobs rely on (pushdown, pruning, partial
aggregation, broadcast, window group limits)."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from weblake.plans import cells, relational, warehouse, weblog

import oracle


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routed_sink_laws(spark, sf001):
    df = weblog.routed_sink(spark, sf001, 8)
    parsed = weblog.log_parse(spark, sf001)
    assert df.count() == parsed.count()
    assert df.where((F.col("shard") < 0) | (F.col("shard") >= 8)).count() == 0
    per_ip = df.groupBy("client_ip").agg(F.countDistinct("shard").alias("n"))
    assert per_ip.where("n > 1").count() == 0


def test_bucketed_table_laws(spark, sf001):
    df = warehouse.bucketed_table(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/members.parquet").count()
    assert df.where((F.col("bucket") < 0) | (F.col("bucket") >= 5) | F.col("bucket").isNull()).count() == 0
    assert df.groupBy("name").agg(F.countDistinct("bucket").alias("n")).where("n > 1").count() == 0


def test_sort_within_shards_positions(spark, sf001):
    from weblake.plans import text

    df = text.sort_within_shards(spark, sf001, 2)
    rows = df.collect()
    for s in {r.shard for r in rows}:
        words = [r.word for r in sorted((r for r in rows if r.shard == s), key=lambda r: r.position)]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        assert [r.position for r in rows if r.shard == s] and max(r.position for r in rows if r.shard == s) == len(words)


def test_approx_visitors_within_five_percent(spark, sf001):
    approx = {r.day: r.approx_visitors for r in weblog.approx_unique_visitors(spark, sf001).collect()}
    exact = {r.day: r.visitors for r in weblog.daily_traffic_report(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for d, v in exact.items():
        assert abs(approx[d] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.host: r for r in weblog.approx_response_time_quantiles(spark, sf001).collect()}
    con = oracle.duck(sf001)
    rows = con.execute(
        weblog.PARSED_LOG_SQL + "SELECT lower(host) AS h, list(request_time ORDER BY request_time) "
        "FROM parsed WHERE request_time IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(rows) == len(got)
    for host, values in rows:
        n = len(values)
        r = got[host]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_partition_filter_reaches_scan(spark, sf001):
    df = warehouse.partition_insert_static(spark, sf001)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(gender" in plan and "女" in plan


def test_parsing_prunes_columns_and_aggregates_partially(spark, sf001):
    df = weblog.traffic_by_url(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<log_file:string,line_no:bigint,line:string,received_at:timestamp>" not in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("HashAggregate") >= 2


def test_dimension_joins_broadcast(spark, sf001):
    plan = _plan(relational.join_inner(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_uses_window_group_limit(spark, sf001):
    df = weblog.top_urls_per_day(spark, sf001)
    assert "WindowGroupLimit" in _plan(df)


def test_range_scan_prunes_ranges(spark, sf001, tmp_path):
    from weblake.operators import cells as C

    store = spark.read.parquet(f"{sf001}/profile_cells.parquet")
    C.write_ranges(store, str(tmp_path / "r"), 8)
    df = C.key_range(spark, str(tmp_path / "r"), "0000001010000", "0000001012000")
    want = store.where("row_key >= '0000001010000' and row_key < '0000001012000'").count()
    assert df.count() == want > 0
    plan = _plan(df)
    assert "PartitionFilters" in plan and "range_no" in plan
    assert "PushedFilters" in plan and "row_key" in plan


def test_no_python_in_log_parsing(spark, sf001):
    plan = _plan(weblog.log_daily_load(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_day_reports_rerun_replaces_only_covered_days(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    report = weblog.daily_traffic_report(spark, sf0001, out)
    before = {r.day: r.requests for r in report.collect()}
    days = sorted(before)
    assert len(days) >= 2
    rows = [r for r in report.collect() if r.day == days[0]]
    redo = spark.createDataFrame(rows, report.schema).withColumn("requests", F.lit(-1).cast("bigint"))
    weblog.write_days(redo, out)
    back = {r.day: r.requests for r in spark.read.parquet(out).collect()}
    assert back[days[0]] == -1
    assert {d: v for d, v in back.items() if d != days[0]} == {d: v for d, v in before.items() if d != days[0]}


def test_sessions_need_no_window_over_requests(spark, sf0001):
    plan = _plan(weblog.session_stats(spark, sf0001))
    assert "HashAggregate" in plan[plan.rindex("Window"):]
    dwell = _plan(weblog.page_dwell_time(spark, sf0001))
    assert "access_lines" not in dwell and "RLIKE" not in dwell
