"""Access-log parsing, reject reasons, agent rules, address lookup and
sessions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from weblake.functions import weblog as wl
from weblake.operators import weblog as W

# Made-up log lines for the test, in the collector layout.
GOOD_1 = ('192.0.2.1 - - [01/Jan/2024:00:01:02 +0800] "HEAD / HTTP/1.1" 301 0 "example.com" "-" - '
          '"curl/8.5.0" "-" - - - 0.000')
GOOD_2 = ('198.51.100.7 - - [01/Jan/2024:09:30:00 +0800] "POST /cart?id=4 HTTP/1.1" 200 94 "shop.example.com" '
          '"https://example.org/Chrome/1.0" - "shop-app/2.0" "-" 10.0.0.9:80 200 0.004 0.005')
LINES = [
    ("good", GOOD_1, None),
    ("good2", " \t" + GOOD_2 + "\t ", None),
    ("empty", "", "empty"),
    ("blank", " \t ", "empty"),
    ("cut", GOOD_2[:60], "bad_layout"),
    ("month", GOOD_1.replace("Jan", "Mrz"), "bad_time"),
    ("day", GOOD_1.replace("01/Jan", "31/Feb"), "bad_time"),
    ("status", GOOD_1.replace(" 301 ", " 3O1 "), "bad_layout"),
    ("request", GOOD_1.replace('"HEAD / HTTP/1.1"', '"-"'), "bad_request"),
    ("binary", GOOD_1.replace('"HEAD / HTTP/1.1"', '"\\x16\\x03\\x01"'), "bad_request"),
    ("cr", GOOD_1 + "\r", "bad_layout"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(name, i + 1, line, dt.datetime(2024, 1, 1)) for i, (name, line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string, received_at timestamp")


def test_reject_reasons(raw):
    got = {r["log_file"]: r["reason"] for r in W.clean_log(raw).collect()}
    assert got == {name: reason for name, _, reason in LINES}


def test_parsed_fields(raw):
    rows = {r["log_file"]: r for r in W.parse_access_log(raw).collect()}
    assert set(rows) == {"good", "good2"}
    a, b = rows["good"], rows["good2"]
    assert a["client_ip"] == "192.0.2.1" and a["method"] == "HEAD" and a["url"] == "/"
    assert a["status"] == 301 and a["bytes_sent"] == 0 and a["host"] == "example.com"
    assert a["referrer"] is None and a["upstream_addr"] is None and a["upstream_status"] is None
    assert str(a["request_time"]) == "0.000"
    assert b["url"] == "/cart?id=4" and b["upstream_status"] == 200 and str(b["upstream_time"]) == "0.004"
    assert b["user_agent"] == "shop-app/2.0"


def test_site_day_ignores_session_time_zone(spark, raw):
    parsed = W.parse_access_log(raw).where(F.col("log_file") == "good")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            day = parsed.select(wl.local_day(F.col("ts")).alias("d")).first()["d"]
            assert day == dt.date(2024, 1, 1)
            utc_day = parsed.select(wl.local_day(F.col("ts"), 0).alias("d")).first()["d"]
            assert utc_day == dt.date(2023, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Agents and their labels: browser, version, engine, engine version, os, platform.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 6.1; WOW64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/54.0.2840.71 Safari/537.36",
     ("Chrome", "54.0.2840.71", "Webkit", "537.36", "Windows 7", "Windows")),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:50.0) Gecko/20100101 Firefox/50.0",
     ("Firefox", "50.0", "Gecko", "20100101", "Linux", "Linux")),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 10_1 like Mac OS X) AppleWebKit/602.2.14 (KHTML, like Gecko) Version/10.0 "
     "Mobile/14B72 Safari/602.1", ("Safari", "10.0", "Webkit", "602.2.14", "iOS", "iPhone")),
    ("Mozilla/5.0 (Windows NT 6.3; Trident/7.0; rv:11.0) like Gecko",
     ("MSIE", "11.0", "Trident", "7.0", "Windows 8", "Windows")),
    ("Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36 Edg/120.1",
     ("Edge", "120.1", "Webkit", "537.36", "Windows 10", "Windows")),
    ("shop-app/5.0.0 (Android 5.1.1; Phone Build/A1),Network WIFI",
     ("Unknown", None, "Unknown", None, "Android", "Android")),
    ("curl/8.5.0", ("Unknown", None, "Unknown", None, "Unknown", "Unknown")),
    (None, ("Unknown", None, "Unknown", None, "Unknown", "Unknown")),
]


def test_user_agent_rules(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(AGENTS)], "i int, user_agent string")
    cols = ["browser", "browser_version", "engine", "engine_version", "os", "platform"]
    got = {r["i"]: tuple(r[c] for c in cols) for r in W.with_user_agent(df).collect()}
    for i, (_, want) in enumerate(AGENTS):
        assert got[i] == want


def test_field_after(spark):
    df = spark.createDataFrame([('a"b"c',), ('a"b',), ("abc",), ('""',), (None,)], "line string")
    got = [r["f"] for r in df.select(wl.field_after(F.col("line"), '"', 2).alias("f")).collect()]
    assert got == ["c", None, None, "", None]
    got = [r["f"] for r in df.select(wl.field_after(F.col("line"), "b", 1).alias("f")).collect()]
    assert got == ['"c', "", "c", None, None]


def test_address_lookup(spark):
    ranges = spark.createDataFrame(
        [(1, 167772160, 167837695, "C1", "P1", "X"), (2, 3232235776, 3232301055, "C2", "P2", None)],
        "range_id bigint, ip_from bigint, ip_to bigint, country string, province string, city string",
    )
    ips = ["10.0.0.1", "10.0.255.255", "10.1.0.0", "192.168.1.2", "::1", "300.1.1.1", None, "010.0.0.1"]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "i int, client_ip string")
    got = {r["i"]: r["country"] for r in W.with_location(df, ranges).collect()}
    assert got == {0: "C1", 1: "C1", 2: None, 3: "C2", 4: None, 5: None, 6: None, 7: "C1"}


def _brute_sessions(rows, gap):
    by = {}
    for ip, agent, ts in rows:
        by.setdefault((ip, agent), []).append(ts)
    out = {}
    for k, tss in by.items():
        tss.sort()
        n, prev = 0, None
        for t in tss:
            if prev is None or (t - prev).total_seconds() > gap:
                n += 1
            out.setdefault((k, n), []).append(t)
            prev = t
    return {(k[0], k[1], n): (min(v), max(v), len(v)) for (k, n), v in out.items()}


@pytest.mark.parametrize("chunk", [60, 900, 86400])
def test_sessions_match_brute_force_across_chunks(spark, chunk):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for v in range(6):
        t = base
        for _ in range(80):
            t += dt.timedelta(seconds=rng.choice([0, 1, 5, 59, 60, 61, 1799, 1800, 1801, 4000]))
            rows.append((f"10.0.0.{v % 3}", None if v == 5 else f"agent{v // 3}", t))
    rows += rows[:10]  # repeated rows count as hits
    df = spark.createDataFrame(rows, "client_ip string, user_agent string, ts timestamp")
    got = {
        (r["client_ip"], r["user_agent"], r["session_no"]): (r["session_start"], r["session_end"], r["hits"])
        for r in W.session_stats(df, chunk_seconds=chunk).collect()
    }
    want = _brute_sessions(rows, 1800)
    norm = lambda d: {k: (a.replace(tzinfo=None) if a.tzinfo else a, b.replace(tzinfo=None) if b.tzinfo else b, n)
                      for k, (a, b, n) in d.items()}
    want = {k: (a.astimezone(dt.timezone.utc).replace(tzinfo=None), b.astimezone(dt.timezone.utc).replace(tzinfo=None), n)
            for k, (a, b, n) in want.items()}
    assert norm(got) == want
    numbered = W.sessionize(df, chunk_seconds=chunk).groupBy("client_ip", "user_agent", "session_no").count().collect()
    assert {tuple(r)[:3]: r["count"] for r in numbered} == {k: v[2] for k, v in want.items()}


@pytest.mark.parametrize("chunk", [60, 900])
def test_dwell_matches_brute_force(spark, chunk):
    rng = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    rows, t = [], base
    for i in range(200):
        t += dt.timedelta(seconds=rng.choice([0, 3, 61, 1800, 1801, 7200]))
        rows.append(("f", i, "10.0.0.1", "a", t, "/u", t))
    df = spark.createDataFrame(
        rows, "log_file string, line_no bigint, client_ip string, user_agent string, ts timestamp, url string, "
              "received_at timestamp")
    got = {r["line_no"]: r["dwell_seconds"] for r in W.dwell_time(df, chunk_seconds=chunk).collect()}
    for i, row in enumerate(rows):
        nxt = rows[i + 1][4] if i + 1 < len(rows) else None
        d = None if nxt is None or (nxt - row[4]).total_seconds() > 1800 else int((nxt - row[4]).total_seconds())
        assert got[i] == d, i


def test_fields_keep_their_place_whatever_they_hold(spark):
    # Made-up line with a NUL, control characters and stray quotes inside its fields.
    line = 'a" - - [20/Mar/2024:12:00:00 +0000] "GET /x HTTP/1.1" 200 10 " h" "r\x00s" " "agent\x00 x" "fwd" u" - - 0.001'.replace('" "agent', '- "agent')
    df = spark.createDataFrame([("f", 1, line, None)], "log_file string, line_no bigint, line string, received_at timestamp")
    row = W.parse_access_log(df).first()
    got = (row.client_ip, row.status, row.host, row.referrer, row.user_agent, row.forwarded_for, row.upstream_addr, str(row.request_time))
    assert got == ('a"', 200, " h", "r\x00s", "agent\x00 x", "fwd", 'u"', "0.001")
    bad = line.replace("+0000]", '+0000" x]')
    assert W.classify_lines(df.withColumn("line", F.lit(bad))).first().reason == "bad_time"


def test_referrer_hosts(spark):
    cases = {
        "http://H.example:80/p": "h.example", "http://h": "h", "http://[::1]:80/p": "[::1]", "http://h?x": None,
        "http://h#x": None, "/p": None, "h/p": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    assert [x.h for x in df.select(wl.referrer_host(F.col("r")).alias("h")).collect()] == list(cases.values())
