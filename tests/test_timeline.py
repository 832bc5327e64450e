"""Newest version at a time, and the busiest span, against direct searches."""

from __future__ import annotations

import datetime as dt
import random

from weblake.operators.timeline import as_of, busiest_span

START = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)


def at(micros: int) -> dt.datetime:
    return START + dt.timedelta(microseconds=micros)


def test_newest_version_not_after_an_event(spark):
    rng = random.Random(1)
    hour = 3_600_000_000
    # One busy key holds most rows; times fall on versions' times, and hours lie empty between them.
    keys = ["busy"] * 8 + ["rare", "never", None]
    events = [(i, rng.choice(keys), rng.choice([0, 1, 7, 7, 30]) * hour + rng.choice([0, 5, 10])) for i in range(400)]
    versions = [("busy", 5, "a"), ("busy", 7 * hour + 5, None), ("busy", 29 * hour, " b"), ("rare", 40 * hour, "late"), ("rare", 1 * hour, ""), (None, 0, "x")]
    df = as_of(
        spark.createDataFrame([(i, k, at(t)) for i, k, t in events], "id int, k string, t timestamp"),
        spark.createDataFrame([(k, at(t), v) for k, t, v in versions], "k string, since timestamp, city string"),
        "k", "t", "since", "city",
    )
    assert df.columns == ["id", "k", "t", "city"]

    def newest(key, time):
        known = [(s, v) for k, s, v in versions if k == key and key is not None and s <= time]
        return max(known, key=lambda x: x[0])[1] if known else None

    assert {r.id: r.city for r in df.collect()} == {i: newest(k, t) for i, k, t in events}
    assert df.count() == len(events)


def test_no_events_or_no_versions(spark):
    events = spark.createDataFrame([(1, "a", START)], "id int, k string, t timestamp")
    versions = spark.createDataFrame([("a", START, "x")], "k string, since timestamp, city string")
    assert as_of(events.limit(0), versions, "k", "t", "since", "city").count() == 0
    assert as_of(events, versions.limit(0), "k", "t", "since", "city").first().city is None


def test_busiest_span(spark):
    rng = random.Random(2)
    second = 1_000_000
    rows = [("hot", rng.randrange(0, 2_000) * second + rng.choice([0, 0, 1, 999_999])) for _ in range(3_000)]
    rows += [("apart", 0), ("apart", 60 * second), ("edge", 599 * second), ("edge", 600 * second), ("edge", 658 * second + 999_999), ("edge", 659 * second)]
    rows += [("same", 5)] * 4 + [(None, 3), ("early", -61 * second), ("early", -2 * second)]
    got = busiest_span(spark.createDataFrame([(k, at(t)) for k, t in rows], "k string, t timestamp"), "k", "t", 60)
    want = {}
    for key in {k for k, _ in rows if k}:
        times = sorted(t for k, t in rows if k == key)
        held = {s: sum(s <= t < s + 60 * second for t in times) for s in times}
        peak = max(held.values())
        want[key] = (len(times), peak, at(min(s for s, n in held.items() if n == peak)).replace(tzinfo=None))
    assert {r.k: tuple(r)[1:] for r in got.collect()} == want
    assert want["apart"][1] == 1 and want["edge"][1] == 3 and want["same"][1] == 4
