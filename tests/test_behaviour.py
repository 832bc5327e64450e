"""Funnel steps at equal times, retention over more than one span of weeks, and
forecasts that know nothing of the future."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weblake.operators import behaviour as B
from weblake.plans import behaviour

T = dt.datetime(2024, 3, 4, tzinfo=dt.UTC)
ACTIONS = "action_id long, user_id long, item_id long, action string, action_ts timestamp"


def actions(spark, rows):
    return spark.createDataFrame([(i, u, item, a, T + dt.timedelta(seconds=s)) for i, (u, item, a, s) in enumerate(rows)], ACTIONS)


def test_funnel_steps_must_come_later(spark):
    rows = [
        (1, 7, "click", 0), (1, 7, " Collect", 1), (1, 7, "pay", 2),  # all three
        (2, 7, "click", 5), (2, 7, "collect", 5), (2, 7, "pay", 9),  # collected at the time of the click
        (3, 7, "collect", 0), (3, 7, "click", 1), (3, 7, "pay", 2), (3, 7, "collect", 3),  # paid before collecting
        (4, 7, "pay", 1), (4, None, "click", 1), (4, 8, "share", 1),
        (5, 9, "click", 3), (5, 9, "click", 3), (5, 9, "collect", 4), (5, 9, "pay", 4),
    ]
    got = {r.item_id: tuple(r)[1:] for r in B.funnel(actions(spark, rows)).collect()}
    assert got == {7: (3, 2, 1), 9: (1, 1, 0)}


def test_retention_over_years(spark):
    week = 7 * 86400
    rows = [(1, 1, "click", 0), (1, 1, "click", 70 * week), (1, 1, "click", 200 * week), (2, 1, None, 60 * week), (2, 1, None, 61 * week), (3, 1, "x", 10), (3, 1, "x", 70 * week)]
    got = {(r.cohort_week, r.weeks_later): r.users for r in B.retention(actions(spark, rows)).collect()}
    monday = dt.date(2024, 3, 4)
    later = monday + dt.timedelta(weeks=60)
    assert got == {(monday, 0): 2, (monday, 70): 2, (monday, 200): 1, (later, 0): 1, (later, 1): 1}


def test_chances_ignore_the_future(spark, sf001):
    events = spark.read.parquet(f"{sf001}/user_actions.parquet")
    cutoff = F.lit(behaviour.CUTOFF).cast("timestamp")
    whole = {r.user_id: r for r in B.purchase_chances(events, cutoff).collect()}
    past = {r.user_id: r for r in B.purchase_chances(events.where(F.col("action_ts") < cutoff), cutoff).collect()}
    assert whole.keys() == past.keys() and len(whole) > 100
    assert all(abs(whole[u].probability - past[u].probability) < 1e-6 for u in whole)
    assert any(r.paid for r in whole.values()) and not any(r.paid for r in past.values())


def test_chances_without_examples(spark):
    rows = [(1, 1, "click", 0), (2, 1, "pay", 100), (1, 1, "pay", 100)]
    got = B.purchase_chances(actions(spark, rows), F.lit(T + dt.timedelta(seconds=50))).collect()
    assert [(r.user_id, r.probability, r.paid) for r in got] == [(1, 0.0, True)]


def test_buyers_get_higher_chances(spark, sf01):
    scored = behaviour.purchase_prediction(spark, sf01).toPandas()
    ranks, buyers = scored.probability.rank(), scored.paid.sum()
    area = (ranks[scored.paid].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(scored) - buyers))
    assert buyers >= 500 and area >= 0.6
