"""Chains and circles of links, refreshed profiles, and how good a division of users is."""

from __future__ import annotations

import datetime as dt

import numpy as np

from weblake.operators.behaviour import SEGMENT_COUNTS, segments
from weblake.operators.links import ancestors, components
from weblake.plans import behaviour, cells


def test_a_long_chain_is_one_component(spark):
    rows = [(f"{i:04}", f"{i + 1:04}") for i in range(300)] + [("b", "a"), ("c", "c")]
    got = {r.node: r.root for r in components(spark.createDataFrame(rows, "a string, b string")).collect()}
    assert {got[f"{i:04}"] for i in range(1, 301)} == {"0000"} and got["b"] == "a" and "c" not in got


def test_ancestors_of_chains_and_circles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 7), (7, 5), (8, 8), (9, 99)]
    found = ancestors(spark.createDataFrame(rows, "id int, up int"), "id", "up").collect()
    assert len(found) == len(set(found))
    above = {i: {r.above for r in found if r.node == i} for i, _ in rows}
    assert above == {1: {1}, 2: {1, 2}, 3: {1, 2, 3}, 4: {1, 2, 3, 4}, 5: {5, 6, 7}, 6: {5, 6, 7}, 7: {5, 6, 7}, 8: {8}, 9: {9}}


def test_a_second_refresh_changes_nothing(spark, sf0001, tmp_path):
    first = cells.profile_refresh(spark, sf0001)
    first.write.parquet(str(tmp_path / "profile_cells.parquet"))
    spark.read.parquet(f"{sf0001}/user_actions.parquet").write.parquet(str(tmp_path / "user_actions.parquet"))
    second = cells.profile_refresh(spark, str(tmp_path))
    assert first.count() == second.count() and first.exceptAll(second).isEmpty()


def spread(places: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of squared distances to the means of the groups, and these means."""
    means = np.array([places[labels == s].mean(axis=0) for s in np.unique(labels)])
    return sum(((places[labels == s] - m) ** 2).sum() for s, m in zip(np.unique(labels), means)), means


def test_segments_are_close_to_the_best_division(spark, sf001):
    got = behaviour.user_segments(spark, sf001).toPandas()
    assert got.user_id.is_unique and set(got.segment) == {1, 2, 3, 4, 5}
    assert got.groupby(list(SEGMENT_COUNTS)).segment.nunique().max() == 1
    places, labels = np.log1p(got[list(SEGMENT_COUNTS)].to_numpy(float)), got.segment.to_numpy()
    cost, means = spread(places, labels)
    nearest = ((places[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != labels).mean() <= 0.02
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(30):
        centres = places[rng.choice(len(places), 5, replace=False)]
        for _ in range(40):
            at = ((places[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([places[at == s].mean(axis=0) if (at == s).any() else centres[s] for s in range(5)])
        best = min(best, spread(places, at)[0])
    assert cost <= 1.25 * best


def test_few_places_are_segments_of_their_own(spark):
    when = dt.datetime(2024, 3, 4, tzinfo=dt.UTC)
    rows = [(1, 1, " Click"), (2, 2, "click"), (3, 3, None), (4, 4, "pay"), (4, 4, "pay")]
    actions = spark.createDataFrame([(*r, when) for r in rows], "action_id long, user_id long, action string, action_ts timestamp")
    got = {r.user_id: (r.segment, r.clicks, r.pays) for r in segments(actions).collect()}
    assert got[1] == got[2] and len({s for s, *_ in got.values()}) == 3 and got[4][1:] == (0, 1) and {s for s, *_ in got.values()} == {1, 2, 3}
    assert segments(actions.limit(0)).count() == 0
