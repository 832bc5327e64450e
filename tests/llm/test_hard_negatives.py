"""Negatives against a full search, with ties, odd vectors and small blocks."""

from __future__ import annotations

import math
import random

from weblake.llm import hard_negatives as H


def brute(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(256 * x) for x in vector], label)
    out = []
    for a in anchors & usable.keys():
        vector, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (v, other) in usable.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)]
    return sorted(out)


def mined(spark, rows, anchors):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, rank string")
    found = H.hard_negatives(table, table.where(table.vec_id.isin(list(anchors))))
    return sorted(map(tuple, found.collect()))


def test_equals_a_full_search(spark, monkeypatch):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, [round(4 * (x + rng.gauss(0, 0.1))) / 4 for x in rng.choice(centres)], rng.randrange(3)) for i in range(400)]
    rows += [(1000, None, 1), (1001, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1), (1002, [float("nan")] * 6, 1), (1003, [float("inf")] + [0.0] * 5, 2), (1004, [0.5] * 6, None)]
    rows += [(1005, [0.0] * 6, 1), (1006, [0.5] * 3, 1), (1007, [0.5] * 3, 1), (1008, [0.5] * 3, 2), (1009, [], 0), (None, [0.5] * 6, 1)]
    anchors = {*range(0, 400, 9), 1000, 1002, 1005, 1006, 1009}
    want = brute(rows, anchors)
    assert len(want) > 300 and mined(spark, rows, anchors) == want
    for name, value in (("ROWS", 150), ("SEARCHES", 60), ("STEP", 16)):
        monkeypatch.setattr(H, name, value)
    assert mined(spark, rows, anchors) == want


def test_no_rows_and_repeated_rows(spark):
    near = [1.0, 0.0]
    rows = [(1, near, 0), (1, near, 0), (2, near, 0), (3, [0.9, 0.1], 1)]
    assert {tuple(r[:4]) for r in mined(spark, rows, {1})} == {(1, 2, 1, 3)}
    assert mined(spark, rows, {77}) == [] and mined(spark, [(1, None, 0)], {1}) == []
