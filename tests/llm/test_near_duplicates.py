"""Near-duplicate components against all pairs of full shingle sets."""

from __future__ import annotations

import re

import numpy as np
import pytest

from weblake.llm import near_duplicates as N
from weblake.operators.links import components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    """Components by comparing every pair that shares a shingle."""
    sets, root, where = [shingles(t) for _, t in rows], list(range(len(rows))), {}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in where.get(x, [])}:
            if 100 * len(s & sets[j]) >= 75 * len(s | sets[j]):
                root[find(i)] = find(j)
        for x in s:
            where.setdefault(x, []).append(i)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return {doc: (len(s), smallest[find(i)], doc == smallest[find(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets))}


def result(df) -> dict[int, tuple[int, int, bool]]:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    want = brute(rows)
    assert result(N.near_duplicates(docs)) == want
    assert sum(not k for _, _, k in want.values()) > 100


@pytest.mark.parametrize("most", [None, 3000])
def test_one_large_group_with_random_edits(spark, monkeypatch, most):
    """Many different versions of one text; the second run cuts the group into parts."""
    if most:
        monkeypatch.setattr(N, "MOST_SKETCHED", most)
        monkeypatch.setattr(N, "MOST_SHINGLES", most)
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(300):
        words = list(base)
        for k in rng.integers(0, 150, rng.integers(0, 12)):
            words[k] = f"x{rng.integers(1_000_000)}"
        rows.append((1000 - i, " ".join(words)))
    assert result(N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute(rows)


def test_odd_rows(spark):
    rows = [(5, "A b c"), (4, "a B\tc\n"), (3, "a b"), (9, None), (8, ""), (7, " \n"), (6, "one two three four five"), (6, "one two three four five"), (2, "ONE two three four five"), (1, "É b c d e f"), (0, "é b c d e f")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = result(N.near_duplicates(docs))
    assert got == {5: (1, 4, False), 4: (1, 4, True), 3: (1, 3, True), 9: (0, 9, True), 8: (0, 8, True), 7: (0, 7, True), 6: (1, 2, False), 2: (1, 2, True), 1: (2, 1, True), 0: (2, 0, True)}
    assert N.near_duplicates(docs.limit(0)).count() == 0
    assert N.near_duplicates(docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")).where("kept").count() == len(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("id AS a", "id + 1 AS b").unionAll(spark.createDataFrame([(500, 900), (900, 700), (3, 3)], "a long, b long"))
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 900: 500, 700: 500}
