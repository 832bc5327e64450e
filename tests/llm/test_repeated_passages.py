"""Removed bytes against a direct search for every 100-byte string."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from weblake.llm import repeated_passages as R


def brute(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - 99):
            s = body[i : i + 100]
            if s in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(s)
        kept = bytes(b for b, g in zip(body, gone) if not g)
        out[doc] = (len(body), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def result(df) -> dict[int, tuple]:
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = brute([(r.doc_id, r.text) for r in docs.collect()])
    assert result(R.repeat_report(docs)) == want
    assert sum(w[1] > 0 for w in want.values()) > 50


def test_edges_and_odd_texts(spark, monkeypatch):
    rng = np.random.default_rng(2)
    text = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    shared, rows = text(300), []
    for i in range(60):
        a, b = sorted(rng.integers(0, 300, 2))
        rows.append((i, text(rng.integers(0, 150)) + shared[a:b] + text(rng.integers(0, 150))))
    rows += [(100, "ab" * 400), (101, "é" * 120), (102, "é" * 120 + "x"), (103, None), (104, ""), (105, shared[:99]), (106, shared[:100]), (107, "z" * 100), (108, "z" * 101), (109, "漢" + shared + "漢")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(5)
    want = brute(rows)
    assert result(R.repeat_report(docs)) == want
    monkeypatch.setattr(R, "BLOCK", 150)
    assert result(R.repeat_report(docs)) == want
    assert R.repeat_report(docs.limit(0)).count() == 0


def test_repeated_rows_and_cut_texts(spark):
    long = "An old passage that stands in two documents, and is long enough to be found: " * 2
    rows = [(1, long, 7), (1, long, 7), (2, "New words. " + long + "é", 8), (3, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    left = R.without_repeats(docs)
    assert left.columns == docs.columns
    got = sorted(map(tuple, left.collect()), key=str)
    assert [g[1] for g in got[:2]] == [long, long]
    assert len(got[2][1]) < 40 and got[2][1].startswith("New words") and got[3] == (3, None, 9)
