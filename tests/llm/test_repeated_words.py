"""Removed words against a direct search for every window of 50 words."""

from __future__ import annotations

import hashlib
import random
import re

from weblake.llm import repeated_words as R


def brute(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    least = lambda doc: -1 << 63 if doc is None else doc
    texts = [(least(d), re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first: dict[tuple, int] = {}
    for doc, words in texts:
        for i in range(len(words) - 49):
            w = tuple(words[i : i + 50])
            first[w] = min(first.get(w, doc), doc)
    out = []
    for (doc, _), (number, words) in zip(rows, texts):
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < number:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def result(docs) -> list[tuple]:
    return sorted(map(tuple, R.repeat_report(docs).collect()), key=str)


def test_documents(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        want = brute([(r.doc_id, r.text) for r in docs.collect()])
        assert result(docs) == want
        assert sum(w[2] > 0 for w in want) > 20


def test_few_words_and_crowded_shards(spark, monkeypatch):
    rng = random.Random(3)
    shared = [rng.choice("abcdé") for _ in range(300)]
    rows: list[tuple] = []
    for i in range(80):
        a, b = sorted(rng.choices(range(300), k=2))
        own = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(40))] for _ in range(2)]
        rows.append((i, rng.choice([" ", "\n", " \t", "\v"]).join(own[0] + shared[a:b] + own[1])))
    rows += [(90, "a " * 49), (91, "a " * 50), (92, "a " * 200), (93, None), (94, ""), (95, " ".join(shared)), (96, "a b " * 60 + " "), (None, " ".join(shared[40:100])), (97, " ".join(shared)), (97, " ".join(shared)), (97, "x " + " ".join(shared))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _repeats string").repartition(5)
    want = brute(rows)
    assert result(docs) == want
    monkeypatch.setattr(R, "SHARD", 3)
    assert result(docs) == want
    assert R.repeat_report(docs.limit(0)).count() == 0


def test_automaton():
    rng = random.Random(4)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(4)]
        automaton, query = R.Automaton(), [rng.randrange(3) for _ in range(15)]
        for text in texts:
            automaton.read(text)
        held = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        want = [max((n for n in range(1, i + 2) if tuple(query[i + 1 - n : i + 1]) in held), default=0) for i in range(15)]
        assert automaton.statistics(query) == want


def test_cut_texts_keep_other_columns(spark):
    old = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "a  b\n" + old, 7), (2, "new\n" + old + "  end", 8), (3, None, 9)]
    left = R.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, _repeats int"))
    assert left.columns == ["doc_id", "text", "_repeats"]
    assert sorted(map(tuple, left.collect())) == [rows[0], (2, "new end", 8), rows[2]]
