"""The recurrent network's gradients, and scores of documents held out from training."""

from __future__ import annotations

import numpy as np

from weblake.llm import toxicity as T


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    x, live = rng.normal(size=(5, 4, T.WordInputs.SIZE)), np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    y, net = np.array([1.0, 0, 1, 0]), T.Network(hidden=3)
    assert np.allclose(net.score(x, live), net.forward(x, live), atol=1e-5)
    _, grad = net.gradients(x, live, y)
    for name, value in net.p.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        loss = []
        for d in (1e-5, -1e-5):
            value[at] += d
            loss.append(net.gradients(x, live, y)[0])
            value[at] -= d
        assert np.isclose((loss[0] - loss[1]) / 2e-5, grad[name][at], atol=1e-6), name


def test_held_out_accuracy(spark, sf01):
    got = T.document_toxicity(spark, sf01).toPandas()
    labels = spark.read.parquet(f"{sf01}/labels.parquet").toPandas()
    held = got[got["held_out"]].merge(labels, on="doc_id")
    assert got["score"].between(0, 1).all() and len(held) > 300
    right = held["predicted"] == held["toxic"]
    assert right.mean() > 0.95 and right[held["toxic"] == 1].mean() > 0.9


def test_windows_cover_every_word_and_odd_texts(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    texts, toxic = T.labelled_sample(docs, labels)
    model = T.train_model(texts, toxic)
    calm = next(t.split() for t, y in zip(texts, toxic) if not y and len(t) > 4000)
    for n in (0, 30, 63, 64, 100, 500):
        assert model.score([" ".join([*calm[:n], "idiot", *calm[n:]])])[0] > 0.5, n
    for gap in "_-.":
        for n in (0, 20, 100, 500):
            assert model.score([gap.join([*calm[:n], "idiot", *calm[n:]])])[0] > 0.5 > model.score([gap.join(calm)])[0], (gap, n)
    rows = [(1, None, 2), (2, "", 2), (3, "of the idiot", 2), (3, "of the idiot", 2), (None, "of the " * 70_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    assert sorted(str(r.doc_id) for r in T.score_toxicity(docs, model).where("score >= 0.5").collect()) == ["3", "3"]
    assert T.without_toxic(docs, model).count() == 3 and T.without_toxic(docs, model).columns == docs.columns
    assert T.score_toxicity(docs.limit(0), model).count() == 0
    assert T.train_model([], np.zeros(0)).score(["x", ""]).max() < 0.5


def test_pieces_of_long_words_cover_every_character():
    for n in (0, 1, 64, 65, 96, 97, 1000):
        word = "".join(chr(0x4E00 + i) for i in range(n))
        pieces = T.split_words(f"a {word} b")[1:-1]
        assert all(len(p) <= T.PIECE for p in pieces) and all(any(word[i : i + T.GRAM] in p for p in pieces) for i in range(n)), n
