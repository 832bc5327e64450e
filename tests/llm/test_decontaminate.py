"""Benchmark items found word for word and with other values, and texts left alone."""

from __future__ import annotations

import re

from weblake.llm import decontaminate as D

ITEM = "a train leaves Berlin at 5 km from the old bridge and reaches Berlin after 12 minutes, how fast did it go on the way there"


def test_changed_values(spark):
    texts = {
        1: "Some words first. " + ITEM + ". And more after it.",
        2: "A TRAIN leaves Madrid at 7 km from the old bridge and reaches Madrid after 90 minutes, how fast did it go on the way there",
        3: ITEM.replace("Berlin", "Madrid", 1),  # two names for one
        4: "nothing of the kind stands in this text, which is about trains and bridges all the same, as it happens to be",
        5: None, 6: "", 7: "1 2 3 4 5 6 7 8 9 10 11 12", 8: " ".join(ITEM.split()[:9]),
    }
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in [*texts.items(), (1, texts[1])]], "doc_id long, text string, share double")
    items = spark.createDataFrame([(10, ITEM, "x"), (11, None, "x"), (12, "too short", "x"), (13, "1 2 3 4 5 6 7 8 9", "x")], "item_id long, text string, doc_id string")
    got = {(r.doc_id, r.item_id): r.share for r in D.find_items(docs, items).collect()}
    assert got.keys() == {(1, 10), (2, 10), (7, 13)} and min(got.values()) > 0.8
    assert sorted(r.doc_id for r in D.without_items(docs, items).collect()) == [3, 4, 5, 6, 8]
    assert D.find_items(docs.limit(0), items).count() == 0 == D.find_items(docs, items.limit(0)).count()


def test_copies_with_different_values_and_longer_names(spark):
    place = "somebody walks along the river every morning and then meets a friend in Vienna before both of them go home again by the last train of the day"
    texts = {1: f"{ITEM}. {ITEM.replace('Berlin', 'Madrid')}", 2: place.replace("Vienna", "New York"), 3: f"{ITEM.replace('Berlin', 'Madrid', 1)}. {ITEM}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM), (11, place)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in D.find_items(docs, items).collect()) == [(1, 10), (2, 11), (3, 10)]


def test_sentences_of_one_build_and_very_short_items(spark):
    items = {1: "Der Mann kauft in der Stadt ein Buch und liest es am Abend in der Küche", 2: "the old"}
    texts = {
        1: "Der Hund kauft in der Fabrik ein Auto und liest es am Morgen in der Garage", 2: f"Gestern stand hier: {items[1]}.",
        3: "Der Mann kauft in der Stadt ein Heft und liest es am Abend in der Küche", 4: "Nobody knew the old man who lived there.", 5: None,
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, _found int")
    items = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in D.find_items(docs, items).collect()} == {(2, 1), (3, 1), (4, 2)}
    left = D.without_items(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 4, 5]


def test_short_items_and_items_of_mostly_numbers(spark):
    items = {
        1: "What is the capital of France?", 2: "12 + 7 = 19, 19 * 3 = 57, 57 - 8 = 49", 3: "Who wrote Faust?",
        4: "Add 3 km to 5 km and 7 km, then 9 km", 5: "Name the longest river that flows through Vienna", 6: "?!",
    }
    texts = {100 + i: f"They were asked, {t} Nobody knew." for i, t in items.items()} | {200 + i: t for i, t in items.items()}
    texts |= {301: "What is the capital of Spain?", 302: "13 + 7 = 20, 20 * 3 = 60, 60 - 8 = 52", 303: "Who wrote Hamlet?", 304: "What is the capital"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = D.find_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k + i, i) for k in (100, 200) for i in range(1, 6)} | {(301, 1)}


def test_shuffled_join_finds_the_same(spark, sf001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    found = sorted(map(tuple, D.find_items(docs, items).collect()))
    monkeypatch.setattr(D, "SENT_WINDOWS", 0)
    assert found == sorted(map(tuple, D.find_items(docs, items).collect()))
    words = lambda t: " ".join(re.findall(r"\w+", (t or "").lower()))
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    whole = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if words(r.text) in t}
    assert whole and whole <= {x[:2] for x in found}
