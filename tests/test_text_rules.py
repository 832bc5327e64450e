"""Tokenizer, word count and text sink rules on small hand-made lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from weblake.operators import text as T
from weblake.sources import text as text_io

# Lines and the tokens the rules give them (odd rows included).
CASES = [
    ("red fox red", ["red", "fox", "red"]),
    ("Red  fox,", ["Red", "", "fox,"]),
    (" fox  ", ["", "fox"]),
    ("red\tfox", ["red\tfox"]),
    ("数据 分析", ["数据", "分析"]),
    ("", [""]),
    ("   ", []),
    ("a b c", ["a b", "c"]),
    ("one\r\ntwo\rthree\nfour\n", ["one", "two", "three", "four"]),
    ("x\n\ny", ["x", "", "y"]),
    ("end\r", ["end"]),
    ("\n", [""]),
    (None, []),
]


def java_like_split(line):
    """Brute-force reference: Java's String.split(" ") on each line."""
    import re

    if line is None:
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", line)
    out = []
    for piece in re.split(r"\r\n|\r|\n", body):
        if piece == "":
            out.append("")
            continue
        parts = piece.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        out.extend(parts)
    return out


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, s) for i, (s, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id int, content string")


def test_tokens_follow_rules(lines):
    got = {r["id"]: [] for r in lines.collect()}
    for r in T.tokenize(lines, "content", keep=["id"]).orderBy("id", "pos").collect():
        got[r["id"]].append(r["token"])
    for i, (line, want) in enumerate(CASES):
        assert got[i] == want, line
        assert java_like_split(line) == want


def test_word_count_sums_to_token_total(lines):
    counts = T.word_count(lines, "content")
    total = sum(len(t) for _, t in CASES)
    assert counts.agg(F.sum("count")).first()[0] == total
    empties = sum(t.count("") for _, t in CASES)
    assert dict((r["word"], r["count"]) for r in counts.collect())[""] == empties


def test_word_count_sql_keeps_trailing_empty_tokens(spark):
    df = spark.createDataFrame([("a b ",), ("",), (None,), ("a,b",)], "content string")
    got = {r["word"]: r["count"] for r in T.word_count_by_delimiter(df, "content", " ").collect()}
    assert got == {"a": 1, "b": 1, "": 2, "a,b": 1}
    got = {r["word"]: r["count"] for r in T.word_count_by_delimiter(df, "content", ",").collect()}
    assert got == {"a b ": 1, "": 1, "a": 1, "b": 1}


def test_pairs_round_trip_with_tabs(spark):
    out = tempfile.mkdtemp(prefix="pairs-", dir="/tmp")
    df = spark.createDataFrame([("a\tb", 2), ("", 1), ("数据", 3)], "word string, count bigint")
    text_io.write_pairs(df, out + "/o", "word", "count")
    back = {r["word"]: r["count"] for r in text_io.read_pairs(spark, out + "/o", "word", "count").collect()}
    assert back == {"a\tb": 2, "": 1, "数据": 3}
    # Rewriting replaces the earlier output.
    text_io.write_pairs(df.limit(1), out + "/o", "word", "count")
    assert text_io.read_pairs(spark, out + "/o", "word", "count").count() == 1


def test_sink_refuses_output_containing_input(spark):
    out = tempfile.mkdtemp(prefix="refuse-", dir="/tmp")
    src = os.path.join(out, "input")
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    with pytest.raises(ValueError):
        text_io.write_pairs(df, out, "word", "count", inputs=[src])
    with pytest.raises(ValueError):
        text_io.write_pairs(df, src, "word", "count", inputs=[src])
