"""Wide-column store operators and the recommendation worked example."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from weblake.operators import cells as C

CELLS = [
    ("0001", "info", "username", 1, "ann"),
    ("0001", "info", "username", 2, "anna"),
    ("0001", "info", "city", 1, "Oslo"),
    ("0002", "info", "username", 1, "bob"),
    ("0010", "stats", "visits", 1, "7"),
]
SCHEMA = "row_key string, family string, qualifier string, version bigint, value string"


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(CELLS, SCHEMA)


def test_scan_keeps_newest(cells):
    got = {(r.row_key, r.qualifier): r.value for r in C.scan(cells).collect()}
    assert got == {("0001", "username"): "anna", ("0001", "city"): "Oslo", ("0002", "username"): "bob",
                   ("0010", "visits"): "7"}


def test_versions(cells):
    got = [(r.rank, r.value) for r in C.versions(cells, 3).where("qualifier = 'username' and row_key = '0001'")
           .orderBy("rank").collect()]
    assert got == [(1, "anna"), (2, "ann")]
    assert C.versions(cells, 1).count() == 4


def test_range_store_reads_half_open_range(spark, cells):
    path = tempfile.mkdtemp(prefix="ranges-", dir="/tmp") + "/r"
    C.write_ranges(cells, path, 3)
    got = C.scan(C.key_range(spark, path, "0001", "0010"))
    assert sorted(r.row_key for r in got.collect()) == ["0001", "0001", "0002"]
    plan = C.key_range(spark, path, "0001", "0010")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan


def test_to_rows_gives_null_for_missing_family(cells):
    rows = {r.row_key: r for r in C.to_rows(C.scan(cells), ["info", "stats"]).collect()}
    assert rows["0002"]["info"] == {"username": "bob"} and rows["0002"]["stats"] is None
    assert rows["0001"]["info"] == {"username": "anna", "city": "Oslo"}


def test_cells_round_trip_rows(spark):
    df = spark.createDataFrame([(1, "a", None, 3), (2, None, "", None)], "id int, name string, tag string, n int")
    cells = C.to_cells(df, F.col("id").cast("string"), F.lit(1).cast("bigint"),
                       {"f": {"name": F.col("name"), "tag": F.col("tag")}, "g": {"n": F.col("n")}})
    assert cells.where("value is null").count() == 0
    rows = {r.row_key: r for r in C.to_rows(C.scan(cells), ["f", "g"]).collect()}
    assert rows["1"]["f"] == {"name": "a"} and rows["1"]["g"] == {"n": "3"}
    assert rows["2"]["f"] == {"tag": ""} and rows["2"]["g"] is None


def test_put_batches(spark, cells):
    puts = spark.createDataFrame(
        [
            (1, "0001", "info", "city", 1, "Bergen"),   # replaces version 1
            (1, "0003", "info", "username", 5, "cy"),   # new row
            (1, "0003", "info", "username", 5, "cy"),   # same put twice counts once
            (1, "0002", "info", "city", 3, "X"),        # conflicting values: both rejected
            (1, "0002", "info", "city", 3, "Y"),
            (2, "0001", "info", "city", 1, "Tromso"),   # later batch wins
            (2, "0001", "Info", "city", 9, "Z"),        # unknown family
            (2, "0010", "stats", "visits", 0, "1"),     # older version is kept beside
        ],
        "batch_no int, " + SCHEMA,
    )
    store, rejected = C.put(cells, puts, ["info", "stats", "prefs"])
    got = {(r.row_key, r.qualifier, r.version): r.value for r in store.collect()}
    assert got[("0001", "city", 1)] == "Tromso"
    assert got[("0003", "username", 5)] == "cy"
    assert ("0002", "city", 3) not in got
    assert got[("0010", "visits", 0)] == "1" and got[("0010", "visits", 1)] == "7"
    assert store.count() == 7
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["conflicting_values", "conflicting_values", "unknown_family"]


# User actions of the worked example; weights click 1, search 3, collect 5, pay 10.
ACTIONS = [
    (1, "u1", "a", "click"), (2, "u1", "b", "search"),
    (3, "u2", "a", "collect"), (4, "u2", "c", "pay"),
    (5, "u3", "b", "search"), (6, "u3", "b", " CLICK "), (7, "u3", "c", "collect"), (8, "u3", "d", "click"),
    (8, "u3", "d", "click"), (9, "u3", "d", "share"), (10, "u1", None, "search"),
]
