"""Loads into one store: late lines, a corrected rerun, database totals, and inputs of one kind only."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from weblake.plans.cells import padded_key
from weblake.sources import text

LINES = "log_file string, line_no bigint, line string, received_at timestamp"
RANGES = "range_id bigint, ip_from bigint, ip_to bigint, country string, province string, city string, isp string"
DAY = dt.datetime(2024, 3, 5, 4, 0, 0)


def line(t: dt.datetime) -> str:
    return (
        f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" 200 5 "h.example.org" "-" - '
        '"curl/8.0" "-" 10.1.1.1:80 200 0.01 0.02'
    )


class Stopped(Exception):
    """Stands for a driver that dies."""


def test_long_ids_keep_separate_keys(spark):
    ids = spark.createDataFrame([(7,), (12345678901234,), (12345678901235,)], "id long")
    assert {r[0] for r in ids.select(padded_key(ids["id"])).collect()} == {"0000000000007", "12345678901234", "12345678901235"}


def test_file_names_with_blanks_and_signs(spark, tmp_path):
    for name in ("a b", "c+d", "é%20"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x y.txt").write_bytes(b"one\rtwo\n")
    assert {r.file_name for r in text.read_lines(spark, str(tmp_path)).collect()} == {"a b/x y.txt", "c+d/x y.txt", "é%20/x y.txt"}
    assert text.read_lines(spark, str(tmp_path), "\n").where("line = 'one\rtwo'").count() == 3
