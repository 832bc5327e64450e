"""Upserts, delimited text tables, folders as partitions, and events landed once."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from weblake.sources import  tables
from weblake.streaming import jobs

MEMBERS = "id bigint, name string, age int, gender string, dept_id int, hire_date date, staged boolean"


@pytest.mark.parametrize("sep", [",", "\t", "'"])
def test_text_table_keeps_every_value(spark, sep):
    names = [None, "", "\\N", " a ", f"a{sep}b", "a\nb\r\nc\r", "\\n\\r\\\\", '"q"', "\x01\x00", "漢é", "\\", f"rn\\{sep}", "NULL"]
    table = f"{tables.fresh_database(spark, 'text')}.member_text"
    tables.create_text_table(spark, table, "id bigint, name string, age int", sep)
    rows = [(i, name, None if i % 2 else i) for i, name in enumerate(names)]
    spark.createDataFrame(rows, "id long, name string, age int").coalesce(1).write.insertInto(table)
    assert sorted(map(tuple, spark.table(table).collect())) == rows
    folder = tables.table_location(spark, table).removeprefix("file:")
    text = "".join(open(f, newline="").read() for f in glob.glob(f"{folder}/part-*"))
    assert text.startswith(f"0{sep}\\N{sep}0\n1{sep}{sep}\\N\n") and len(text.split("\n")) == len(rows) + 1
    spark.sql(f"DROP TABLE {table}")
    assert not os.path.exists(folder)


def test_day_folders_as_partitions(spark, tmp_path):
    for day, text in (("2024-03-01", "a,\t \r\n\n"), ("2024-03-02", "b\n")):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "log").write_bytes(text.encode())
    table = f"{tables.fresh_database(spark, 'days')}.log"
    tables.declare_line_folders(spark, table, str(tmp_path), "day date")
    (tmp_path / "day=2024-03-03").mkdir()
    (tmp_path / "day=2024-03-03" / "log").write_text("c\n")
    assert spark.table(table).count() == 3
    for _ in range(2):
        tables.add_folder(spark, table, {"day": "2024-03-03"})
    assert sorted((str(r.day), r.line) for r in spark.table(table).collect()) == [("2024-03-01", ""), ("2024-03-01", "a,\t \r"), ("2024-03-02", "b"), ("2024-03-03", "c")]
    one = spark.table(table).where("day = '2024-03-02'")
    assert one.inputFiles() == [f"file://{tmp_path}/day=2024-03-02/log"]
    spark.sql(f"DROP TABLE {table}")
    assert len(list(tmp_path.glob("day=*/log"))) == 3


def test_events_land_once_over_restarts(spark, tmp_path):
    rows = spark.range(60).selectExpr("id action_id", "id % 7 user_id", "null item_id", "' Pay' action", "timestamp_seconds(id) action_ts", "null platform", "'' search_term")
    rows = rows.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in jobs.ACTION_COLUMNS.split(", ")])
    table, where = f"{tables.fresh_database(spark, 'land')}.actions", str(tmp_path / "landed")
    jobs.declare_landed_actions(spark, table, where, 4)
    for i, (low, high) in enumerate([(0, 20), (10, 40), (0, 60)]):
        part = rows.where(F.col("action_id").between(low, high - 1))
        part.unionAll(part.limit(5)).coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
        jobs.ingest_actions(spark, str(tmp_path / "in/*"), table, str(tmp_path / "progress"), bytes_per_batch=1)
        assert spark.table(table).count() == high
    assert sorted(jobs.landed_actions(spark, table).collect()) == sorted(rows.collect())
    # A catalog that has forgotten the table finds its rows again.
    spark.sql(f"DROP TABLE {table}")
    jobs.declare_landed_actions(spark, table, where, 4)
    assert spark.table(table).count() == 60
    # The last batch is replayed: it replaces its own rows.
    last = max(glob.glob(str(tmp_path / "progress/commits/[0-9]*")), key=lambda f: int(os.path.basename(f)))
    os.remove(last)
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
    jobs.ingest_actions(spark, str(tmp_path / "in/*"), table, str(tmp_path / "progress")).stop()
    assert jobs.landed_actions(spark, table).count() == 60


def test_hive_tables_leave_no_database_in_the_working_folder(tmp_path):
    """Two programs started in one folder would else lock each other out."""
    import os
    import subprocess
    import sys

    program = """
from pyspark.sql import SparkSession
from weblake.sources.tables import hive_session
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
hive = hive_session(spark)
hive.sql("CREATE TABLE t (id bigint) STORED AS RCFILE LOCATION 'rows'")
print(hive.table("t").count())
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0 and done.stdout.strip().endswith("0"), done.stderr[-2000:]
    assert not (tmp_path / "metastore_db").exists()
