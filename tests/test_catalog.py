"""Catalog behaviour of the warehouse jobs: who owns the files, what the
catalog records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weblake.plans import warehouse
from weblake.sources import tables as tb


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_dropping_a_managed_table_deletes_its_files(spark, sf0001):
    df = warehouse.managed_table(spark, sf0001)
    table = [r for r in spark.sql("SHOW DATABASES").collect() if r[0].startswith("managed_")][-1][0] + ".member_t"
    assert tb.table_type(spark, table) == "MANAGED"
    location = _local(tb.table_location(spark, table))
    assert os.path.isdir(location) and df.count() > 0
    spark.sql(f"DROP TABLE {table}")
    assert not os.path.exists(location)


def test_dropping_the_external_table_keeps_files(spark, sf0001, tmp_path):
    folder = tmp_path / "exports" / "p0"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("1,ann,30,F,2,2020-01-02\n2,\\N,x,M,,2021-02-30\r\n", encoding="utf-8")
    df = warehouse.external_table_over(spark, str(tmp_path / "exports"))
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [tuple(r) for r in rows][0][:3] == (1, "ann", 30)
    assert rows[1].name is None and rows[1].age is None and rows[1].dept_id is None and rows[1].hire_date is None
    db = [r[0] for r in spark.sql("SHOW DATABASES").collect() if r[0].startswith("ext_")][-1]
    assert tb.table_type(spark, f"{db}.staged_member_lines") == "EXTERNAL"
    (folder / "b.csv").write_text("3,cy,5,F,1,2019-05-06\n", encoding="utf-8")
    spark.catalog.refreshTable(f"{db}.staged_member_lines")
    assert spark.table(f"{db}.staged_member").count() == 3
    spark.sql(f"DROP VIEW {db}.staged_member")
    spark.sql(f"DROP TABLE {db}.staged_member_lines")
    assert sorted(os.listdir(folder)) == ["a.csv", "b.csv"]


def test_bucket_layout_is_registered(spark, sf0001):
    warehouse.bucketed_table(spark, sf0001)
    db = [r[0] for r in spark.sql("SHOW DATABASES").collect() if r[0].startswith("bucket_")][-1]
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.member_bucket").collect()}
    assert info.get("Num Buckets") == "5" and "name" in info.get("Bucket Columns", "")


def test_view_is_stored_and_reflects_its_tables(spark, sf0001):
    df = warehouse.view_query(spark, sf0001)
    db = [r[0] for r in spark.sql("SHOW DATABASES").collect() if r[0].startswith("view_")][-1]
    assert tb.table_type(spark, f"{db}.member_dept") == "VIEW"
    assert df.count() > 1
    one = df.select("id").first()["id"]
    members = spark.table(f"{db}.members").where(F.col("id") == one).limit(1).collect()
    schema = spark.table(f"{db}.members").schema
    spark.sql(f"DROP TABLE {db}.members")
    spark.createDataFrame(members, schema).write.saveAsTable(f"{db}.members")
    assert [r.id for r in spark.sql(f"SELECT * FROM {db}.member_dept").collect()] == [one]


def test_partition_folders_per_gender(spark, sf0001):
    df = warehouse.partition_insert_dynamic(spark, sf0001)
    db = [r[0] for r in spark.sql("SHOW DATABASES").collect() if r[0].startswith("part_dynamic_")][-1]
    location = _local(tb.table_location(spark, f"{db}.member_part"))
    folders = {d for d in os.listdir(location) if d.startswith("gender=")}
    genders = {r.gender for r in df.select("gender").distinct().collect()}
    assert len(folders) == len(genders)
    assert df.where(F.col("gender") == "").count() == 0
