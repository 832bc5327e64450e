"""Warehouse jobs: catalog tables, partitions, buckets, views, loads, inserts,
delimited reads and file-format round trips.

Every job works in a fresh database under the shared folder, so reruns never
collide, and returns its table read back through the catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake import storage
from weblake.plans.common import read_table, table_path
from weblake.sources import files
from weblake.sources import tables as tb
from weblake.sources.delimited import parse_schema, read_delimited
from weblake.sources.keyed import create_keyed_table, read_keyed_table, upsert

# Columns of the staged member exports.
STAGED_SCHEMA = "id bigint, name string, age int, gender string, dept_id int, hire_date date"


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``staged_lines`` read against the member export schema."""
    return read_delimited(
        read_table(spark, data_dir, "staged_lines"), STAGED_SCHEMA, ",", keep=["file_name", "line_no"]
    )


def _view(df: DataFrame, label: str) -> str:
    name = f"_{label}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the delimited rules.

STAGED_ROWS_CTE = r"""
WITH f AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r\z', ''), ',') AS p FROM staged_lines
), v AS (
  SELECT file_name, line_no,
    nullif(p[1], '\N') AS f1, nullif(p[2], '\N') AS f2, nullif(p[3], '\N') AS f3,
    nullif(p[4], '\N') AS f4, nullif(p[5], '\N') AS f5, nullif(p[6], '\N') AS f6
  FROM f
), staged AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_matches(f1, '^-?\d+\z') THEN TRY_CAST(f1 AS BIGINT) END AS id,
    f2 AS name,
    CASE WHEN regexp_matches(f3, '^-?\d+\z') THEN TRY_CAST(f3 AS INTEGER) END AS age,
    f4 AS gender,
    CASE WHEN regexp_matches(f5, '^-?\d+\z') THEN TRY_CAST(f5 AS INTEGER) END AS dept_id,
    CASE WHEN regexp_matches(f6, '^\d{4}-\d{2}-\d{2}\z') THEN TRY_CAST(try_strptime(f6, '%Y-%m-%d') AS DATE) END AS hire_date
  FROM v
)
"""

DELIMITED_SCAN_SQL = STAGED_ROWS_CTE + "SELECT * FROM staged"
EXTERNAL_TABLE_SQL = STAGED_ROWS_CTE + "SELECT id, name, age, gender, dept_id, hire_date FROM staged"
LOAD_DATA_SQL = STAGED_ROWS_CTE + "SELECT id, name, age, gender, dept_id, hire_date, 'b1' AS batch FROM staged"

MANAGED_TABLE_SQL = "SELECT id, name, age, gender, dept_id FROM members"
PARTITION_INSERT_STATIC_SQL = "SELECT id, name, gender FROM members WHERE gender = '女'"
PARTITION_INSERT_DYNAMIC_SQL = "SELECT id, name, nullif(gender, '') AS gender FROM members"
VIEW_QUERY_SQL = """
SELECT m.id, m.name, d.dept_name, d.city FROM members m JOIN departments d ON m.dept_id = d.dept_id
"""
INSERT_SELECT_SQL = STAGED_ROWS_CTE + """
SELECT id, name, age FROM staged WHERE id IS NOT NULL UNION ALL SELECT id, name, age FROM members
"""
INSERT_VALUES_SQL = """
SELECT id, name, age FROM members
UNION ALL SELECT * FROM (VALUES (-1::BIGINT, 'Tova Example', 30), (-2::BIGINT, NULL, NULL), (-3::BIGINT, '数据', 0))
"""
INSERT_OVERWRITE_SQL = STAGED_ROWS_CTE + """
SELECT id, name, age, CAST(year(hire_date) AS INTEGER) AS hire_year FROM members WHERE year(hire_date) <> 2015
UNION ALL
SELECT id, name, age, 2015 AS hire_year FROM staged WHERE year(hire_date) = 2015 AND id IS NOT NULL
"""
INSERT_IF_NOT_EXISTS_SQL = STAGED_ROWS_CTE + """
SELECT id, name, 'M' AS gender FROM members WHERE gender = 'M'
UNION ALL
SELECT id, name, 'F' AS gender FROM staged WHERE id IS NOT NULL AND gender = 'F'
"""
LOAD_DATA_OVERWRITE_SQL = LOAD_DATA_SQL + """
UNION ALL SELECT id, name, age, gender, dept_id, hire_date, 'b2' AS batch FROM members
"""
DELIMITED_TABLE_SQL = "SELECT id, name, age FROM members"
MEMBER_STAGING_MERGE_SQL = STAGED_ROWS_CTE + """
, newest AS (SELECT * FROM staged WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY encode(file_name) DESC, line_no DESC) = 1)
SELECT id, name, age, gender, dept_id, hire_date, true AS staged FROM newest
UNION ALL
SELECT id, name, age, gender, dept_id, hire_date, false FROM members WHERE id NOT IN (SELECT id FROM newest)
"""
DIRECTORY_EXPORT_SQL = r"""
SELECT CAST(id AS VARCHAR) || ',' || coalesce(name, '\N') || ',' || CAST(age AS VARCHAR) AS line
FROM members WHERE age BETWEEN 18 AND 65
"""
PARQUET_ROUNDTRIP_SQL = "SELECT * FROM members"
ORC_ROUNDTRIP_SQL = PARQUET_ROUNDTRIP_SQL
RCFILE_ROUNDTRIP_SQL = "SELECT id, name, age, gender, dept_id, salary, hire_date FROM members"
COMPRESSED_ROUNDTRIP_SQL = """
SELECT c.codec, a.log_file, a.line_no, a.line, a.received_at FROM access_lines a,
  (VALUES ('gzip'), ('bzip2'), ('snappy'), ('lzo')) c(codec)
"""


# ---------------------------------------------------------------------------
# Delimited text


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line read against the export schema."""
    return staged_rows(spark, data_dir)


def external_table_over(spark: SparkSession, folder: str) -> DataFrame:
    """Declare an external table over a folder of member export files and
    return a full query of it.  Dropping the table would keep the files."""
    db = tb.fresh_database(spark, "ext")
    view = tb.declare_delimited_table(spark, f"{db}.staged_member", folder, STAGED_SCHEMA, ",")
    return spark.table(view)


def load_folder_into_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of member export files into partition ``batch='b1'`` of a
    new table ``member_stage``; the files stay in place.  Returns the table."""
    db = tb.fresh_database(spark, "load")
    table = f"{db}.member_stage"
    tb.create_partitioned_table(spark, table, STAGED_SCHEMA, "batch string")
    tb.load_folder(spark, table, folder, STAGED_SCHEMA, {"batch": "b1"})
    return spark.table(table)


def reload_stage_partition(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Table ``member_stage`` holds all members in each of the partitions 'b1' and
    'b2'; a folder of member export files takes the place of 'b1'.  The files stay in
    place, and so does 'b2'.  Returns the table."""
    db = tb.fresh_database(spark, "reload")
    table = f"{db}.member_stage"
    tb.create_partitioned_table(spark, table, STAGED_SCHEMA, "batch string")
    columns = [f.name for f in parse_schema(spark, STAGED_SCHEMA)]
    batches = F.explode(F.array(F.lit("b1"), F.lit("b2"))).alias("batch")
    _members(spark, data_dir).select(*columns, batches).write.insertInto(table)
    tb.load_folder(spark, table, folder, STAGED_SCHEMA, {"batch": "b1"}, overwrite=True)
    return spark.table(table)


def load_members(spark: SparkSession, table: str, lines: DataFrame, quarantine: str) -> None:
    """Bring a keyed member table up to date with lines of member exports.

    Of the lines with one id the last counts, by file name and then line number.  Its
    values take the place of the member's row, NULLs included, or make a new row.
    Lines without a readable id go to the folder ``quarantine``, which holds those of
    one load.  Loading the same lines again changes nothing.
    """
    rows = read_delimited(lines, STAGED_SCHEMA, ",", keep=["file_name", "line_no", "line"])
    rows.where("id IS NULL").select("file_name", "line_no", "line").write.mode("overwrite").parquet(quarantine)
    values = [F.col(f.name) for f in parse_schema(spark, STAGED_SCHEMA) if f.name != "id"]
    newest = rows.where("id IS NOT NULL").groupBy("id").agg(F.max_by(F.struct(*values), F.struct("file_name", "line_no")).alias("v"))
    upsert(spark, table, newest.select("id", "v.*", F.lit(True).alias("staged")), "id")


def member_staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table roster first holds all members; the staged export lines are merged into it."""
    db = tb.fresh_database(spark, "merge")
    table = f"{db}.roster"
    create_keyed_table(spark, table, f"{STAGED_SCHEMA}, staged boolean", parts=16)
    columns = [f.name for f in parse_schema(spark, STAGED_SCHEMA)]
    upsert(spark, table, _members(spark, data_dir).select(*columns, F.lit(False).alias("staged")), "id")
    load_members(spark, table, read_table(spark, data_dir, "staged_lines"), storage.new_work_dir(spark, "merge-quarantine"))
    return read_keyed_table(spark, table)


def partitioned_line_table(spark: SparkSession, folder: str) -> str:
    """Declare an external table over raw log files that lie in one folder a day; returns its name."""
    table = f"{tb.fresh_database(spark, 'days')}.access_log"
    tb.declare_line_folders(spark, table, folder, "day date")
    return table


def delimited_table(spark: SparkSession, data_dir: str, sep: str = ",") -> DataFrame:
    """Managed table member_text, stored as delimited text, filled from members and read back.

    A session without Hive support uses one on the same context, as for RCFile.
    """
    hive = tb.hive_session(spark)
    table = f"{tb.fresh_database(hive, 'delimited')}.member_text"
    tb.create_text_table(hive, table, "id bigint, name string, age int", sep)
    _members(hive, data_dir).select("id", "name", "age").write.insertInto(table)
    return hive.table(table)


def directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members aged 18 to 65 written as ``id,name,age`` lines (``\\N`` for
    NULL) into a folder, replacing it; returns the lines read back."""
    out = storage.new_work_dir(spark, "export")
    q = _members(spark, data_dir).where(F.col("age").between(18, 65)).select("id", "name", "age")
    files.export_delimited(q, out, ",", "\\N")
    return spark.read.text(out).select(F.col("value").alias("line"))


# ---------------------------------------------------------------------------
# Catalog tables


def managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create managed table member_t, fill it from members, read it back."""
    db = tb.fresh_database(spark, "managed")
    table = f"{db}.member_t"
    spark.sql(f"CREATE TABLE {table} (id bigint, name string, age int, gender string, dept_id int) USING parquet")
    _members(spark, data_dir).select("id", "name", "age", "gender", "dept_id").write.insertInto(table)
    return spark.table(table)


def partition_insert_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert members with gender '女' into that named partition, then read
    the table filtered on it (the scan touches only that partition)."""
    db = tb.fresh_database(spark, "part_static")
    table = f"{db}.member_part"
    tb.create_partitioned_table(spark, table, "id bigint, name string", "gender string")
    v = _view(_members(spark, data_dir), "members")
    spark.sql(f"INSERT INTO {table} PARTITION (gender = '女') SELECT id, name FROM {v} WHERE gender = '女'")
    return spark.table(table).where(F.col("gender") == "女")


def partition_insert_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all members, each into the partition of its own gender."""
    db = tb.fresh_database(spark, "part_dynamic")
    table = f"{db}.member_part"
    tb.create_partitioned_table(spark, table, "id bigint, name string", "gender string")
    _members(spark, data_dir).select("id", "name", "gender").write.insertInto(table)
    return spark.table(table)


def bucketed_table(spark: SparkSession, data_dir: str, buckets: int = 5) -> DataFrame:
    """Members hashed by name into ``buckets`` buckets of a catalog table
    registered with its bucket layout; returns rows with their bucket."""
    db = tb.fresh_database(spark, "bucket")
    table = f"{db}.member_bucket"
    (
        _members(spark, data_dir)
        .select("id", "name")
        .write.bucketBy(buckets, "name")
        .format("parquet")
        .saveAsTable(table)
    )
    t = spark.table(table)
    return t.select("id", "name", tb.bucket_of_file(F.col("_metadata.file_name")).alias("bucket"))


def view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored view member_dept joining members and departments, queried.

    The view is over catalog tables declared on the input files, so it holds
    no rows and reflects later changes to them.
    """
    db = tb.fresh_database(spark, "view")
    for name in ("members", "departments"):
        spark.sql(f"CREATE TABLE {db}.{name} USING parquet LOCATION '{table_path(data_dir, name)}'")
    spark.sql(
        f"""
        CREATE VIEW {db}.member_dept AS
        SELECT m.id, m.name, d.dept_name, d.city
        FROM {db}.members m JOIN {db}.departments d ON m.dept_id = d.dept_id
        """
    )
    return spark.sql(f"SELECT * FROM {db}.member_dept")


def _roster(spark: SparkSession, data_dir: str, label: str) -> str:
    db = tb.fresh_database(spark, label)
    table = f"{db}.roster"
    spark.sql(f"CREATE TABLE {table} (id bigint, name string, age int) USING parquet")
    return table


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster first holds the staged rows with an id; then all members are
    appended with ``INSERT INTO ... SELECT``."""
    table = _roster(spark, data_dir, "insert_select")
    staged = _view(staged_rows(spark, data_dir), "staged")
    members = _view(_members(spark, data_dir), "members")
    spark.sql(f"INSERT INTO {table} SELECT id, name, age FROM {staged} WHERE id IS NOT NULL")
    spark.sql(f"INSERT INTO {table} SELECT id, name, age FROM {members}")
    return spark.table(table)


def insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster holds all members; three literal rows are appended."""
    table = _roster(spark, data_dir, "insert_values")
    members = _view(_members(spark, data_dir), "members")
    spark.sql(f"INSERT INTO {table} SELECT id, name, age FROM {members}")
    spark.sql(f"INSERT INTO {table} VALUES (-1, 'Tova Example', 30), (-2, NULL, NULL), (-3, '数据', 0)")
    return spark.table(table)


def insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """member_year by hire year; partition 2015 is replaced by the staged 2015
    rows and every other partition stays untouched."""
    db = tb.fresh_database(spark, "insert_overwrite")
    table = f"{db}.member_year"
    tb.create_partitioned_table(spark, table, "id bigint, name string, age int", "hire_year int")
    members = _view(_members(spark, data_dir), "members")
    staged = _view(staged_rows(spark, data_dir), "staged")
    spark.sql(f"INSERT INTO {table} SELECT id, name, age, year(hire_date) AS hire_year FROM {members}")
    spark.sql(
        f"""
        INSERT OVERWRITE TABLE {table} PARTITION (hire_year = 2015)
        SELECT id, name, age FROM {staged} WHERE year(hire_date) = 2015 AND id IS NOT NULL
        """
    )
    return spark.table(table)


def insert_if_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition 'M' holds the members with gender 'M'; staged 'M' rows are
    written with IF NOT EXISTS (skipped, it exists) and staged 'F' rows the
    same way into the new partition 'F'."""
    db = tb.fresh_database(spark, "insert_ine")
    table = f"{db}.member_part"
    tb.create_partitioned_table(spark, table, "id bigint, name string", "gender string")
    members = _view(_members(spark, data_dir), "members")
    staged = _view(staged_rows(spark, data_dir), "staged")
    spark.sql(f"INSERT INTO {table} PARTITION (gender = 'M') SELECT id, name FROM {members} WHERE gender = 'M'")
    for g in ("M", "F"):
        spark.sql(
            f"""
            INSERT OVERWRITE TABLE {table} PARTITION (gender = '{g}') IF NOT EXISTS
            SELECT id, name FROM {staged} WHERE id IS NOT NULL AND gender = '{g}'
            """
        )
    return spark.table(table)


# ---------------------------------------------------------------------------
# File formats


def parquet_roundtrip(spark: SparkSession, data_dir: str, codec: str = "snappy") -> DataFrame:
    out = storage.new_work_dir(spark, "parquet")
    return files.roundtrip(_members(spark, data_dir), out, "parquet", codec)


def orc_roundtrip(spark: SparkSession, data_dir: str, codec: str = "zlib") -> DataFrame:
    out = storage.new_work_dir(spark, "orc")
    return files.roundtrip(_members(spark, data_dir), out, "orc", codec)


def rcfile_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat member columns stored in an RCFile table and read back.

    RCFile is a Hive storage format; when the session has no Hive support the
    table lives in a Hive-enabled session on the same context.
    """
    hive = tb.hive_session(spark)
    db = tb.fresh_database(hive, "rcfile")
    table = f"{db}.member_rc"
    hive.sql(
        f"""CREATE TABLE {table} (id bigint, name string, age int, gender string, dept_id int,
        salary decimal(10,2), hire_date date) STORED AS RCFILE"""
    )
    cols = ["id", "name", "age", "gender", "dept_id", "salary", "hire_date"]
    _members(hive, data_dir).select(*cols).write.insertInto(table)
    return hive.table(table)


def compressed_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """access_lines recompressed with gzip, bzip2, Snappy and LZO, each copy
    read back and tagged with its codec."""
    out = storage.new_work_dir(spark, "codecs")
    lines = read_table(spark, data_dir, "access_lines")
    return files.recompress(lines, out, ["gzip", "bzip2", "snappy", "lzo"])
