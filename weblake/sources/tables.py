"""Catalog tables: databases under the shared folder, external tables over
delimited folders, loads and table-file helpers.

Tables are created with ``USING`` data-source syntax, so they work with the
session's built-in catalog and need no Hive support.  Managed tables live in
a database whose location is under the shared work folder, never in a
machine-local warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake import storage
from weblake.sources.delimited import parse_schema


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database located under the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = storage.new_work_dir(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def table_type(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").collect()
    return rows[0]["data_type"]


def declare_delimited_table(
    spark: SparkSession, name: str, folder: str, schema: str | T.StructType, sep: str = ","
) -> str:
    """Declare an external table over a folder of delimited text files and a
    typed view over it; returns the view name.

    The table (``<name>_lines``, one ``line`` column) owns no files: dropping
    it keeps the folder, and files added later show after a refresh.  The
    view ``<name>`` applies the warehouse text rules of
    ``weblake.sources.delimited`` to every line.
    """
    st = parse_schema(spark, schema)
    lines = f"{name}_lines"
    spark.sql(f"CREATE TABLE {lines} (line STRING) USING text "
              f"OPTIONS (recursiveFileLookup 'true', lineSep '\\n') LOCATION '{folder}'")
    select_sql = ", ".join(_column_sql(f, i, sep) for i, f in enumerate(st.fields))
    spark.sql(f"CREATE VIEW {name} AS SELECT {select_sql} FROM {lines}")
    return name


def _column_sql(field: T.StructField, i: int, sep: str) -> str:
    """SQL text of the delimited rule for one column (for a stored view)."""
    from weblake.functions.weblog import java_regex_quote

    pattern = java_regex_quote(sep).replace("\\", "\\\\")
    raw = f"get(split(regexp_replace(line, '\\\\r\\\\z', ''), '{pattern}', -1), {i})"
    v = f"CASE WHEN {raw} <> '\\\\N' THEN {raw} END"
    t = field.dataType
    if isinstance(t, T.StringType):
        expr = v
    elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        expr = f"CASE WHEN {v} RLIKE '^-?\\\\d+\\\\z' THEN try_cast({v} AS {t.simpleString()}) END"
    elif isinstance(t, T.DateType):
        expr = f"CASE WHEN {v} RLIKE '^\\\\d{{4}}-\\\\d{{2}}-\\\\d{{2}}\\\\z' THEN try_to_date({v}, 'yyyy-MM-dd') END"
    else:
        expr = f"try_cast({v} AS {t.simpleString()})"
    return f"{expr} AS `{field.name}`"


def create_partitioned_table(
    spark: SparkSession, table: str, columns: str, partition_cols: str, fmt: str = "parquet"
) -> None:
    """``CREATE TABLE t (columns, partition columns) USING fmt PARTITIONED BY``."""
    names = ", ".join(c.strip().split()[0] for c in partition_cols.split(","))
    spark.sql(f"CREATE TABLE {table} ({columns}, {partition_cols}) USING {fmt} PARTITIONED BY ({names})")


def load_folder(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: str | T.StructType,
    partition: dict[str, str],
    sep: str = ",",
    overwrite: bool = False,
) -> None:
    """Add every line (up to a line feed) of the delimited files under
    ``folder`` to one static partition of ``table``, or with ``overwrite`` let
    them take the place of its rows.  The files are only read: they stay where
    they are.  Adding the same folder twice doubles the rows."""
    from weblake.sources.delimited import read_delimited
    from weblake.sources.text import read_lines

    st = parse_schema(spark, schema)
    rows = read_delimited(read_lines(spark, folder, "\n"), st, sep)
    view = f"_load_{uuid.uuid4().hex[:10]}"
    rows.createOrReplaceTempView(view)
    spec = ", ".join(f"{k} = '{v}'" for k, v in partition.items())
    cols = ", ".join(f"`{f.name}`" for f in st.fields)
    spark.sql(f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {table} PARTITION ({spec}) SELECT {cols} FROM {view}")


def declare_line_folders(spark: SparkSession, table: str, folder: str, partition: str) -> None:
    """Declare an external table over text files that lie in one folder for each value
    of ``partition`` (``name type``, folders ``name=value``), and add all folders there are.

    Column ``line`` holds a line up to its line feed, unchanged.  The table owns no
    files: dropping it keeps them.  A filter on the partition column reads only the
    folders it names.
    """
    name = partition.split()[0]
    spark.sql(f"CREATE TABLE {table} (line STRING, {partition}) USING text OPTIONS (lineSep '\\n') PARTITIONED BY ({name}) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def add_folder(spark: SparkSession, table: str, partition: dict[str, str], folder: str | None = None) -> None:
    """Add a folder that has arrived as one partition, by default the one named after it
    under the table's folder.  Other folders are not listed; adding one again changes nothing."""
    spec = ", ".join(f"{k} = '{v}'" for k, v in partition.items())
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec})" + (f" LOCATION '{folder}'" if folder else ""))


def create_text_table(spark: SparkSession, table: str, columns: str, sep: str = ",") -> None:
    """A managed table whose files are delimited text: one row a line, ``\\N`` for NULL.

    A backslash goes before separators and backslashes inside values, and line ends
    there are written as ``\\n`` and ``\\r``, so that every value comes back as it was.
    The session needs Hive support (see ``hive_session``).
    """
    if len(sep.encode()) != 1 or sep in "\\\r\n":
        raise ValueError("the separator must be one ASCII character other than a backslash or line end")
    quoted = sep.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) ROW FORMAT DELIMITED FIELDS TERMINATED BY '{quoted}' ESCAPED BY '\\\\' STORED AS TEXTFILE")
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('serialization.escape.crlf' = 'true')")


def bucket_of_file(file_name_col) -> F.Column:
    """Bucket number encoded in a bucketed table's file name (``_00003.c000``)."""
    return F.regexp_extract(file_name_col, r"_(\d+)(?:\.c\d+)?\.[^_]*\z", 1).try_cast("int")


_HIVE_SESSIONS: dict[int, SparkSession] = {}


def hive_session(spark: SparkSession) -> SparkSession:
    """A session with Hive support on the same SparkContext, for Hive-only
    storage formats (RCFile).  Its metastore is an in-process, in-memory
    Derby database and its warehouse lies under the shared work folder.  The
    caller's session stays the active one."""
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        return spark
    key = id(spark.sparkContext)
    if key in _HIVE_SESSIONS:
        return _HIVE_SESSIONS[key]
    jvm = spark.sparkContext._jvm
    # On a running context these go to the metastore as they are, without "spark.hadoop.".
    builder = (
        jvm.org.apache.spark.sql.classic.SparkSession.builder()
        .sparkContext(spark.sparkContext._jsc.sc())
        .config("spark.sql.catalogImplementation", "hive")
        .config("javax.jdo.option.ConnectionURL", f"jdbc:derby:memory:hive_{uuid.uuid4().hex[:8]};create=true")
        .config("datanucleus.schema.autoCreateAll", "true")
        .config("hive.metastore.schema.verification", "false")
        .config("spark.sql.warehouse.dir", storage.new_work_dir(spark, "hive-warehouse"))
    )
    jsession = builder.create()
    jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    jvm.org.apache.spark.sql.SparkSession.setDefaultSession(spark._jsparkSession)
    hive = SparkSession(spark.sparkContext, jsparkSession=jsession)
    _HIVE_SESSIONS[key] = hive
    return hive
