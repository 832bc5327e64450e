"""Jobs that run user-written Python code: a scalar pandas UDF, the same code
registered as a SQL function, a per-task-setup row expander and a
combiner-style reduce."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake import storage
from weblake.operators import usercode as U
from weblake.operators.weblog import parse_access_log
from weblake.plans.common import read_spread, read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(read_spread(spark, data_dir, "access_lines", "line"))


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed request with its client address in canonical form."""
    p = _parsed(spark, data_dir).select("log_file", "line_no", "client_ip")
    return p.withColumn("client_ip_canonical", U.canonical_ip("client_ip"))


def udf_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the address code as SQL functions, count requests per
    canonical address and IP version in SQL, store the result, and drop the
    functions again.  Returns the stored result."""
    tag = uuid.uuid4().hex[:8]
    view = f"requests_{tag}"
    canon, version = f"ip_canonical_{tag}", f"ip_version_{tag}"
    _parsed(spark, data_dir).createOrReplaceTempView(view)
    spark.udf.register(canon, U.canonical_ip)
    spark.udf.register(version, U.ip_version)
    out = storage.new_work_dir(spark, "udf_sql")
    try:
        spark.sql(
            f"""
            SELECT {canon}(client_ip) AS client, {version}(client_ip) AS ip_version, count(1) AS requests
            FROM {view} GROUP BY 1, 2
            """
        ).write.parquet(out)
    finally:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {canon}")
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {version}")
    return spark.read.parquet(out)


def custom_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per query-string parameter of every parsed request."""
    p = _parsed(spark, data_dir).select("log_file", "line_no", "url")
    return U.query_parameters(p, "url", ["log_file", "line_no"])


def custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count whose reduce step is user Python code, combined per task."""
    from weblake.functions.text import tokens_of

    corpus = read_table(spark, data_dir, "text_corpus")
    ones = corpus.select(F.explode(tokens_of(F.col("content"))).alias("word"), F.lit(1).cast("bigint").alias("count"))
    return U.reduce_by_key(ones, "word", "count", U.count_values, "bigint")
