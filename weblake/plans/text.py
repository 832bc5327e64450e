"""Text jobs over ``text_corpus``: tokens, word counts and their sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake import storage
from weblake.functions.weblog import java_regex_quote
from weblake.operators import text as T
from weblake.plans.common import read_spread, read_table, table_path
from weblake.sources import files
from weblake.sources import text as text_io


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "text_corpus", "content")


# Expected-result SQL (DuckDB): tokens of every content value by the line and
# space rules of ``weblake.functions.text``.
TOKENS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, content,
    string_split_regex(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lines
  FROM text_corpus WHERE content IS NOT NULL
), t AS (
  SELECT file_name, line_no,
    flatten(list_transform(lines, lambda x: CASE WHEN x = '' THEN [''] WHEN rtrim(x, ' ') = '' THEN []::VARCHAR[]
                                           ELSE string_split(rtrim(x, ' '), ' ') END)) AS toks
  FROM l
)
"""

TOKENIZE_SQL = TOKENS_SQL + """
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

WORD_COUNT_SQL = TOKENS_SQL + """
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

WORD_COUNT_SQL_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(content, ' ')) AS word FROM text_corpus WHERE content IS NOT NULL)
GROUP BY word
"""

KV_TEXT_SINK_SQL = WORD_COUNT_SQL.replace(
    "SELECT word, count(*) AS count FROM", "SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM"
)

SEQUENCEFILE_ROUNDTRIP_SQL = WORD_COUNT_SQL

FILE_KEYWORDS_SQL = r"""
WITH w AS (SELECT file_name, unnest(regexp_extract_all(lower(content), '[\p{L}\p{M}\p{N}]+')) AS word FROM text_corpus),
c AS (SELECT file_name, word, count(*) AS count FROM w GROUP BY 1, 2),
v AS (SELECT *, round(count * ln((SELECT count(DISTINCT file_name) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS weight FROM c)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY weight DESC, count DESC, word) AS INTEGER) AS rank, word, count, weight
FROM v QUALIFY rank <= 10
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every text_corpus row, numbered from 1."""
    return T.tokenize(_corpus(spark, data_dir), "content", keep=["file_name", "line_no"])


def word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of every token, written as ``word TAB count`` lines and
    returned as read back from the output folder."""
    out = out or storage.new_work_dir(spark, "word_count")
    counts = T.word_count(_corpus(spark, data_dir), "content")
    text_io.write_pairs(counts, out, "word", "count", inputs=[table_path(data_dir, "text_corpus")])
    return text_io.read_pairs(spark, out, "word", "count")


def word_count_sql(spark: SparkSession, data_dir: str, delimiter: str = " ") -> DataFrame:
    """Word count as one SQL statement with ``LATERAL VIEW explode(split())``;
    the delimiter is taken literally and every empty token is kept."""
    view = f"text_corpus_{uuid.uuid4().hex[:8]}"
    _corpus(spark, data_dir).createOrReplaceTempView(view)
    pattern = java_regex_quote(delimiter).replace("\\", "\\\\").replace("'", "\\'")
    return spark.sql(
        f"""
        SELECT word, count(1) AS count
        FROM {view} LATERAL VIEW explode(split(content, '{pattern}', -1)) w AS word
        GROUP BY word
        """
    )


def kv_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts written as ``word TAB count`` lines; returns the lines
    read back."""
    out = storage.new_work_dir(spark, "kv_text")
    counts = T.word_count(_corpus(spark, data_dir), "content")
    text_io.write_pairs(counts, out, "word", "count", inputs=[table_path(data_dir, "text_corpus")])
    return spark.read.text(out).select(F.col("value").alias("line"))


def sequencefile_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts stored as a SequenceFile (Text key, LongWritable value)
    and read back."""
    out = storage.new_work_dir(spark, "seqfile")
    counts = T.word_count(_corpus(spark, data_dir), "content")
    files.write_sequence_pairs(counts, out, "word", "count")
    return files.read_sequence_pairs(spark, out, "word", "count")


def sort_within_shards(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The word counts in ``n`` shard files, each listing words in ascending
    binary order; returns every word with its shard and line number."""
    out = storage.new_work_dir(spark, "sorted_shards")
    counts = T.word_count(_corpus(spark, data_dir), "content")
    files.write_sorted_shards(counts, out, n, "word", "count")
    return read_sorted_shards(spark, out)


def read_sorted_shards(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a sorted-shard folder with ``shard`` and ``position`` (line
    number within the shard file, equal to the rank of the word there)."""
    from pyspark.sql import Window

    pairs = spark.read.text(path)
    pattern = r"(?s)^(.*)\t([^\t]*)\z"
    rows = pairs.select(
        F.col("shard").cast("int").alias("shard"),
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).try_cast("bigint").alias("count"),
    )
    w = Window.partitionBy("shard").orderBy("word")
    return rows.select("shard", F.row_number().over(w).cast("bigint").alias("position"), "word", "count")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each text file apart from the others."""
    return T.keywords(_corpus(spark, data_dir), "file_name", "content")
