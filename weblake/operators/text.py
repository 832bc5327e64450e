"""Word counting and tokenizing operators.

``word_count`` is ``explode`` then ``groupBy().count()``: Spark combines counts
per task before the shuffle (the combiner), and a key lands in exactly one
output row (no partial counts spread over output files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblake.functions.text import split_literal, tokens_of
from weblake.operators.ranking import top_k_per_group
from weblake.storage import stored


def tokenize(df: DataFrame, col: str, keep: list[str] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based within the row)
    and ``token``."""
    return df.select(*keep, F.posexplode(tokens_of(F.col(col))).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def word_count(df: DataFrame, col: str) -> DataFrame:
    """``word, count``: occurrences of each token, compared exactly."""
    return (
        df.select(F.explode(tokens_of(F.col(col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sum_by_key(df: DataFrame, key: str | list[str], value: str, name: str) -> DataFrame:
    """64-bit sum per key (NULL values ignored; NULL when all are NULL)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def word_count_by_delimiter(df: DataFrame, col: str, delimiter: str = " ") -> DataFrame:
    """Word count that splits each whole value at a literal delimiter, keeping
    every empty token (DataFrame twin of the SQL form)."""
    return (
        df.select(F.explode(split_literal(F.col(col), delimiter)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def keywords(df: DataFrame, document: str, col: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each document apart: ``document``, ``rank``, ``word``, ``count``, ``weight``.

    Words are runs of letters, marks and numbers in lower case.  The weight of a word
    is its count times the logarithm of how many documents there are to one with it.
    """
    words = F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    counts = stored(df.select(document, F.explode(words).alias("word")).groupBy(document, "word").agg(F.count("*").alias("count")), "keyword-counts")
    documents = counts.select(document).distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("documents"))
    weight = F.round(F.col("count") * F.log(F.lit(documents) / F.col("documents")), 6)
    weighed = counts.join(spread, "word").select(document, "word", "count", weight.alias("weight"))
    best = top_k_per_group(weighed, [document], [F.col("weight").desc(), F.col("count").desc(), F.col("word")], k)
    return best.select(document, "rank", "word", "count", "weight")
