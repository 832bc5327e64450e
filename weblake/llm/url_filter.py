"""Allow and block lists for URLs.

A listed rule is a canonical URL prefix ``host/path``.  It fits its host, all
subdomains of it, and every path that starts with its path; the longest fitting
rule decides.  All prefixes of a URL that could be listed are first looked up in
a blocked Bloom filter of the list, a small table of fixed greatest size that
every task holds.  Only hits go on to the exact join with the list itself, which
removes the filter's false positives, so a long list never has to meet every URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.plans.common import read_table

#: Rules of the site's crawl: verdict, host, start of the path.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Blocks of 64 bits in the filter: at most 2 MB with their numbers, however long the list is.
FILTER_BLOCKS = 1 << 17


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS))


def _bits(key: Column) -> Column:
    """Four of the 64 bits of a key's block."""
    second, mask = F.xxhash64(key, F.lit(1)), F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        bit = F.shiftrightunsigned(second, shift).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of each page.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``verdict``, ``host``
    and ``path``.  Every row of ``pages`` gives one row, repeated ones too.  A
    URL that is null or has no ``://`` has an empty host and path.  Where no rule
    fits, ``rule`` is null and the verdict is ``otherwise``.  Of equal rules with
    different verdicts ``block`` wins.  Other columns are left aside.
    """
    listed = (
        rules.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"), "verdict")
        .where("key IS NOT NULL")
        .groupBy("key", "labels", "chars")
        .agg(F.max("verdict").alias("verdict"))
    )
    # The shapes a rule can have are few: label counts of hosts times lengths of paths.
    shapes = [(r.labels, r.chars) for r in listed.select("labels", "chars").distinct().orderBy("labels", "chars").collect()]
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    prefixes = F.array(
        *(
            F.when(
                (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars),
                F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)),
            )
            for labels, chars in shapes
        )
    )
    blocks = listed.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    possible = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(prefixes)).alias("key"))
        .withColumn("block", _block(F.col("key")))
        .join(F.broadcast(blocks), "block")
        .where(F.col("bits").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    )
    decided = (
        possible.join(listed.select("key", "verdict"), "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("key").alias("n"), "key", "verdict")).alias("best"))
    )
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def crawl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on the URL of every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
