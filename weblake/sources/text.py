"""Plain-text sources and sinks.

* ``read_lines`` -- one row per line of every file under a folder.
* ``write_pairs`` / ``read_pairs`` -- ``key TAB value`` lines, replacing
  earlier output, as a reducer's text output does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake import storage
from weblake.functions.weblog import java_regex_quote


def relative_path(file_uri, root: str, spark: SparkSession):
    """Column: ``file_uri`` relative to the folder ``root`` ('/' separated)."""
    root_uri = storage.qualify(spark, root).rstrip("/")
    root_path = root_uri.split(":", 1)[1] if ":" in root_uri else root_uri
    root_path = "/" + root_path.lstrip("/")
    pattern = r"^[^/]*/*" + java_regex_quote(root_path.lstrip("/")) + "/"
    return F.regexp_replace(file_uri, pattern, "")


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """``file_name string, line string``: every line of every file under
    ``path`` (recursively).  Lines end at LF, CR or CRLF; a final line end adds
    no empty line.  With ``line_sep`` only that text ends a line.  ``file_name`` is
    relative to ``path``."""
    df = spark.read.option("recursiveFileLookup", "true").text(path, lineSep=line_sep)
    # The path is a URI: blanks and other characters are escaped in it, a plus sign is not.
    file = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    return df.select(
        relative_path(file, path, spark).alias("file_name"),
        F.col("value").alias("line"),
    )


def write_pairs(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    inputs: list[str] = (),
) -> None:
    """Write ``key TAB value`` lines to ``path``, replacing earlier output.

    Refuses a ``path`` that equals or contains one of ``inputs``, since
    overwriting it would delete the input first.
    """
    storage.refuse_overlap(df.sparkSession, path, list(inputs))
    line = F.concat(F.coalesce(F.col(key), F.lit("")), F.lit("\t"), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_pairs(spark: SparkSession, path: str, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Read ``key TAB value`` lines; the value follows the last tab, so keys
    may themselves contain tabs."""
    pattern = r"(?s)^(.*)\t([^\t]*)\z"
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).try_cast(value_type).alias(value),
    )
