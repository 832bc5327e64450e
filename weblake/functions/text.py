"""Column expressions for cutting text into lines and space-separated tokens.

Token rules (those of a Java ``line.split(" ")`` mapper):

* A value is cut into lines at LF, CR or CRLF; a line end at the very end of
  the value starts no further line.
* An empty line gives one empty token; a line of only spaces gives none.
* Any other line loses its trailing spaces and is split at every single space
  (U+0020), keeping leading and inner empty tokens.  Tabs, no-break spaces and
  punctuation stay inside tokens.
* NULL gives no tokens.

Everything is a built-in higher-order expression, so tokenizing runs inside
generated code with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weblake.functions.weblog import java_regex_quote

LINE_BREAK = r"\r\n|\r|\n"


def lines_of(text: Column) -> Column:
    """Array of the lines of ``text`` (NULL for NULL)."""
    body = F.regexp_replace(text, r"(?:\r\n|\r|\n)\z", "")
    return F.split(body, LINE_BREAK, -1)


def tokens_of_line(line: Column) -> Column:
    """Array of the space-separated tokens of one line."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokens_of(text: Column) -> Column:
    """Array of the tokens of every line of ``text``, in order."""
    return F.flatten(F.transform(lines_of(text), tokens_of_line))


def split_literal(text: Column, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, keeping all empty
    tokens (leading, inner and trailing)."""
    if not delimiter:
        raise ValueError("delimiter must be non-empty")
    return F.split(text, java_regex_quote(delimiter), -1)
