"""Column expressions for nginx-style access-log lines.

Line layout (``-`` marks an absent value)::

    ip ident user [dd/MMM/yyyy:HH:mm:ss +zzzz] "METHOD url PROTO" status bytes
    "host" "referrer" extra "user_agent" "forwarded_for"
    upstream_addr upstream_status upstream_time request_time

All expressions are JVM built-ins, so parsing stays inside whole-stage code
generation.  The layout is matched once and all sixteen fields are cut from a
single ``regexp_replace`` pass, instead of running one regex per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One pattern for the whole line.  Groups: 1 ip, 2 ident, 3 user, 4 time,
# 5 request, 6 status, 7 bytes, 8 host, 9 referrer, 10 extra, 11 agent,
# 12 forwarded_for, 13 upstream_addr, 14 upstream_status, 15 upstream_time,
# 16 request_time.  ``\z`` (not ``$``) so a trailing CR does not fit.
LAYOUT = (
    r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}) (\d+|-) "([^"]*)" '
    r'"([^"]*)" (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+) (\S+) (\S+)\z'
)

# Fields in the order they are cut.  A field between quotes holds no quote and
# one between blanks no blank, so a quote and a blank part them safely; the time
# may hold both and stands last.
FIELDS = (
    "ip", "ident", "user", "request", "status", "bytes", "host", "referrer", "extra", "agent",
    "forwarded_for", "upstream_addr", "upstream_status", "upstream_time", "request_time", "time",
)
_FIELD_SEP = '" '
_ALL_GROUPS = _FIELD_SEP.join(f"${i}" for i in (1, 2, 3, *range(5, 17), 4))

# The time field as written: day/English month abbreviation/year:time offset.
TIME_SHAPE = r"^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
REQUEST_SHAPE = r"^(\S+) (\S+) (\S+)\z"

# Site time for daily reports.
SITE_OFFSET_SECONDS = 8 * 3600


def strip_blanks(line: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(line, F.lit(" \t"))


def layout_fields(trimmed: Column) -> Column:
    """Array of the sixteen ``FIELDS`` of a line that fits ``LAYOUT``.

    Only meaningful where ``trimmed.rlike(LAYOUT)``; callers test that first.
    """
    return F.split(F.regexp_replace(trimmed, LAYOUT, _ALL_GROUPS), _FIELD_SEP, len(FIELDS))


def dash_null(c: Column) -> Column:
    """A field that is exactly ``-`` means absent."""
    return F.when(c != F.lit("-"), c)


def parse_log_time(text: Column) -> Column:
    """Instant of a ``dd/MMM/yyyy:HH:mm:ss +hhmm`` time, NULL when invalid."""
    return F.when(
        text.rlike(TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    )


def java_regex_quote(literal: str) -> str:
    """Regex matching ``literal`` exactly (ASCII punctuation escaped)."""
    return "".join(
        "\\" + ch if (ord(ch) < 128 and not ch.isalnum()) else ch for ch in literal
    )


def field_after(line: Column, delimiter: str, n: int) -> Column:
    """Text after the ``n``-th (1-based) occurrence of ``delimiter``, up to the
    next one or the end of the line; NULL when there are fewer than ``n``.

    Non-regex string functions: ``substring_index`` twice and a length-based
    occurrence count.
    """
    if not delimiter or n < 1:
        raise ValueError("delimiter must be non-empty and n >= 1")
    d = F.lit(delimiter)
    occurrences = (F.length(line) - F.length(F.replace(line, d, F.lit("")))) / len(
        delimiter
    )
    cut = F.substring_index(F.substring_index(line, delimiter, n + 1), delimiter, -1)
    return F.when(occurrences >= n, cut)


def url_path(url: Column) -> Column:
    """URL up to, not including, the first ``?``."""
    return F.substring_index(url, "?", 1)


# scheme://host[:port][/...]; the host excludes the port.  An IPv6 host stands in brackets.
_ABSOLUTE_URL = r"^[A-Za-z][A-Za-z0-9+.\-]*://(\[[0-9A-Fa-f:.]+\]|[^/?#:@\s\[\]]+)(?::\d*)?(?:/.*)?\z"


def referrer_host(referrer: Column) -> Column:
    """Lower-cased host of an absolute URL, NULL for anything else."""
    host = F.regexp_extract(referrer, _ABSOLUTE_URL, 1)
    return F.when(host != F.lit(""), F.lower(host))


_DOTTED_QUAD = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def ipv4_number(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a dotted IPv4 address whose parts are
    0 to 255; NULL for IPv6, malformed or NULL input."""
    parts = [
        F.regexp_extract(ip, _DOTTED_QUAD, i).try_cast("bigint") for i in range(1, 5)
    ]
    valid = ip.rlike(_DOTTED_QUAD)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, number)


def local_day(ts: Column, offset_seconds: int = SITE_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at a fixed UTC offset.

    Computed from epoch microseconds, so it does not depend on the session
    time zone.
    """
    micros = F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
