"""Access-log operators: parse, clean, enrich, sessionize and report.

All steps are DataFrame expressions; reports are two-phase aggregations
(partial on the map side, final after one shuffle), so a hot client address or
URL is combined before it crosses the network.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.functions import useragent as ua
from weblake.functions import weblog as wl

PARSED_FIELDS = [
    "client_ip",
    "ts",
    "method",
    "url",
    "protocol",
    "status",
    "bytes_sent",
    "host",
    "referrer",
    "user_agent",
    "forwarded_for",
    "upstream_addr",
    "upstream_status",
    "upstream_time",
    "request_time",
]

REJECT_REASONS = ("empty", "bad_time", "bad_request", "bad_layout")


def _layout_stage(df: DataFrame, line: str) -> DataFrame:
    """Adds ``_empty`` and ``_g`` (the sixteen fields, NULL when the line does
    not fit the layout).  One regex match and one replace per line."""
    t = wl.strip_blanks(F.col(line))
    return df.select(
        "*",
        (t == F.lit("")).alias("_empty"),
        F.when(t.rlike(wl.LAYOUT), wl.layout_fields(t)).alias("_g"),
    )


def _field(name: str) -> Column:
    return F.get(F.col("_g"), wl.FIELDS.index(name))


def _time_stage(df: DataFrame) -> DataFrame:
    request = _field("request")
    return df.select(
        "*",
        wl.parse_log_time(_field("time")).alias("_ts"),
        F.when(request.rlike(wl.REQUEST_SHAPE), request).alias("_req"),
    )


def _reason() -> Column:
    return (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(F.col("_g").isNull(), F.lit("bad_layout"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(F.col("_req").isNull(), F.lit("bad_request"))
    )


def _parsed_exprs() -> list[tuple[str, Column]]:

    def f(name: str) -> Column:
        return wl.dash_null(_field(name))

    req = F.col("_req")
    return [
        ("client_ip", f("ip")),
        ("ts", F.col("_ts")),
        ("method", wl.dash_null(F.regexp_extract(req, wl.REQUEST_SHAPE, 1))),
        ("url", wl.dash_null(F.regexp_extract(req, wl.REQUEST_SHAPE, 2))),
        ("protocol", wl.dash_null(F.regexp_extract(req, wl.REQUEST_SHAPE, 3))),
        ("status", _field("status").try_cast("int")),
        ("bytes_sent", f("bytes").try_cast("bigint")),
        ("host", f("host")),
        ("referrer", f("referrer")),
        ("user_agent", f("agent")),
        ("forwarded_for", f("forwarded_for")),
        ("upstream_addr", f("upstream_addr")),
        ("upstream_status", f("upstream_status").try_cast("int")),
        ("upstream_time", f("upstream_time").try_cast("decimal(9,3)")),
        ("request_time", f("request_time").try_cast("decimal(9,3)")),
    ]


def record_type():
    from pyspark.sql import types as T

    dec = T.DecimalType(9, 3)
    types = {
        "ts": T.TimestampType(), "status": T.IntegerType(), "bytes_sent": T.LongType(),
        "upstream_status": T.IntegerType(), "upstream_time": dec, "request_time": dec,
    }
    return T.StructType([T.StructField(n, types.get(n, T.StringType())) for n, _ in _parsed_exprs()])


def classify_lines(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Every input row with its reject ``reason`` (NULL when it parses) and the
    parsed fields (NULL for rejects).

    ``keep`` lists input columns to carry along (default: all).
    """
    keep = list(df.columns) if keep is None else keep
    staged = _time_stage(_layout_stage(df.select(*dict.fromkeys(keep + [line])), line))
    reason = _reason()
    parsed = [F.when(reason.isNull(), e).alias(n) for n, e in _parsed_exprs()]
    return staged.select(*keep, reason.alias("reason"), *parsed)


def parse_access_log(
    lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_file", "line_no", "received_at")
) -> DataFrame:
    """Typed rows of the lines that fit the layout with a valid time and a
    three-part request.  Rejected lines are dropped (see ``clean_log``)."""
    staged = _time_stage(_layout_stage(lines.select(*keep, line), line))
    # Each line yields a 0- or 1-element array that is exploded, instead of a
    # filter: Catalyst would push a filter below the parsing projection and
    # evaluate the layout regex again inside it.
    record = F.struct(*[e.alias(n) for n, e in _parsed_exprs()])
    one_or_none = F.when(_reason().isNull(), F.array(record)).otherwise(F.array().cast(T.ArrayType(record_type())))
    head = [c for c in keep if c != "received_at"]
    tail = ["received_at"] if "received_at" in keep else []
    exploded = staged.select(*keep, F.explode(one_or_none).alias("_p"))
    return exploded.select(*head, *[F.col(f"_p.{n}").alias(n) for n, _ in _parsed_exprs()], *tail)


def clean_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per input line with ``reason``: NULL when it parses, else
    ``empty``, ``bad_time``, ``bad_request`` or ``bad_layout``."""
    staged = _time_stage(_layout_stage(lines.select("log_file", "line_no", line), line))
    return staged.select("log_file", "line_no", line, _reason().alias("reason"))


def with_user_agent(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Adds browser, browser_version, engine, engine_version, os, platform."""
    a = F.col(agent)
    return df.select(
        "*",
        ua.browser(a).alias("browser"),
        ua.browser_version(a).alias("browser_version"),
        ua.engine(a).alias("engine"),
        ua.engine_version(a).alias("engine_version"),
        ua.os_name(a).alias("os"),
        ua.platform(a).alias("platform"),
    )


def with_field(df: DataFrame, line: str, delimiter: str = '"', n: int = 7, name: str = "field") -> DataFrame:
    """Adds the field after the ``n``-th ``delimiter`` (see ``field_after``)."""
    return df.withColumn(name, wl.field_after(F.col(line), delimiter, n))


def browser_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Requests per browser over raw lines; every line counts, unparsable ones
    under the label of whatever sits after the seventh quote."""
    agent = wl.field_after(F.col(line), '"', 7)
    return lines.select(ua.browser(agent).alias("browser")).groupBy("browser").count()


# --------------------------------------------------------------------------
# Address ranges


def range_bins(ranges: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """One row per /16 block a range touches, for an equi-join on the block.

    Ranges do not overlap, so the row count is at most ranges + 65,536.
    """
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_from", 16), F.shiftright("ip_to", 16))).alias("_bin"),
        F.col("ip_from").alias("_ip_from"),
        F.col("ip_to").alias("_ip_to"),
        *cols,
    )


def with_location(
    df: DataFrame,
    ranges: DataFrame,
    ip: str = "client_ip",
    cols: tuple[str, ...] = ("country", "province", "city"),
) -> DataFrame:
    """Adds the columns of the range holding each dotted IPv4 address.

    Equi-join on the /16 block, then the range condition; no row is dropped
    or repeated, as ranges do not overlap.  Unmatched rows get NULLs.
    """
    bins = range_bins(ranges, cols)
    num = wl.ipv4_number(F.col(ip))
    left = df.select("*", num.alias("_ipnum"), F.shiftright(num, 16).alias("_lbin"))
    cond = (
        (left["_lbin"] == bins["_bin"])
        & (left["_ipnum"] >= bins["_ip_from"])
        & (left["_ipnum"] <= bins["_ip_to"])
    )
    joined = left.join(bins, cond, "left")
    return joined.select(*df.columns, *cols)


def traffic_by_location(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests per (country, province, city).

    Requests are first counted per address (a partial aggregation collapses a
    hot gateway address), so only distinct addresses meet the range table.
    """
    per_ip = parsed.groupBy("client_ip").agg(F.count(F.lit(1)).alias("_n"))
    located = with_location(per_ip, ranges, "client_ip")
    return located.groupBy("country", "province", "city").agg(F.sum("_n").alias("requests"))


# --------------------------------------------------------------------------
# Reports over parsed rows


def traffic_by(parsed: DataFrame, dims: list[str], name: str = "requests") -> DataFrame:
    return parsed.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def traffic_by_url(parsed: DataFrame) -> DataFrame:
    return (
        parsed.select(wl.url_path(F.col("url")).alias("url_path"), "bytes_sent")
        .groupBy("url_path")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes_sent").alias("bytes"))
    )


def referrer_flows(parsed: DataFrame) -> DataFrame:
    return (
        parsed.select(
            wl.referrer_host(F.col("referrer")).alias("referrer_host"),
            wl.url_path(F.col("url")).alias("target_path"),
        )
        .groupBy("referrer_host", "target_path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def daily_traffic(parsed: DataFrame) -> DataFrame:
    status = F.col("status")
    return (
        parsed.select(wl.local_day(F.col("ts")).alias("day"), "client_ip", "bytes_sent", "status")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("client_ip").alias("visitors"),
            F.sum("bytes_sent").alias("bytes"),
            F.count(F.when(status.between(400, 499), 1)).alias("errors_4xx"),
            F.count(F.when(status.between(500, 599), 1)).alias("errors_5xx"),
        )
    )


def approx_daily_visitors(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per day (relative standard
    deviation ``rsd``); mergeable partial sketches, no exact distinct shuffle."""
    return (
        parsed.select(wl.local_day(F.col("ts")).alias("day"), "client_ip")
        .groupBy("day")
        .agg(F.approx_count_distinct("client_ip", rsd).cast("double").alias("approx_visitors"))
    )


def approx_request_time_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p95/p99 of request_time per lower-cased host with rank error at most
    ``1/accuracy`` of the group size (Greenwald-Khanna sketches, mergeable)."""
    q = F.percentile_approx("request_time", [0.5, 0.95, 0.99], accuracy)
    return (
        parsed.where(F.col("request_time").isNotNull())
        .select(F.lower("host").alias("host"), "request_time")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("host", "n", *[F.get("_q", i).alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def traffic_cube(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests, visitors and bytes for every combination of day, place and browser,
    for all subtotals over one or two of them, and in total.

    ``by_day``, ``by_place`` and ``by_browser`` tell what a row is split by; the other
    columns are NULL.  Requests are first counted per day, browser and address, so
    that only these counts are looked up and repeated for each kind of subtotal.
    Addresses stay apart until they have been counted as visitors, which also spreads
    the grand total over all tasks.
    """
    requests = parsed.select(wl.local_day(F.col("ts")).alias("day"), ua.browser(F.col("user_agent")).alias("browser"), "client_ip", "bytes_sent")
    per_address = requests.groupBy("day", "browser", "client_ip").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes_sent").alias("bytes"))
    placed = with_location(per_address, ranges, "client_ip", ("country", "province"))
    placed = placed.select("day", F.struct("country", "province").alias("place"), "browser", "client_ip", "requests", "bytes")
    splits = ["day", "place", "browser"]
    kinds = [[*kind, "client_ip"] for size in range(len(splits) + 1) for kind in combinations(splits, size)]
    flags = [(F.grouping(c) == 0).alias(f"by_{c}") for c in splits]
    visitors = placed.groupingSets(kinds, *splits, "client_ip").agg(*flags, F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    totals = visitors.groupBy(*(f"by_{c}" for c in splits), *splits).agg(
        F.sum("requests").alias("requests"), F.count("client_ip").alias("visitors"), F.sum("bytes").alias("bytes")
    )
    return totals.select("by_day", "by_place", "by_browser", "day", "place.country", "place.province", "browser", "requests", "visitors", "bytes")


def top_urls_per_day(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths per day.  The rank filter lets Spark
    keep a partial top-k per task before the shuffle (window group limit)."""
    counts = (
        parsed.select(wl.local_day(F.col("ts")).alias("day"), wl.url_path(F.col("url")).alias("url_path"))
        .groupBy("day", "url_path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("url_path").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "url_path", "requests")
    )


# --------------------------------------------------------------------------
# Sessions
#
# A visitor's rows are cut into fixed time chunks, no longer than the gap that
# parts two sessions, so that no session ends inside a chunk.  One summary row per
# chunk is then enough to number sessions and to find the request that follows a
# chunk.  A hot visitor (a shared gateway) is spread over many tasks.


def _chunk(ts: str, chunk_seconds: int, gap_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(min(chunk_seconds, gap_seconds) * 1_000_000))


def _micros_between(earlier: Column, later: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def _numbered_chunks(df: DataFrame, visitor: list[str], ts: str, gap_seconds: int, chunk_seconds: int) -> DataFrame:
    """One row per visitor and chunk: first and last time, hits and session number."""
    chunks = df.groupBy(*visitor, _chunk(ts, chunk_seconds, gap_seconds).alias("_chunk")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_hits")
    )
    w = Window.partitionBy(*visitor).orderBy("_chunk")
    pause = _micros_between(F.lag("_last").over(w), F.col("_first"))
    opens = F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1)
    return chunks.withColumn("_opens", opens).withColumn("session_no", F.sum("_opens").over(w))


def session_stats(
    parsed: DataFrame, visitor: list[str] = ("client_ip", "user_agent"), gap_seconds: int = 1800,
    chunk_seconds: int = 900,
) -> DataFrame:
    """Start, end and hits of every session, numbered from 1 per visitor.

    A request opens a session when it is the visitor's first or comes more than
    ``gap_seconds`` after the one before (exactly the gap stays in).
    """
    numbered = _numbered_chunks(parsed, list(visitor), "ts", gap_seconds, chunk_seconds)
    return numbered.groupBy(*visitor, "session_no").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_hits").alias("hits"),
    )


def open_per_hour(sessions: DataFrame) -> DataFrame:
    """Per clock hour, the ``sessions`` open at any time in it, the most open at one
    instant (``peak``) and the first such instant (``peak_at``).

    A session is open from its start to its end, both included, and counts in every
    hour it touches.  Starts and ends are counted per instant before they are sorted,
    so that an hour has no more rows than instants.
    """
    hour = 3_600_000_000
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    hours = F.explode(F.sequence(F.floor(start / hour), F.floor(end / hour))).alias("hour")
    parts = sessions.select(start.alias("start"), end.alias("end"), hours)
    first, last = F.greatest("start", F.col("hour") * hour), F.least("end", F.col("hour") * hour + hour - 1)
    turns = F.array(F.struct(first.alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")), F.struct(last.alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))
    instants = parts.select("hour", F.inline(turns)).groupBy("hour", "at").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    upto = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = instants.withColumn("open", F.sum(F.col("opens") - F.col("closes")).over(upto) + F.col("closes"))
    best = F.max(F.struct("open", (-F.col("at")).alias("earlier")))
    return held.groupBy("hour").agg(F.sum("opens").alias("sessions"), best.alias("b")).select(
        F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), "sessions", F.col("b.open").alias("peak"), F.timestamp_micros(-F.col("b.earlier")).alias("peak_at")
    )


def entry_pages(parsed: DataFrame, visitor: list[str] = ("client_ip", "user_agent")) -> DataFrame:
    """Per path at which sessions begin: ``sessions``, those of one request (``bounces``),
    their ``hits`` and the whole ``seconds`` they last.

    Of requests at one time the one received first counts as the entry, then the one
    with the smaller file name, line number and URL.  ``parsed`` is read twice; store
    it first when it is costly to work out.
    """
    order = F.struct("ts", "received_at", "log_file", "line_no", F.col("url").isNull().alias("no_url"), "url")
    sessions = sessionize(parsed, visitor).groupBy(*visitor, "session_no").agg(F.min(order).alias("entry"), F.max("ts").alias("last"), F.count("*").alias("hits"))
    seconds = F.floor(_micros_between(F.col("entry.ts"), F.col("last")) / F.lit(1_000_000))
    return sessions.groupBy(wl.url_path(F.col("entry.url")).alias("entry_path")).agg(
        F.count("*").alias("sessions"), F.count_if(F.col("hits") == 1).alias("bounces"), F.sum("hits").alias("hits"), F.sum(seconds).alias("seconds")
    )


def _visitor_key(cols: list[str]) -> Column:
    parts = [F.when(F.col(c).isNull(), F.lit("\u0001")).otherwise(F.concat(F.lit("\u0002"), F.col(c))) for c in cols]
    return F.concat_ws("\u0000", *parts)


def sessionize(
    df: DataFrame, visitor: list[str] = ("client_ip", "user_agent"), ts: str = "ts", gap_seconds: int = 1800,
    chunk_seconds: int = 900,
) -> DataFrame:
    """Adds ``session_no``, the number that ``session_stats`` gives a row's session.

    ``df`` is read twice; store it first when it is costly to work out.
    """
    rows = df.select("*", _visitor_key(list(visitor)).alias("_vk"), _chunk(ts, chunk_seconds, gap_seconds).alias("_chunk"))
    numbers = _numbered_chunks(rows.select("_vk", ts), ["_vk"], ts, gap_seconds, chunk_seconds)
    return rows.join(numbers.select("_vk", "_chunk", "session_no"), ["_vk", "_chunk"]).select(*df.columns, "session_no")


def dwell_time(
    parsed: DataFrame,
    visitor: list[str] = ("client_ip", "user_agent"),
    ts: str = "ts",
    order: list[str] = ("received_at", "log_file", "line_no"),
    gap_seconds: int = 1800,
    chunk_seconds: int = 900,
) -> DataFrame:
    """Adds ``dwell_seconds``: whole seconds to the visitor's next request in
    the same session, NULL for a session's last request.

    ``parsed`` is read twice; store it first when it is costly to work out.
    """
    rows = parsed.select("*", _visitor_key(list(visitor)).alias("_vk"), _chunk(ts, chunk_seconds, gap_seconds).alias("_chunk"))
    chunks = rows.groupBy("_vk", "_chunk").agg(F.min(ts).alias("_first"))
    following = F.lead("_first").over(Window.partitionBy("_vk").orderBy("_chunk"))
    after = chunks.select("_vk", "_chunk", following.alias("_after"))
    w = Window.partitionBy("_vk", "_chunk").orderBy(ts, *order)
    joined = rows.withColumn("_next", F.lead(ts).over(w)).join(after, ["_vk", "_chunk"])
    pause = _micros_between(F.col(ts), F.coalesce("_next", "_after"))
    dwell = F.when(pause <= gap_seconds * 1_000_000, F.floor(pause / F.lit(1_000_000))).cast("bigint")
    return joined.select(*parsed.columns, dwell.alias("dwell_seconds"))
