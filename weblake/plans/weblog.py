"""Access-log jobs: parse, clean, enrich and report over ``access_lines``.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.  Jobs
with a required output write it under the session's shared work folder and
return what they wrote, read back, so the expensive plan runs once.

The ``*_SQL`` constants state the same results in DuckDB SQL over the input
tables; tests compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake import storage
from weblake.functions import weblog as wl
from weblake.operators import weblog as W
from weblake.operators.timeline import busiest_span
from weblake.plans.common import read_spread, read_table, table_path
from weblake.sources import text as text_io


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "access_lines", "line")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_access_log(_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).  PARSED_LOG_SQL is a WITH-list ending in ``parsed``
# (one row per parsable line) and ``classified`` (every line with its reason).

PARSED_LOG_SQL = r"""
WITH src AS (
  SELECT log_file, line_no, line, received_at, trim(line, ' ' || chr(9)) AS s
  FROM access_lines
), fit AS (
  SELECT *, s = '' AS is_empty,
    CASE WHEN regexp_matches(s, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+) (\S+) (\S+)\z')
      THEN regexp_extract(s, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+) (\S+) (\S+)\z',
        ['ip','ident','usr','tm','req','status','bytes','host','ref','extra','agent','fwd','uaddr','ustatus','utime','rtime'])
    END AS r
  FROM src
), timed AS (
  SELECT *,
    CASE WHEN regexp_matches(r.tm, '^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z')
      THEN try_strptime(r.tm, '%d/%b/%Y:%H:%M:%S %z') END AS t,
    regexp_matches(r.req, '^(\S+) (\S+) (\S+)\z') AS req_ok
  FROM fit
), classified AS (
  SELECT *,
    CASE WHEN is_empty THEN 'empty'
         WHEN r IS NULL THEN 'bad_layout'
         WHEN t IS NULL THEN 'bad_time'
         WHEN NOT req_ok THEN 'bad_request' END AS reason
  FROM timed
), parsed AS (
  SELECT log_file, line_no,
    nullif(r.ip, '-') AS client_ip,
    t AS ts,
    nullif(regexp_extract(r.req, '^(\S+) (\S+) (\S+)\z', 1), '-') AS method,
    nullif(regexp_extract(r.req, '^(\S+) (\S+) (\S+)\z', 2), '-') AS url,
    nullif(regexp_extract(r.req, '^(\S+) (\S+) (\S+)\z', 3), '-') AS protocol,
    CAST(r.status AS INTEGER) AS status,
    TRY_CAST(nullif(r.bytes, '-') AS BIGINT) AS bytes_sent,
    nullif(r.host, '-') AS host,
    nullif(r.ref, '-') AS referrer,
    nullif(r.agent, '-') AS user_agent,
    nullif(r.fwd, '-') AS forwarded_for,
    nullif(r.uaddr, '-') AS upstream_addr,
    TRY_CAST(nullif(r.ustatus, '-') AS INTEGER) AS upstream_status,
    TRY_CAST(nullif(r.utime, '-') AS DECIMAL(9,3)) AS upstream_time,
    TRY_CAST(nullif(r.rtime, '-') AS DECIMAL(9,3)) AS request_time,
    received_at
  FROM classified WHERE reason IS NULL
)
"""

# Browser rule chain in DuckDB form (same patterns, same order).
BROWSER_CASE_SQL = r"""CASE
  WHEN regexp_matches({a}, 'Edge?/([\d.]+)') THEN 'Edge'
  WHEN regexp_matches({a}, '(?:OPR|Opera)[/ ]([\d.]+)') THEN 'Opera'
  WHEN regexp_matches({a}, '(?:Chrome|CriOS)/([\d.]+)') THEN 'Chrome'
  WHEN regexp_matches({a}, 'Firefox/([\d.]+)') THEN 'Firefox'
  WHEN regexp_matches({a}, 'Version/([\d.]+).*Safari/') THEN 'Safari'
  WHEN regexp_matches({a}, '(?:MSIE |Trident/.*rv:)([\d.]+)') THEN 'MSIE'
  ELSE 'Unknown' END"""

SYSTEM_CASE_SQL = r"""CASE
  WHEN regexp_matches({a}, 'Windows NT 10\.0') THEN {w10}
  WHEN regexp_matches({a}, 'Windows NT 6\.[23]') THEN {w8}
  WHEN regexp_matches({a}, 'Windows NT 6\.1') THEN {w7}
  WHEN regexp_matches({a}, 'Windows') THEN {win}
  WHEN regexp_matches({a}, 'iPad') THEN {ipad}
  WHEN regexp_matches({a}, 'iPhone') THEN {iphone}
  WHEN regexp_matches({a}, 'Android') THEN {android}
  WHEN regexp_matches({a}, 'Mac OS X') THEN {mac}
  WHEN regexp_matches({a}, '[Ll]inux') THEN {linux}
  ELSE 'Unknown' END"""


def _system_sql(agent: str, which: int) -> str:
    labels = {
        "w10": ("Windows 10", "Windows"),
        "w8": ("Windows 8", "Windows"),
        "w7": ("Windows 7", "Windows"),
        "win": ("Windows", "Windows"),
        "ipad": ("iOS", "iPad"),
        "iphone": ("iOS", "iPhone"),
        "android": ("Android", "Android"),
        "mac": ("OS X", "Macintosh"),
        "linux": ("Linux", "Linux"),
    }
    return SYSTEM_CASE_SQL.format(a=agent, **{k: f"'{v[which]}'" for k, v in labels.items()})


LOG_PARSE_SQL = PARSED_LOG_SQL + "SELECT * FROM parsed"

LOG_CLEAN_SQL = PARSED_LOG_SQL + "SELECT log_file, line_no, line, reason FROM classified"

LOG_FIELD_EXTRACT_SQL = """
SELECT log_file, line_no,
  CASE WHEN length(line) - length(replace(line, '"', '')) >= 7
       THEN split_part(line, '"', 8) END AS field
FROM access_lines
"""

BROWSER_COUNTS_SQL = (
    "SELECT "
    + BROWSER_CASE_SQL.format(
        a="CASE WHEN length(line) - length(replace(line, '\"', '')) >= 7 THEN split_part(line, '\"', 8) END"
    )
    + " AS browser, count(*) AS count FROM access_lines GROUP BY 1"
)

TRAFFIC_BY_CLIENT_SQL = (
    PARSED_LOG_SQL
    + "SELECT "
    + _system_sql("user_agent", 0)
    + " AS os, "
    + _system_sql("user_agent", 1)
    + " AS platform, count(*) AS requests FROM parsed GROUP BY 1, 2"
)

TRAFFIC_BY_URL_SQL = PARSED_LOG_SQL + """
SELECT split_part(url, '?', 1) AS url_path, count(*) AS requests, CAST(sum(bytes_sent) AS BIGINT) AS bytes
FROM parsed GROUP BY 1
"""

REFERRER_FLOWS_SQL = PARSED_LOG_SQL + r"""
SELECT lower(nullif(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://(\[[0-9A-Fa-f:.]+\]|[^/?#:@\s\[\]]+)(?::\d*)?(?:/.*)?\z', 1), '')) AS referrer_host,
       split_part(url, '?', 1) AS target_path, count(*) AS requests
FROM parsed GROUP BY 1, 2
"""

SUM_BY_KEY_SQL = PARSED_LOG_SQL + """
SELECT host, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes FROM parsed GROUP BY host
"""

_DAY_SQL = "CAST((ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)"

DAILY_TRAFFIC_REPORT_SQL = PARSED_LOG_SQL + f"""
SELECT {_DAY_SQL} AS day, count(*) AS requests, count(DISTINCT client_ip) AS visitors,
  CAST(sum(bytes_sent) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors_4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx
FROM parsed GROUP BY 1
"""

TOP_URLS_PER_DAY_SQL = PARSED_LOG_SQL + f"""
, c AS (SELECT {_DAY_SQL} AS day, split_part(url, '?', 1) AS url_path, count(*) AS requests FROM parsed GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, url_path, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, url_path ASC) AS rank FROM c
) WHERE rank <= 10
"""

RULE_ROUTED_SINK_SQL = PARSED_LOG_SQL + """
SELECT CASE WHEN status BETWEEN 100 AND 599 THEN status // 100 ELSE 0 END AS shard, log_file, line_no, status FROM parsed
"""

CLIENT_BURSTS_SQL = PARSED_LOG_SQL + """
, w AS (
  SELECT client_ip, ts, count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS held
  FROM parsed WHERE client_ip IS NOT NULL
)
SELECT client_ip, count(*) AS requests, max(held) AS peak, arg_min(ts, (-held, ts)) AS peak_start FROM w GROUP BY client_ip
"""

SESSION_STATS_SQL = PARSED_LOG_SQL + """
, g AS (
  SELECT client_ip, user_agent, ts,
    CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM parsed WINDOW w AS (PARTITION BY client_ip, user_agent ORDER BY ts)
), n AS (
  SELECT *, sum(new_s) OVER (PARTITION BY client_ip, user_agent ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g
)
SELECT client_ip, user_agent, CAST(session_no AS BIGINT) AS session_no,
  min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits
FROM n GROUP BY 1, 2, 3
"""

CONCURRENT_VISITS_SQL = f"""
WITH s AS ({SESSION_STATS_SQL}),
h AS (SELECT session_start, session_end, unnest(range(date_trunc('hour', session_start), session_end + INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM s),
c AS (SELECT hour_start, greatest(session_start, hour_start) AS a, session_end AS b FROM h),
i AS (SELECT DISTINCT hour_start, a FROM c),
o AS (SELECT i.hour_start, i.a, count(*) AS n FROM i JOIN c ON c.hour_start = i.hour_start AND c.a <= i.a AND c.b >= i.a GROUP BY 1, 2)
SELECT hour_start, (SELECT count(*) FROM c WHERE c.hour_start = o.hour_start) AS sessions, max(n) AS peak, arg_min(a, (-n, a)) AS peak_at FROM o GROUP BY hour_start
"""

LANDING_PAGE_REPORT_SQL = PARSED_LOG_SQL + """
, g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_s
  FROM parsed WINDOW w AS (PARTITION BY client_ip, user_agent ORDER BY ts)),
n AS (SELECT *, sum(new_s) OVER (PARTITION BY client_ip, user_agent ORDER BY ts) AS session_no FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY client_ip, user_agent, session_no ORDER BY ts, received_at, log_file, line_no, encode(url) NULLS LAST) AS i FROM n),
s AS (SELECT any_value(url) FILTER (i = 1) AS url, count(*) AS hits, CAST(floor(epoch(max(ts)) - epoch(min(ts))) AS BIGINT) AS seconds FROM r GROUP BY client_ip, user_agent, session_no)
SELECT split_part(url, '?', 1) AS entry_path, count(*) AS sessions, count(*) FILTER (hits = 1) AS bounces, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(seconds) AS BIGINT) AS seconds FROM s GROUP BY 1
"""

PAGE_DWELL_TIME_SQL = PARSED_LOG_SQL + """
, o AS (
  SELECT log_file, line_no, client_ip, user_agent, ts, url,
    lead(ts) OVER (PARTITION BY client_ip, user_agent ORDER BY ts, received_at, log_file, line_no) AS nts
  FROM parsed
)
SELECT log_file, line_no, client_ip, user_agent, ts, url,
  CASE WHEN nts - ts <= INTERVAL 30 MINUTE THEN CAST(floor(epoch(nts) - epoch(ts)) AS BIGINT) END AS dwell_seconds
FROM o
"""

IP_NUMBER_SQL = r"""CASE WHEN regexp_matches({ip}, '^(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})\z')
  AND CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 1) AS BIGINT) <= 255
  AND CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 2) AS BIGINT) <= 255
  AND CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 3) AS BIGINT) <= 255
  AND CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 4) AS BIGINT) <= 255
  THEN CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 1) AS BIGINT) * 16777216
     + CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 2) AS BIGINT) * 65536
     + CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 3) AS BIGINT) * 256
     + CAST(regexp_extract({ip}, '^(\d+)\.(\d+)\.(\d+)\.(\d+)', 4) AS BIGINT) END"""

TRAFFIC_BY_CITY_SQL = PARSED_LOG_SQL + f"""
, n AS (SELECT {IP_NUMBER_SQL.format(ip='client_ip')} AS ipn FROM parsed)
SELECT r.country, r.province, r.city, count(*) AS requests
FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_from AND r.ip_to
GROUP BY 1, 2, 3
"""

TRAFFIC_CUBE_SQL = PARSED_LOG_SQL + f"""
, n AS (SELECT *, {IP_NUMBER_SQL.format(ip='client_ip')} AS ipn FROM parsed),
t AS (SELECT {_DAY_SQL} AS day, r.country, r.province, {BROWSER_CASE_SQL.format(a='user_agent')} AS browser, client_ip, bytes_sent
      FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_from AND r.ip_to)
SELECT grouping(day) = 0 AS by_day, grouping(country) = 0 AS by_place, grouping(browser) = 0 AS by_browser, day, country, province, browser,
  count(*) AS requests, count(DISTINCT client_ip) AS visitors, CAST(sum(bytes_sent) AS BIGINT) AS bytes
FROM t GROUP BY GROUPING SETS ((), (day), (country, province), (browser), (day, country, province), (day, browser),
  (country, province, browser), (day, country, province, browser))
"""

USER_AGENT_ENRICH_SQL = PARSED_LOG_SQL + r"""
SELECT log_file, line_no, user_agent,
  """ + BROWSER_CASE_SQL.format(a="user_agent") + r""" AS browser,
  coalesce(nullif(regexp_extract(user_agent, 'Edge?/([\d.]+)', 1), ''),
           nullif(regexp_extract(user_agent, '(?:OPR|Opera)[/ ]([\d.]+)', 1), ''),
           nullif(regexp_extract(user_agent, '(?:Chrome|CriOS)/([\d.]+)', 1), ''),
           nullif(regexp_extract(user_agent, 'Firefox/([\d.]+)', 1), ''),
           nullif(regexp_extract(user_agent, 'Version/([\d.]+).*Safari/', 1), ''),
           nullif(regexp_extract(user_agent, '(?:MSIE |Trident/.*rv:)([\d.]+)', 1), '')) AS browser_version,
  CASE WHEN regexp_matches(user_agent, 'Trident/([\d.]+)') THEN 'Trident'
       WHEN regexp_matches(user_agent, 'Presto/([\d.]+)') THEN 'Presto'
       WHEN regexp_matches(user_agent, 'AppleWebKit/([\d.]+)') THEN 'Webkit'
       WHEN regexp_matches(user_agent, 'Gecko/([\d.]+)') THEN 'Gecko' ELSE 'Unknown' END AS engine,
  coalesce(nullif(regexp_extract(user_agent, 'Trident/([\d.]+)', 1), ''),
           nullif(regexp_extract(user_agent, 'Presto/([\d.]+)', 1), ''),
           nullif(regexp_extract(user_agent, 'AppleWebKit/([\d.]+)', 1), ''),
           nullif(regexp_extract(user_agent, 'Gecko/([\d.]+)', 1), '')) AS engine_version,
  """ + _system_sql("user_agent", 0) + " AS os, " + _system_sql("user_agent", 1) + """ AS platform
FROM parsed
"""


# ---------------------------------------------------------------------------
# Jobs


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of the parsable access-log lines."""
    return _parsed(spark, data_dir)


def log_field_extract(spark: SparkSession, data_dir: str, delimiter: str = '"', n: int = 7) -> DataFrame:
    """The field after the ``n``-th delimiter of every raw line (the agent by
    default)."""
    lines = _lines(spark, data_dir)
    return lines.select("log_file", "line_no", wl.field_after(F.col("line"), delimiter, n).alias("field"))


def log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its reject reason.  Writes good rows (parsed) to a
    clean table and rejects with their reason to a quarantine table in one
    pass, and returns both read back."""
    out = storage.new_work_dir(spark, "log_clean")
    classified = W.classify_lines(_lines(spark, data_dir), keep=["log_file", "line_no", "line", "received_at"])
    kind = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = classified.withColumn("kind", kind)
    rows.write.mode("overwrite").partitionBy("kind").parquet(out)
    # Either table may be without rows, and then without a folder.
    return spark.read.schema(rows.schema).parquet(out).select("log_file", "line_no", "line", "reason")


def user_agent_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = W.with_user_agent(_parsed(spark, data_dir))
    return enriched.select(
        "log_file", "line_no", "user_agent", "browser", "browser_version", "engine", "engine_version", "os", "platform"
    )


def browser_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per browser over every raw line, written as ``browser TAB
    count`` text (replacing earlier output) and returned as read back."""
    out = storage.new_work_dir(spark, "browser_counts")
    counts = W.browser_counts(_lines(spark, data_dir))
    text_io.write_pairs(counts.coalesce(1), out, "browser", "count", inputs=[table_path(data_dir, "access_lines")])
    return text_io.read_pairs(spark, out, "browser", "count")


def traffic_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    from weblake.functions import useragent as ua

    p = _parsed(spark, data_dir).select(F.col("user_agent"))
    a = F.col("user_agent")
    return W.traffic_by(p.select(ua.os_name(a).alias("os"), ua.platform(a).alias("platform")), ["os", "platform"])


def traffic_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.traffic_by_url(_parsed(spark, data_dir))


def referrer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.referrer_flows(_parsed(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bytes sent per host exactly as written."""
    from weblake.operators.text import sum_by_key as _sum

    return _sum(_parsed(spark, data_dir), "host", "bytes_sent", "total_bytes")


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.session_stats(_parsed(spark, data_dir))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits were open at once at most in every hour, and when."""
    return W.open_per_hour(W.session_stats(_parsed(spark, data_dir)))


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by the page they begin at: how many, how many end at once, and how long they last."""
    p = _parsed(spark, data_dir).select("log_file", "line_no", "client_ip", "user_agent", "ts", "url", "received_at")
    return W.entry_pages(storage.stored(p, "landing"))


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds until each visitor's next request; the parsed lines are stored
    first, since two steps read them."""
    p = _parsed(spark, data_dir).select(
        "log_file", "line_no", "client_ip", "user_agent", "ts", "url", "received_at"
    )
    d = W.dwell_time(storage.stored(p, "dwell"))
    return d.select("log_file", "line_no", "client_ip", "user_agent", "ts", "url", "dwell_seconds")


def traffic_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = read_table(spark, data_dir, "ip_ranges")
    return W.traffic_by_location(_parsed(spark, data_dir), ranges)


def daily_traffic_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Requests, visitors, bytes and error counts per site day, written
    partitioned by day; a rerun replaces only the days it covers."""
    out = out or storage.new_work_dir(spark, "daily_traffic")
    report = W.daily_traffic(_parsed(spark, data_dir))
    write_days(report.repartition("day"), out)
    return spark.read.parquet(out).select("day", "requests", "visitors", "bytes", "errors_4xx", "errors_5xx")


def write_days(df: DataFrame, out: str, day: str = "day") -> None:
    """Write partitioned by ``day``, replacing only the days present in ``df``.

    Each task writes the days it holds, so a large input is not funnelled
    through one task per day."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(out)
    )


def top_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_urls_per_day(_parsed(spark, data_dir), 10)


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_daily_visitors(_parsed(spark, data_dir))


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_request_time_quantiles(_parsed(spark, data_dir))


def routed_sink(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Parsed rows written into ``n`` shard folders by client address, and
    read back with the shard of each row."""
    from weblake.sources import files

    out = storage.new_work_dir(spark, "shards")
    rows = _parsed(spark, data_dir).select("log_file", "line_no", "client_ip")
    files.write_shards(rows, out, n, "client_ip")
    back = spark.read.parquet(out)
    return back.select(F.col("shard").cast("int").alias("shard"), "log_file", "line_no", "client_ip")


def rule_routed_sink(spark: SparkSession, data_dir: str, n: int = 6, rule: Column | None = None) -> DataFrame:
    """Parsed rows written into ``n`` shard folders that a rule over their columns
    names, by default the hundreds digit of the status (0 where it is not 1 to 5),
    and read back with the shard of each row."""
    from weblake.sources import files

    hundreds = F.floor(F.col("status") / 100)
    rule = F.when(hundreds.between(1, 5), hundreds).otherwise(0) if rule is None else rule
    out = storage.new_work_dir(spark, "rule_shards")
    files.write_shards(_parsed(spark, data_dir).select("log_file", "line_no", "status"), out, n, rule)
    return spark.read.parquet(out).select(F.col("shard").cast("int").alias("shard"), "log_file", "line_no", "status")


def traffic_cube(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Traffic totals and subtotals by day, place and browser for the dashboards,
    written to ``out`` in the place of what was there."""
    out = out or storage.new_work_dir(spark, "traffic_cube")
    W.traffic_cube(_parsed(spark, data_dir), read_table(spark, data_dir, "ip_ranges")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def client_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 60 seconds of every client address."""
    return busiest_span(_parsed(spark, data_dir).select("client_ip", "ts"), "client_ip", "ts", 60)


def log_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily log load: clean, parse, enrich, store by day, quarantine the
    rejects and publish per-day browser counts (files and a database table).

    The report goes to an in-process Derby database, which only this JVM
    sees; pass a real JDBC URL to ``run_log_pipeline`` for a shared one.
    """
    from weblake.operators.pipeline import run_log_pipeline

    out = storage.new_work_dir(spark, "log_load")
    result = run_log_pipeline(
        spark,
        _lines(spark, data_dir),
        read_table(spark, data_dir, "ip_ranges"),
        out,
        jdbc_url="jdbc:derby:memory:weblake_reports;create=true",
        jdbc_table="daily_browser_report",
    )
    return result.clean


LOG_DAILY_LOAD_SQL = PARSED_LOG_SQL + f"""
, n AS (SELECT *, {IP_NUMBER_SQL.format(ip='client_ip')} AS ipn FROM parsed)
SELECT {_DAY_SQL} AS day, log_file, line_no, client_ip, ts, method, url, status, bytes_sent, referrer, request_time,
  {BROWSER_CASE_SQL.format(a='user_agent')} AS browser,
  {_system_sql('user_agent', 0)} AS os, {_system_sql('user_agent', 1)} AS platform,
  r.country, r.province, r.city
FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_from AND r.ip_to
"""
