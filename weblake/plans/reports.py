"""Further site reports: hourly status trend, late-arriving lines per
collector file, and the most searched terms per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.functions.weblog import SITE_OFFSET_SECONDS, local_day
from weblake.operators.links import ancestors
from weblake.operators.ranking import top_k_per_group
from weblake.plans.common import read_table
from weblake.plans.weblog import PARSED_LOG_SQL, _DAY_SQL, _parsed


def site_hour(ts) -> F.Column:
    """Hour of day (0-23) of an instant in site time."""
    seconds = F.unix_seconds(ts) + F.lit(SITE_OFFSET_SECONDS)
    return F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")


HOURLY_STATUS_TREND_SQL = PARSED_LOG_SQL + f"""
SELECT {_DAY_SQL} AS day, CAST(hour((ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) AS INTEGER) AS hour,
  lower(host) AS host, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors_4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx,
  (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM parsed GROUP BY 1, 2, 3
"""

LATE_LINE_REPORT_SQL = PARSED_LOG_SQL + """
SELECT log_file, count(*) AS lines,
  count(*) FILTER (WHERE epoch(received_at) - epoch(ts) > 3600) AS late_lines,
  CAST(max(floor(epoch(received_at) - epoch(ts))) AS BIGINT) AS max_delay_seconds
FROM parsed GROUP BY 1
"""

SEARCH_TERMS_TOP_SQL = """
WITH once AS (SELECT * FROM user_actions QUALIFY row_number() OVER (PARTITION BY action_id) = 1),
t AS (SELECT CAST((action_ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day,
             lower(trim(search_term, ' ' || chr(9))) AS term
      FROM once WHERE lower(trim(action, ' ' || chr(9))) = 'search' AND search_term IS NOT NULL),
c AS (SELECT day, term, count(*) AS searches FROM t WHERE term <> '' GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, term, searches FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY searches DESC, term ASC) AS rank FROM c
) WHERE rank <= 10
"""


def hourly_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, 4xx and 5xx counts and the error rate per site day, hour and
    lower-cased host, for spotting error spikes."""
    p = _parsed(spark, data_dir)
    status = F.col("status")
    return (
        p.select(
            local_day(F.col("ts")).alias("day"),
            site_hour(F.col("ts")).alias("hour"),
            F.lower("host").alias("host"),
            "status",
        )
        .groupBy("day", "hour", "host")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(status.between(400, 499), 1)).alias("errors_4xx"),
            F.count(F.when(status.between(500, 599), 1)).alias("errors_5xx"),
        )
        .withColumn("error_rate", (F.col("errors_4xx") + F.col("errors_5xx")) / F.col("requests"))
    )


def late_line_report(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per collector file: parsed lines, lines landed more than
    ``late_seconds`` after their log time, and the largest delay."""
    p = _parsed(spark, data_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return p.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > late_seconds * 1_000_000, 1)).alias("late_lines"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def search_terms_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent search terms per site day (trimmed, lower-case,
    each event once)."""
    actions = read_table(spark, data_dir, "user_actions").dropDuplicates(["action_id"])
    term = F.lower(F.btrim("search_term", F.lit(" \t")))
    searches = actions.where(
        (F.lower(F.btrim("action", F.lit(" \t"))) == "search") & F.col("search_term").isNotNull()
    ).select(local_day(F.col("action_ts")).alias("day"), term.alias("term"))
    counts = searches.where(F.col("term") != "").groupBy("day", "term").agg(F.count(F.lit(1)).alias("searches"))
    ranked = top_k_per_group(counts, ["day"], [F.col("searches").desc(), F.col("term").asc()], k)
    return ranked.select("day", "rank", "term", "searches")


# Client kinds, tried in order on the agent: crawlers, scripted clients,
# the site's own apps, then any agent with a known browser; the rest unknown.
CLIENT_KIND_RULES = [
    ("bot", r"(?i)(bot|crawler|spider|slurp)"),
    ("script", r"^(curl|Wget|wget|python-requests|Go-http-client|okhttp|Java|libwww-perl)/"),
    ("app", r"^[A-Za-z0-9.-]+-app/"),
]


def client_kind(agent) -> F.Column:
    from weblake.functions.useragent import UNKNOWN, browser

    expr = None
    for label, pattern in CLIENT_KIND_RULES:
        cond = agent.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(browser(agent) != F.lit(UNKNOWN), F.lit("browser")).otherwise(F.lit("unknown"))


BOT_TRAFFIC_SHARE_SQL = PARSED_LOG_SQL + f"""
, k AS (
  SELECT {_DAY_SQL} AS day,
    CASE WHEN regexp_matches(user_agent, '(?i)(bot|crawler|spider|slurp)') THEN 'bot'
         WHEN regexp_matches(user_agent, '^(curl|Wget|wget|python-requests|Go-http-client|okhttp|Java|libwww-perl)/') THEN 'script'
         WHEN regexp_matches(user_agent, '^[A-Za-z0-9.-]+-app/') THEN 'app'
         WHEN regexp_matches(user_agent, 'Edge?/([\\d.]+)|(?:OPR|Opera)[/ ]([\\d.]+)|(?:Chrome|CriOS)/([\\d.]+)|Firefox/([\\d.]+)|Version/([\\d.]+).*Safari/|(?:MSIE |Trident/.*rv:)([\\d.]+)') THEN 'browser'
         ELSE 'unknown' END AS kind
  FROM parsed
)
SELECT day, kind, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM k GROUP BY 1, 2
"""


def bot_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per site day and client kind (bot, script, app, browser,
    unknown) with each kind's share of the day."""
    from pyspark.sql import Window

    p = _parsed(spark, data_dir)
    counts = (
        p.select(local_day(F.col("ts")).alias("day"), client_kind(F.col("user_agent")).alias("kind"))
        .groupBy("day", "kind")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("requests") / day_total)


RETRY_RESENDS_SQL = """
WITH l AS (SELECT log_file, line, split_part(log_file, '/', 1) AS collector,
                  log_file LIKE '%.retry.%' AS is_retry FROM access_lines),
seen AS (SELECT DISTINCT collector, line FROM l WHERE NOT is_retry)
SELECT r.log_file, count(*) AS lines,
  count(*) FILTER (WHERE s.line IS NOT NULL) AS resent_lines,
  count(*) FILTER (WHERE s.line IS NULL) AS new_lines
FROM (SELECT * FROM l WHERE is_retry) r LEFT JOIN seen s ON s.collector = r.collector AND s.line = r.line
GROUP BY 1
"""


def retry_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``.retry`` collector file: its lines, how many repeat a line already
    landed in a primary file of the same collector (exact text), and how many
    are new.

    Lines are compared by SHA-256, so that the shuffle carries 32 bytes for each
    distinct primary line instead of its text.
    """
    lines = read_table(spark, data_dir, "access_lines").select(
        "log_file",
        F.unhex(F.sha2("line", 256)).alias("digest"),
        F.substring_index("log_file", "/", 1).alias("collector"),
        F.col("log_file").contains(".retry.").alias("is_retry"),
    )
    seen = lines.where(~F.col("is_retry")).select("collector", "digest").distinct().withColumn("seen", F.lit(1))
    joined = lines.where(F.col("is_retry")).join(seen, ["collector", "digest"], "left")
    return joined.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("seen").alias("resent_lines"),
        F.count(F.when(F.col("seen").isNull(), 1)).alias("new_lines"),
    )


DEPARTMENT_ROLLUP_SQL = """
WITH RECURSIVE b AS (SELECT dept_id, dept_id AS above FROM departments
  UNION SELECT b.dept_id, p.dept_id FROM b JOIN departments d ON d.dept_id = b.above JOIN departments p ON p.dept_id = d.parent_id),
m AS (SELECT dept_id, count(*) AS members, sum(salary) AS pay FROM members GROUP BY 1)
SELECT d.dept_id, any_value(d.dept_name) AS dept_name, coalesce(sum(m.members) FILTER (b.dept_id = d.dept_id), 0) AS own_members,
  coalesce(sum(m.members), 0) AS branch_members, CAST(sum(m.pay) AS DECIMAL(20, 2)) AS branch_pay
FROM departments d JOIN b ON b.above = d.dept_id LEFT JOIN m ON m.dept_id = b.dept_id GROUP BY 1
"""


def department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and monthly pay of every department together with all departments below it."""
    departments = read_table(spark, data_dir, "departments")
    own = read_table(spark, data_dir, "members").groupBy(F.col("dept_id").alias("node")).agg(F.count("*").alias("members"), F.sum("salary").alias("pay"))
    branches = ancestors(departments, "dept_id", "parent_id").join(own, "node", "left").groupBy(F.col("above").alias("dept_id")).agg(
        F.coalesce(F.sum(F.when(F.col("node") == F.col("above"), F.col("members"))), F.lit(0)).alias("own_members"),
        F.coalesce(F.sum("members"), F.lit(0)).alias("branch_members"),
        F.sum("pay").cast("decimal(20,2)").alias("branch_pay"),
    )
    return departments.select("dept_id", "dept_name").join(branches, "dept_id")
