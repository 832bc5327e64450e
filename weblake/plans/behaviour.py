"""User behaviour jobs over ``user_actions`` and the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.functions.actions import action_kind
from weblake.operators import behaviour as B
from weblake.operators.timeline import as_of
from weblake.plans.cells import padded_key
from weblake.plans.common import read_table
from weblake.plans.recommend import CUTOFF

PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT user_id, item_id, lower(trim(action, ' ' || chr(9))) AS kind, action_ts AS t FROM user_actions WHERE item_id IS NOT NULL),
c AS (SELECT user_id, item_id, min(t) AS click FROM a WHERE kind = 'click' GROUP BY 1, 2),
k AS (SELECT user_id, item_id, min(t) AS collect FROM a JOIN c USING (user_id, item_id) WHERE kind = 'collect' AND t > click GROUP BY 1, 2),
p AS (SELECT DISTINCT user_id, item_id, true AS paid FROM a JOIN k USING (user_id, item_id) WHERE kind = 'pay' AND t > collect)
SELECT item_id, count(*) AS clicked, count(collect) AS collected, count(paid) AS paid
FROM c LEFT JOIN k USING (user_id, item_id) LEFT JOIN p USING (user_id, item_id) GROUP BY item_id
"""
USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', (action_ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) AS DATE) AS week FROM user_actions),
f AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM a)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users FROM f GROUP BY 1, 2
"""
PAYMENTS_BY_PAST_CITY_SQL = """
WITH p AS (SELECT DISTINCT ON (action_id) user_id, lpad(CAST(user_id AS VARCHAR), CAST(greatest(13, length(CAST(user_id AS VARCHAR))) AS INTEGER), '0') AS row_key, epoch_us(action_ts) AS t
  FROM user_actions WHERE lower(trim(action, ' ' || chr(9))) = 'pay'),
c AS (SELECT row_key, version * 1000 AS t, value FROM profile_cells WHERE family = 'info' AND qualifier = 'city')
SELECT trim(c.value, ' ') AS city, count(*) AS payments, count(DISTINCT user_id) AS buyers
FROM p ASOF LEFT JOIN c ON p.row_key = c.row_key AND p.t >= c.t GROUP BY 1
"""
SEARCH_ATTRIBUTION_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) action_id, user_id, lower(trim(action, ' ' || chr(9))) AS kind, action_ts, nullif(lower(trim(search_term, ' ')), '') AS term FROM user_actions),
p AS (SELECT action_id, user_id, action_ts FROM a WHERE kind = 'pay'),
c AS (SELECT p.action_id, any_value(p.user_id) AS user_id, arg_max(s.term, (s.action_ts, s.action_id)) AS term
  FROM p LEFT JOIN a s ON s.user_id = p.user_id AND s.kind = 'search' AND s.term IS NOT NULL AND s.action_ts < p.action_ts GROUP BY 1)
SELECT term, count(*) AS payments, count(DISTINCT user_id) AS buyers FROM c GROUP BY 1
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per course who click it, later collect it, and after that pay for it."""
    return B.funnel(read_table(spark, data_dir, "user_actions"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who first appear in a week are active in each week after."""
    return B.retention(read_table(spark, data_dir, "user_actions"))


def payments_by_past_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and buyers by the city that the buyer's profile named at the time."""
    actions = read_table(spark, data_dir, "user_actions").where(action_kind(F.col("action")) == "pay").dropDuplicates(["action_id"])
    payments = actions.select("user_id", padded_key(F.col("user_id")).alias("row_key"), "action_ts")
    cities = read_table(spark, data_dir, "profile_cells").where("family = 'info' AND qualifier = 'city'")
    cities = cities.select("row_key", F.timestamp_millis("version").alias("since"), F.trim("value").alias("city"))
    placed = as_of(payments, cities, "row_key", "action_ts", "since", "city")
    return _payments_by(placed, "city")


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and buyers by what the buyer last searched for before paying."""
    kind, term = action_kind(F.col("action")), F.lower(F.trim("search_term"))
    actions = read_table(spark, data_dir, "user_actions").where(kind.isin("pay", "search")).dropDuplicates(["action_id"])
    # A search counts from the instant after it on; of searches at one time, the last one counts.
    since = F.timestamp_micros(F.unix_micros("action_ts") + 1)
    searches = actions.where((kind == "search") & (term != "")).select("user_id", since.alias("since"), F.struct("action_id", term.alias("term")).alias("search"))
    credited = as_of(actions.where(kind == "pay").select("user_id", "action_ts"), searches, "user_id", "action_ts", "since", "search")
    return _payments_by(credited.select("user_id", F.col("search.term").alias("term")), "term")


def _payments_by(payments: DataFrame, by: str) -> DataFrame:
    """Payments and distinct buyers per value, combined per buyer first."""
    per_buyer = payments.groupBy(by, "user_id").agg(F.count("*").alias("payments"))
    return per_buyer.groupBy(by).agg(F.sum("payments").alias("payments"), F.count("*").alias("buyers"))


def purchase_prediction(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The chance that each user pays in the week from ``cutoff`` on, and whether they did."""
    return B.purchase_chances(read_table(spark, data_dir, "user_actions"), F.lit(cutoff).cast("timestamp"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users in five groups of similar behaviour, for campaigns and reports."""
    return B.segments(read_table(spark, data_dir, "user_actions"))
