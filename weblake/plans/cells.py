"""Wide-column jobs over the ``profile_cells`` store and its put batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake import storage
from weblake.operators import cells as C
from weblake.operators.behaviour import activity
from weblake.operators.links import components
from weblake.plans.common import read_table

FAMILIES = ["info", "stats", "prefs"]
KEY_DIGITS = 13
#: Profile columns whose changes make a new period of a user's history.
PROFILE_COLUMNS = ["name", "gender", "city", "birthday", "email"]


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_cells")


def padded_key(c) -> F.Column:
    """The id with leading zeros up to 13 digits; a longer id stays whole."""
    digits = c.cast("string")
    return F.when(F.length(digits) < KEY_DIGITS, F.lpad(digits, KEY_DIGITS, "0")).otherwise(digits)


# Expected-result SQL (DuckDB).
CELLS_SCAN_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM profile_cells GROUP BY 1, 2, 3
"""
CELLS_VERSIONS_SQL = """
SELECT row_key, family, qualifier, CAST(rank AS INTEGER) AS rank, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rank
  FROM profile_cells) WHERE rank <= 3
"""
CELLS_GET_SQL = f"""
WITH s AS ({CELLS_SCAN_SQL})
SELECT * FROM s WHERE row_key IN (SELECT lpad(CAST(user_id AS VARCHAR), 13, '0') FROM user_actions)
"""
PROFILE_HISTORY_SQL = """
WITH t AS (SELECT row_key, version, """ + ", ".join(f"max(value) FILTER (qualifier = '{q}') AS {q}" for q in PROFILE_COLUMNS) + """
  FROM profile_cells WHERE family = 'info' AND qualifier IN ('""" + "', '".join(PROFILE_COLUMNS) + """') GROUP BY 1, 2),
v AS (SELECT row_key, version, """ + ", ".join(f"last_value({q} IGNORE NULLS) OVER w AS {q}" for q in PROFILE_COLUMNS) + """
  FROM t WINDOW w AS (PARTITION BY row_key ORDER BY version)),
k AS (SELECT * FROM v QUALIFY lag(version) OVER (PARTITION BY row_key ORDER BY version) IS NULL
  OR """ + " OR ".join(f"{q} IS DISTINCT FROM lag({q}) OVER (PARTITION BY row_key ORDER BY version)" for q in PROFILE_COLUMNS) + """)
SELECT row_key, make_timestamptz(version * 1000) AS valid_from,
  make_timestamptz(lead(version) OVER (PARTITION BY row_key ORDER BY version) * 1000) AS valid_to, """ + ", ".join(PROFILE_COLUMNS) + """ FROM k
"""
PROFILE_REFRESH_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) lpad(CAST(user_id AS VARCHAR), CAST(greatest(13, length(CAST(user_id AS VARCHAR))) AS INTEGER), '0') AS row_key,
    item_id, lower(trim(action, ' ' || chr(9))) AS kind, epoch_ms(action_ts) AS version FROM user_actions),
u AS (SELECT row_key, max(version) AS version, count(*) AS actions, count(*) FILTER (kind = 'pay') AS payments FROM a GROUP BY 1),
i AS (SELECT DISTINCT ON (row_key) row_key, item_id FROM (SELECT row_key, item_id, count(*) AS n FROM a WHERE item_id IS NOT NULL GROUP BY 1, 2) ORDER BY row_key, n DESC, item_id),
new AS (SELECT row_key, 'stats' AS family, 'actions' AS qualifier, version, CAST(actions AS VARCHAR) AS value FROM u
  UNION ALL SELECT row_key, 'stats', 'payments', version, CAST(payments AS VARCHAR) FROM u
  UNION ALL SELECT row_key, 'stats', 'top_item', version, CAST(item_id AS VARCHAR) FROM u JOIN i USING (row_key))
SELECT row_key, family, qualifier, version, value FROM new
UNION ALL SELECT row_key, family, qualifier, version, value FROM profile_cells ANTI JOIN new USING (row_key, family, qualifier, version)
"""
LINKED_PROFILES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT row_key, lower(trim(value, ' ')) AS email FROM profile_cells
  WHERE family = 'info' AND qualifier = 'email' AND trim(value, ' ') <> ''),
n AS (SELECT DISTINCT x.row_key, y.row_key AS other FROM e x JOIN e y USING (email)),
r AS (SELECT DISTINCT row_key, row_key AS other FROM profile_cells UNION SELECT r.row_key, n.other FROM r JOIN n ON n.row_key = r.other)
SELECT row_key, min(other) AS person_key, count(*) AS profiles FROM r GROUP BY 1
"""
CELLS_RANGE_SCAN_SQL = f"""
WITH s AS ({CELLS_SCAN_SQL})
SELECT * FROM s WHERE row_key >= '0000001200000' AND row_key < '0000001400000'
"""
CELLS_FROM_ROWS_SQL = """
WITH m AS (SELECT lpad(CAST(id AS VARCHAR), 13, '0') AS row_key, CAST(epoch_ms(updated_at) AS BIGINT) AS version, *
           FROM members)
SELECT row_key, family, qualifier, version, value FROM (
  SELECT row_key, version, 'info' AS family, 'name' AS qualifier, name AS value FROM m
  UNION ALL SELECT row_key, version, 'info', 'gender', gender FROM m
  UNION ALL SELECT row_key, version, 'info', 'age', CAST(age AS VARCHAR) FROM m
  UNION ALL SELECT row_key, version, 'account', 'salary', CAST(salary AS VARCHAR) FROM m
  UNION ALL SELECT row_key, version, 'account', 'comm', CAST(comm AS VARCHAR) FROM m
) WHERE value IS NOT NULL
"""
CELLS_PUT_SQL = """
WITH v AS (SELECT * FROM cell_batches WHERE family IN ('info', 'stats', 'prefs')),
p AS (SELECT batch_no, row_key, family, qualifier, version, min(value) AS lo, max(value) AS hi
      FROM v GROUP BY 1, 2, 3, 4, 5),
latest AS (SELECT row_key, family, qualifier, version, arg_max(lo, batch_no) AS value FROM p WHERE lo = hi
           GROUP BY 1, 2, 3, 4)
SELECT c.* FROM profile_cells c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.row_key = c.row_key AND l.family = c.family
                  AND l.qualifier = c.qualifier AND l.version = c.version)
UNION ALL SELECT * FROM latest
"""
CELLS_TO_ROWS_SQL = f"""
WITH s AS ({CELLS_SCAN_SQL})
SELECT row_key,
  map_from_entries(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE family = 'info')) AS info,
  map_from_entries(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE family = 'stats')) AS stats,
  map_from_entries(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE family = 'prefs')) AS prefs
FROM s GROUP BY row_key
"""


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.scan(_cells(spark, data_dir))


def cells_versions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return C.versions(_cells(spark, data_dir), n)


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cells of the rows whose keys are user ids of user_actions."""
    actions = read_table(spark, data_dir, "user_actions")
    keys = actions.select(padded_key(F.col("user_id")).alias("row_key"))
    return C.get_rows(C.scan(_cells(spark, data_dir)), keys)


def cells_range_scan(
    spark: SparkSession, data_dir: str, start: str = "0000001200000", stop: str = "0000001400000"
) -> DataFrame:
    """Store the cells in sorted key ranges, then read ``[start, stop)``."""
    path = storage.new_work_dir(spark, "cell_ranges")
    C.write_ranges(_cells(spark, data_dir), path)
    return C.scan(C.key_range(spark, path, start, stop))


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.to_rows(C.scan(_cells(spark, data_dir)), FAMILIES)


def cells_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """members as cells: info (name, gender, age) and account (salary, comm)."""
    m = read_table(spark, data_dir, "members")
    families = {
        "info": {"name": F.col("name"), "gender": F.col("gender"), "age": F.col("age")},
        "account": {"salary": F.col("salary"), "comm": F.col("comm")},
    }
    return C.to_cells(m, padded_key(F.col("id")), F.unix_millis("updated_at"), families)


def cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cell_batches to profile_cells; writes the updated store and the
    rejected puts with their reason, and returns the store read back."""
    out = storage.new_work_dir(spark, "cells_put")
    store, rejected = C.put(_cells(spark, data_dir), read_table(spark, data_dir, "cell_batches"), FAMILIES)
    store.write.parquet(f"{out}/store")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/store")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile store as a dimension table: one row per user and period in which
    the profile stayed the same; writes the table and returns it."""
    return storage.stored(C.periods(_cells(spark, data_dir), "info", PROFILE_COLUMNS), "profile-history")


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes what each user did so far as cells of the family ``stats`` into the
    profile store, and returns the whole updated store.

    The cells carry the time of the user's latest action, so that a second run over
    the same actions replaces them by themselves.
    """
    users = activity(read_table(spark, data_dir, "user_actions"))
    summary = {q: F.col(q) for q in ("actions", "payments", "top_item")}
    new = C.to_cells(users, padded_key(F.col("user_id")), F.unix_millis("latest"), {"stats": summary})
    store, _ = C.put(_cells(spark, data_dir), new.withColumn("batch_no", F.lit(1)), ["stats"])
    return storage.stored(store, "profile-refresh")


def linked_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile with the smallest key among the profiles of the same person, and
    how many these are.  Profiles that ever had the same email belong together."""
    cells = _cells(spark, data_dir)
    email = F.lower(F.trim("value"))
    had = cells.where("family = 'info' AND qualifier = 'email'").select("row_key", email.alias("email")).where("email != ''").distinct()
    # One link from each profile to the first one with its email ties them all together.
    first = had.groupBy("email").agg(F.min("row_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    persons = components(had.join(first, "email").select(F.col("row_key").alias("a"), "b"))
    found = cells.select("row_key").distinct().join(persons.withColumnRenamed("node", "row_key"), "row_key", "left")
    keyed = storage.stored(found.select("row_key", F.coalesce("root", "row_key").alias("person_key")), "linked-profiles")
    sizes = keyed.groupBy("person_key").agg(F.count("*").alias("profiles"))
    return keyed.join(sizes, "person_key").select("row_key", "person_key", "profiles")
