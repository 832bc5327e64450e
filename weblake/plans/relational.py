"""Relational jobs: projections, filters, aggregates, joins, subqueries and
scalar / nested-type functions over ``members`` and ``departments``, plus the
star and snowflake aggregations over the sales tables.

Dimension tables (departments, part, supplier, nation, region) are joined
with plain equi-joins; Catalyst broadcasts a side when its size statistics are
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a
sort-merge join, so no side is broadcast without a size check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.functions.weblog import local_day
from weblake.operators.ranking import with_position
from weblake.plans.common import read_table


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def _views(spark: SparkSession, data_dir: str, *names: str) -> dict[str, str]:
    """Register input tables as uniquely named temporary views."""
    tag = uuid.uuid4().hex[:8]
    out = {}
    for n in names:
        v = f"{n}_{tag}"
        read_table(spark, data_dir, n).createOrReplaceTempView(v)
        out[n] = v
    return out


# ---------------------------------------------------------------------------
# Aggregates and ordering

AGG_COUNT_SQL = "SELECT dept_id, count(*) AS rows_n, count(age) AS ages_n FROM members GROUP BY dept_id"

AGG_BASIC_SQL = """
SELECT dept_id, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS avg_age FROM members GROUP BY dept_id
"""

ORDER_BY_SQL = """
SELECT id, age, row_number() OVER (ORDER BY age DESC NULLS LAST, id ASC) AS position FROM members
"""


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("rows_n"), F.count("age").alias("ages_n")
    )


def agg_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir).groupBy("dept_id").agg(
        F.sum("salary").cast("decimal(20,2)").alias("total_salary"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("avg_age"),
    )


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by age descending (NULL last), then id, with their place."""
    m = _members(spark, data_dir).select("id", "age")
    return with_position(m, [F.col("age").desc_nulls_last(), F.col("id").asc()])


# ---------------------------------------------------------------------------
# Projections and filters

TABLE_SELECT_SQL = "SELECT name, age FROM members"
NULL_ARITHMETIC_SQL = "SELECT id, salary, comm, salary + comm AS total_pay FROM members"
FILTER_COMPARE_SQL = "SELECT id, name, age FROM members WHERE gender = '女' AND age > 30"
FILTER_NULL_SQL = "SELECT id, name FROM members WHERE comm IS NULL"
SUBQUERY_FROM_SQL = """
SELECT dept_id, members FROM (SELECT dept_id, count(*) AS members FROM members GROUP BY dept_id) t
WHERE members >= 10
"""


def table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """``select * from`` the table through SQL, keeping its 2nd and 3rd columns."""
    v = _views(spark, data_dir, "members")["members"]
    everything = spark.sql(f"SELECT * FROM {v}")
    second, third = everything.columns[1], everything.columns[2]
    return everything.select(second, third)


def null_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _members(spark, data_dir)
    return m.select("id", "salary", "comm", (F.col("salary") + F.col("comm")).alias("total_pay"))


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _members(spark, data_dir)
    return m.where((F.col("gender") == "女") & (F.col("age") > 30)).select("id", "name", "age")


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir).where(F.col("comm").isNull()).select("id", "name")


def subquery_from(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _views(spark, data_dir, "members")["members"]
    return spark.sql(
        f"""
        SELECT dept_id, members
        FROM (SELECT dept_id, count(1) AS members FROM {v} GROUP BY dept_id) per_dept
        WHERE members >= 10
        """
    )


# ---------------------------------------------------------------------------
# Joins and subqueries

JOIN_INNER_SQL = """
SELECT m.id, m.name, m.dept_id, d.dept_name FROM members m JOIN departments d ON m.dept_id = d.dept_id
"""
JOIN_LEFT_SQL = """
SELECT m.id, m.name, m.dept_id, d.dept_name FROM members m LEFT JOIN departments d ON m.dept_id = d.dept_id
"""
JOIN_RIGHT_SQL = """
SELECT m.id, m.name, d.dept_id, d.dept_name FROM members m RIGHT JOIN departments d ON m.dept_id = d.dept_id
"""
JOIN_IMPLICIT_SQL = """
SELECT m.id, m.name, d.dept_name, d.city FROM members m, departments d WHERE m.dept_id = d.dept_id
"""
SUBQUERY_SEMI_SQL = """
SELECT dept_id, dept_name FROM departments WHERE dept_id IN (SELECT dept_id FROM members WHERE age > 50)
"""
SUBQUERY_ANTI_SQL = """
SELECT id, name, dept_id FROM members m
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = m.dept_id)
"""
VIEW_QUERY_SQL = JOIN_IMPLICIT_SQL


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    m, d = _members(spark, data_dir), _departments(spark, data_dir)
    return m.join(d, m.dept_id == d.dept_id, "inner").select(m.id, m.name, m.dept_id, d.dept_name)


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    m, d = _members(spark, data_dir), _departments(spark, data_dir)
    return m.join(d, m.dept_id == d.dept_id, "left").select(m.id, m.name, m.dept_id, d.dept_name)


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    m, d = _members(spark, data_dir), _departments(spark, data_dir)
    return m.join(d, m.dept_id == d.dept_id, "right").select(m.id, m.name, d.dept_id, d.dept_name)


def join_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma join matched in WHERE; Catalyst turns it into an equi-join."""
    v = _views(spark, data_dir, "members", "departments")
    return spark.sql(
        f"""
        SELECT m.id, m.name, d.dept_name, d.city
        FROM {v['members']} m, {v['departments']} d
        WHERE m.dept_id = d.dept_id
        """
    )


def subquery_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """``IN`` subquery, planned as a left semi join."""
    v = _views(spark, data_dir, "members", "departments")
    return spark.sql(
        f"""
        SELECT dept_id, dept_name FROM {v['departments']}
        WHERE dept_id IN (SELECT dept_id FROM {v['members']} WHERE age > 50)
        """
    )


def subquery_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """``NOT EXISTS`` subquery, planned as a left anti join (NULL keys kept)."""
    v = _views(spark, data_dir, "members", "departments")
    return spark.sql(
        f"""
        SELECT id, name, dept_id FROM {v['members']} m
        WHERE NOT EXISTS (SELECT 1 FROM {v['departments']} d WHERE d.dept_id = m.dept_id)
        """
    )


# ---------------------------------------------------------------------------
# Star and snowflake aggregations

STAR_JOIN_SQL = """
SELECT p.p_brand, s.s_nationkey, count(*) AS lines, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey JOIN supplier s ON l.l_suppkey = s.s_suppkey
GROUP BY 1, 2
"""

SNOWFLAKE_JOIN_SQL = """
SELECT r.r_name, count(*) AS orders, sum(o.o_totalprice) AS total_price
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per (brand, supplier nation).

    Lines meet the dimensions first: few lines share a part and a supplier, while
    brands and nations are few, so that each task sends on a handful of sums.
    """
    li = read_table(spark, data_dir, "lineitem").select("l_partkey", "l_suppkey", "l_extendedprice", "l_discount")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_brand")
    supp = read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    j = li.join(part, li.l_partkey == part.p_partkey).join(supp, li.l_suppkey == supp.s_suppkey)
    return j.groupBy("p_brand", "s_nationkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
    )


def snowflake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and total price per region through customer and nation."""
    o = read_table(spark, data_dir, "orders").select("o_custkey", "o_totalprice")
    c = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    n = read_table(spark, data_dir, "nation").select("n_nationkey", "n_regionkey")
    r = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    per_cust = o.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("o_totalprice").alias("_p"), F.count("o_totalprice").alias("_pn")
    )
    j = (
        per_cust.join(c, per_cust.o_custkey == c.c_custkey)
        .join(n, c.c_nationkey == n.n_nationkey)
        .join(r, n.n_regionkey == r.r_regionkey)
    )
    return j.groupBy("r_name").agg(
        F.sum("_n").alias("orders"), F.when(F.sum("_pn") > 0, F.sum("_p")).alias("total_price")
    )


# ---------------------------------------------------------------------------
# Scalar functions

FN_MATH_SQL = """
SELECT id, CAST(round(salary, 1) AS DECIMAL(12,2)) AS round_1, CAST(round(salary, -2) AS DECIMAL(12,2)) AS round_m2,
  CAST(ceil(salary) AS BIGINT) AS ceil_s, CAST(floor(salary) AS BIGINT) AS floor_s FROM members
"""

FN_STRING_SQL = """
SELECT id, lower(name) AS lower_n, upper(name) AS upper_n, CAST(length(name) AS INTEGER) AS len_n,
  name || '/' || gender AS concat_n, substr(name, 1, 3) AS sub_n, trim(name, ' ') AS trim_n,
  lpad(name, 8, '*') AS lpad_n, rpad(name, 8, '*') AS rpad_n FROM members
"""

FN_CAST_SQL = """
SELECT id, CAST(age AS VARCHAR) AS age_text, CAST(trunc(salary) AS INTEGER) AS salary_int,
  strftime(hire_date, '%Y-%m-%d') AS hire_text, TRY_CAST(gender AS INTEGER) AS gender_num FROM members
"""

FN_DATE_SQL = """
SELECT id, CAST(year(hire_date) AS INTEGER) AS y, CAST(month(hire_date) AS INTEGER) AS m,
  CAST(day(hire_date) AS INTEGER) AS d, CAST(weekofyear(hire_date) AS INTEGER) AS week,
  CAST((updated_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS upd_date,
  CAST(date_diff('day', hire_date, CAST((updated_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)) AS INTEGER) AS days_since,
  CAST(hire_date + INTERVAL 90 DAY AS DATE) AS plus_90, CAST(hire_date - INTERVAL 30 DAY AS DATE) AS minus_30
FROM members
"""

FN_CONDITIONAL_SQL = """
SELECT id, coalesce(comm, 0) AS comm_or_zero, coalesce(info.name, name, 'unknown') AS display_name,
  CASE WHEN gender IN ('男', 'M') THEN 'male' WHEN gender IN ('女', 'F') THEN 'female' ELSE 'other' END AS gender_label
FROM members
"""


def fn_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-up rounding to 1 and -2 places, ceiling and floor, in decimal."""
    s = F.col("salary")
    return _members(spark, data_dir).select(
        "id",
        F.round(s, 1).cast("decimal(12,2)").alias("round_1"),
        F.round(s, -2).cast("decimal(12,2)").alias("round_m2"),
        F.ceil(s).cast("bigint").alias("ceil_s"),
        F.floor(s).cast("bigint").alias("floor_s"),
    )


def fn_string(spark: SparkSession, data_dir: str) -> DataFrame:
    n = F.col("name")
    return _members(spark, data_dir).select(
        "id",
        F.lower(n).alias("lower_n"),
        F.upper(n).alias("upper_n"),
        F.length(n).alias("len_n"),
        F.concat(n, F.lit("/"), F.col("gender")).alias("concat_n"),
        F.substring(n, 1, 3).alias("sub_n"),
        F.trim(n).alias("trim_n"),
        F.lpad(n, 8, "*").alias("lpad_n"),
        F.rpad(n, 8, "*").alias("rpad_n"),
    )


def fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casts that yield NULL on invalid input instead of failing the job."""
    return _members(spark, data_dir).select(
        "id",
        F.col("age").cast("string").alias("age_text"),
        F.col("salary").try_cast("int").alias("salary_int"),
        F.date_format("hire_date", "yyyy-MM-dd").alias("hire_text"),
        F.col("gender").try_cast("int").alias("gender_num"),
    )


def fn_date(spark: SparkSession, data_dir: str) -> DataFrame:
    h = F.col("hire_date")
    upd = local_day(F.col("updated_at"))
    return _members(spark, data_dir).select(
        "id",
        F.year(h).alias("y"),
        F.month(h).alias("m"),
        F.dayofmonth(h).alias("d"),
        F.weekofyear(h).alias("week"),
        upd.alias("upd_date"),
        F.datediff(upd, h).alias("days_since"),
        F.date_add(h, 90).alias("plus_90"),
        F.date_sub(h, 30).alias("minus_30"),
    )


def fn_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    g = F.col("gender")
    return _members(spark, data_dir).select(
        "id",
        F.nvl(F.col("comm"), F.lit(0)).alias("comm_or_zero"),
        F.coalesce(F.col("info.name"), F.col("name"), F.lit("unknown")).alias("display_name"),
        F.when(g.isin("男", "M"), "male").when(g.isin("女", "F"), "female").otherwise("other").alias("gender_label"),
    )


# ---------------------------------------------------------------------------
# Nested types and generators

EXPLODE_ARRAY_SQL = """
SELECT id, CAST(generate_subscripts(grade, 1) - 1 AS INTEGER) AS pos, unnest(grade) AS grade FROM members
"""
EXPLODE_MAP_SQL = """
SELECT id, unnest(map_keys(scores)) AS subject, unnest(map_values(scores)) AS score FROM members
"""
NESTED_MAP_SQL = """
SELECT id, CAST(cardinality(scores) AS INTEGER) AS n_subjects, scores['math'] AS math_score FROM members
"""
NESTED_ARRAY_SQL = """
SELECT id, CAST(len(grade) AS INTEGER) AS n_grades, grade[1] AS first_grade, grade[len(grade)] AS last_grade
FROM members
"""
NESTED_ARRAY_OF_MAPS_SQL = """
WITH t AS (SELECT id, CAST(generate_subscripts(grade_list, 1) - 1 AS INTEGER) AS term, unnest(grade_list) AS m
           FROM members)
SELECT id, term, unnest(map_keys(m)) AS subject, unnest(map_values(m)) AS score FROM t
"""
NESTED_STRUCT_SQL = """
SELECT id, info.name AS info_name, info.age AS info_age, info.sex AS info_sex FROM members
"""


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _members(spark, data_dir)
    return m.select("id", F.posexplode("grade").alias("pos", "grade"))


def explode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _members(spark, data_dir)
    return m.select("id", F.explode("scores").alias("subject", "score"))


def nested_map(spark: SparkSession, data_dir: str) -> DataFrame:
    s = F.col("scores")
    return _members(spark, data_dir).select(
        "id",
        F.when(s.isNotNull(), F.size(s)).alias("n_subjects"),
        F.try_element_at(s, F.lit("math")).alias("math_score"),
    )


def nested_array(spark: SparkSession, data_dir: str) -> DataFrame:
    g = F.col("grade")
    return _members(spark, data_dir).select(
        "id",
        F.when(g.isNotNull(), F.size(g)).alias("n_grades"),
        F.get(g, 0).alias("first_grade"),
        F.get(g, F.size(g) - 1).alias("last_grade"),
    )


def nested_array_of_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _members(spark, data_dir)
    terms = m.select("id", F.posexplode("grade_list").alias("term", "_m"))
    return terms.select("id", "term", F.explode("_m").alias("subject", "score"))


def nested_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir).select(
        "id",
        F.col("info.name").alias("info_name"),
        F.col("info.age").alias("info_age"),
        F.col("info.sex").alias("info_sex"),
    )
