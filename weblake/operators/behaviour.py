"""What users do over time: steps on the way to a purchase, returns week after week,
and the chance that they will buy soon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.actions import action_kind
from weblake.functions.weblog import local_day
from weblake.storage import stored

#: A Monday long before the first action; weeks are numbered from it.
FIRST_MONDAY = "1970-01-05"
_BITS = 62
KINDS = ["click", "search", "collect", "cart", "share", "pay"]


def funnel(actions: DataFrame) -> DataFrame:
    """Users per item who clicked it, then collected it, then paid for it.

    A step counts when it comes later than the first time its user took the step
    before.  Whether a later step exists at all follows from first and last times,
    which combine before the shuffle.  Only the first collect after a first click
    needs the collects themselves, of users who got that far.
    """
    steps = actions.where("item_id IS NOT NULL").select("user_id", "item_id", action_kind(F.col("action")).alias("kind"), "action_ts")
    of = lambda kind: F.when(F.col("kind") == kind, F.col("action_ts"))
    times = steps.where(F.col("kind").isin("click", "collect", "pay")).groupBy("user_id", "item_id").agg(
        F.min(of("click")).alias("click"), F.max(of("collect")).alias("last_collect"), F.max(of("pay")).alias("last_pay")
    )
    reached = times.where("click IS NOT NULL").select("user_id", "item_id", "click", (F.col("last_collect") > F.col("click")).alias("collected"), "last_pay")
    may_pay = reached.where("collected AND last_pay > click").select("user_id", "item_id", "click", "last_pay")
    collects = steps.where("kind = 'collect'").select("user_id", "item_id", "action_ts").distinct()
    paid = collects.join(may_pay, ["user_id", "item_id"]).where("action_ts > click").groupBy("user_id", "item_id").agg(F.min("action_ts").alias("collect"), F.max("last_pay").alias("pay"))
    per_item = reached.groupBy("item_id").agg(F.count("*").alias("clicked"), F.count_if("collected").alias("collected"))
    payers = paid.where("pay > collect").groupBy("item_id").agg(F.count("*").alias("paid"))
    return per_item.join(payers, "item_id", "left").select("item_id", "clicked", "collected", F.coalesce("paid", F.lit(0)).alias("paid"))


def retention(actions: DataFrame) -> DataFrame:
    """Users by the week in which they first appear, active in it and in later weeks.

    The weeks in which a user is active are bits of a number, one for each span of 62
    weeks.  Such numbers combine per task before the shuffle, and users with the same
    ones are counted together before they are spread over weeks.
    """
    week = F.floor(F.date_diff(local_day(F.col("action_ts")), F.lit(FIRST_MONDAY).cast("date")) / 7)
    seen = actions.select("user_id", week.alias("week"))
    spans = seen.groupBy("user_id", F.floor(F.col("week") / _BITS).alias("span")).agg(
        F.min("week").alias("first"), F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(week, {_BITS}) AS int))")).alias("weeks")
    )
    cohort = F.min("first").over(Window.partitionBy("user_id"))
    alike = spans.select("span", "weeks", cohort.alias("cohort")).groupBy("cohort", "span", "weeks").agg(F.count("*").alias("users"))
    numbers = F.filter(F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda i: F.getbit("weeks", i) == 1)
    active = alike.select("cohort", "users", "span", F.explode(numbers).alias("bit"))
    later = (F.col("span") * _BITS + F.col("bit") - F.col("cohort")).cast("int")
    return active.groupBy(F.date_add(F.lit(FIRST_MONDAY).cast("date"), (F.col("cohort") * 7).cast("int")).alias("cohort_week"), later.alias("weeks_later")).agg(F.sum("users").alias("users"))


def history(actions: DataFrame, until: Column) -> DataFrame:
    """One row of numbers per user, drawn from the actions before ``until`` alone."""
    past = actions.where(F.col("action_ts") < until).select("user_id", action_kind(F.col("action")).alias("kind"), "action_ts", F.floor((F.unix_seconds(until) - F.unix_seconds("action_ts")) / 86400).alias("days"))
    count = lambda *conditions: F.log1p(F.count_if(F.expr(" AND ".join(conditions))).cast("double"))
    numbers = [count(f"kind = '{kind}'").alias(f"{kind}_all") for kind in KINDS]
    numbers += [count(f"kind = '{kind}'", f"days < {n}").alias(f"{kind}_{n}") for kind in ("click", "collect", "pay") for n in (3, 7)]
    numbers += [count("true").alias("all"), count("days < 7").alias("all_7"), F.log1p(F.min("days").cast("double")).alias("since_last"), F.log1p(F.max("days").cast("double")).alias("since_first")]
    return past.groupBy("user_id").agg(*numbers)


def buyers(actions: DataFrame, since: Column, days: int) -> DataFrame:
    """Users who pay within ``days`` days from ``since`` on."""
    within = (F.col("action_ts") >= since) & (F.col("action_ts") < since + F.expr(f"INTERVAL {days * 24} HOURS"))
    return actions.where(within & (action_kind(F.col("action")) == "pay")).select("user_id").distinct()


def purchase_chances(actions: DataFrame, cutoff: Column, days: int = 7, periods: int = 2) -> DataFrame:
    """``user_id``, ``probability`` of paying within ``days`` days from ``cutoff`` on, and
    whether the user did (``paid``), for every user with an action before it.

    A logistic regression learns from the ``periods`` spans of the same length that end
    at the cutoff: what users had done before each of them, and whether they paid in
    it.  Nothing from the cutoff on influences the probabilities.  Where the past
    holds no buyers, or only buyers, their share is everyone's probability.
    """
    events = stored(actions.select("action_id", "user_id", "action", "action_ts").dropDuplicates(["action_id"]).drop("action_id"), "actions")

    def labelled(until: Column) -> DataFrame:
        paid = buyers(events, until, days).withColumn("paid", F.lit(1.0))
        return history(events, until).join(paid, "user_id", "left").fillna(0.0, ["paid"])

    now = labelled(cutoff)
    names = [c for c in now.columns if c not in ("user_id", "paid")]
    past = labelled(cutoff - F.expr(f"INTERVAL {days * 24} HOURS"))
    for i in range(2, periods + 1):
        past = past.unionAll(labelled(cutoff - F.expr(f"INTERVAL {i * days * 24} HOURS")))
    vectors = VectorAssembler(inputCols=names, outputCol="numbers")
    examples = stored(vectors.transform(past).select("numbers", "paid"), "examples")
    n, paying = examples.agg(F.count("*"), F.coalesce(F.sum("paid"), F.lit(0.0))).first()
    if 0 < paying < n:
        model = LogisticRegression(featuresCol="numbers", labelCol="paid", regParam=0.01, maxIter=50).fit(examples)
        scored = model.transform(vectors.transform(now)).withColumn("chance", F.get(vector_to_array("probability"), 1))
    else:
        scored = now.withColumn("chance", F.lit(paying / n if n else 0.0))
    return scored.select("user_id", F.col("chance").alias("probability"), (F.col("paid") == 1).alias("paid"))


def activity(actions: DataFrame) -> DataFrame:
    """Per user: number of ``actions`` and ``payments``, the ``top_item`` (the smallest of
    the items acted on most) and the time of the ``latest`` action.  Repeated events count once."""
    once = actions.dropDuplicates(["action_id"]).select("user_id", "item_id", "action_ts", (action_kind(F.col("action")) == "pay").alias("paid"))
    per_item = once.groupBy("user_id", "item_id").agg(F.count("*").alias("n"), F.count_if("paid").alias("paid"), F.max("action_ts").alias("latest"))
    most = F.when(F.col("item_id").isNotNull(), F.struct(-F.col("n"), "item_id"))
    return per_item.groupBy("user_id").agg(
        F.sum("n").alias("actions"), F.sum("paid").alias("payments"), F.min_by("item_id", most).alias("top_item"), F.max("latest").alias("latest")
    )


#: Counts that tell user segments apart, and the actions they count.
SEGMENT_COUNTS = {"clicks": "click", "searches": "search", "collects": "collect", "pays": "pay"}


def segments(actions: DataFrame, k: int = 5, starts: int = 4) -> DataFrame:
    """Users in ``k`` groups of similar behaviour: ``user_id``, ``segment`` from 1 on, and their counts.

    Groups are those of k-means over the logarithms of the counts, the best of some
    ``starts``.  Users with equal counts are one weighted point, which keeps training
    small, and share a segment.  With ``k`` or fewer points each is a segment.
    """
    once = actions.dropDuplicates(["action_id"]).select("user_id", action_kind(F.col("action")).alias("kind"))
    users = stored(once.groupBy("user_id").agg(*(F.count_if(F.col("kind") == kind).alias(name) for name, kind in SEGMENT_COUNTS.items())), "segment-users")
    counts = list(SEGMENT_COUNTS)
    points = users.groupBy(*counts).agg(F.count("*").alias("users"))
    few = points.select(*counts).limit(k + 1).collect()
    if len(few) <= k:
        number = F.lit(0)
        for i, point in enumerate(sorted(few), 1):
            number = F.when(F.struct(*counts) == F.struct(*(F.lit(n).alias(name) for name, n in zip(counts, point))), i).otherwise(number)
        return users.select("user_id", number.alias("segment"), *counts)
    places = lambda rows: VectorAssembler(inputCols=[f"ln_{c}" for c in counts], outputCol="place").transform(
        rows.select("*", *(F.log1p(c).alias(f"ln_{c}") for c in counts))
    )
    training = places(points).cache()
    models = [KMeans(k=k, featuresCol="place", weightCol="users", predictionCol="nearest", maxIter=100, tol=1e-6, seed=seed).fit(training) for seed in range(starts)]
    training.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(places(users)).select("user_id", (F.col("nearest") + 1).alias("segment"), *counts)
