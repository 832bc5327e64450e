"""Quality by likeness to trusted text.

A character model of each language is trained on documents labelled as good.
The counts of each order are joined with those of their contexts across the
cluster to give smoothed probabilities.  A document is kept while its perplexity
stays below a limit that its language's trusted documents set.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.llm.char_model import Models, costs, gram_counts
from weblake.llm.texts import in_slices
from weblake.plans.common import read_table
from weblake.storage import work_root

#: Share of the trusted documents of a language that lie below its limit, before the slack.
QUANTILE = 0.99
#: The limit is so many times the quantile.
SLACK = 1.25
NO_LANGUAGE = ""
#: Slots that ids are hashed into; every task holds two bits for each, 16 MB in all.
SLOTS = 1 << 26


def told_apart(docs: DataFrame, trusted_ids: DataFrame, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``part``, 1 for those whose ids are among ``trusted_ids`` and 0 for others, as two tables.

    Texts are much longer than ids, so ids are joined first and hashed into slots.
    Where all documents of a slot are trusted, or none is, their texts stay where they
    are read: the first table.  Only texts of slots with both kinds are joined by id.
    """
    ids = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    kinds = docs.select("doc_id").join(ids, "doc_id", "left").groupBy(bucket.alias("bucket")).agg(
        F.bitmap_construct_agg(F.when(F.col("trusted"), bit)).alias("good"), F.bitmap_construct_agg(F.when(F.col("trusted").isNull(), bit)).alias("other")
    ).checkpoint()

    def has(bitmap: str) -> Column:
        byte = F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (bit % 8).cast("int")) == 1

    part = F.when(~has("other"), 1).when(~has("good"), 0)
    placed = docs.withColumn("bucket", bucket).join(F.broadcast(kinds), "bucket").select(*docs.columns, part.alias("part"))
    # Ids grow with the labels. Shuffled from the start, these texts cost the same at every size.
    unsure = placed.where("part IS NULL").drop("part").join(ids.hint("merge"), "doc_id", "left")
    return placed.where("part IS NOT NULL"), unsure.select(*docs.columns, F.col("trusted").isNotNull().cast("int").alias("part"))


def score_texts(docs: DataFrame, models: Models) -> DataFrame:
    """``doc_id``, ``lang``, number of characters and ``perplexity``; null for empty texts and languages without a model."""
    common = models.common

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = [*(batch.column(c) for c in ("row", "doc_id", "model")), pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64()), *costs(batch, common)]
            yield pa.record_batch(columns, ["row", "doc_id", "model", "chars", "cost", "others"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("lang").alias("model"), "text")
    return models.perplexities(rows.mapInArrow(scored, "row long, doc_id long, model string, chars long, cost double, others array<long>").checkpoint()).withColumnRenamed("model", "lang")


def judge_by_trusted_text(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, slack: float = SLACK) -> DataFrame:
    """``doc_id``, ``perplexity``, its language's ``limit`` and ``kept`` of every row.

    ``trusted_ids`` has the ``doc_id`` of trusted documents.  Documents without a
    language form one of their own.  An empty or null text has no perplexity and
    is not kept; one in a language without trusted text has none either, but is
    kept.  Repeated rows give repeated results; other columns are left aside.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    trusted_ids = trusted_ids.select("doc_id").distinct()
    known, unsure = (gram_counts(part.select(F.col("lang").alias("model"), "text", "part")) for part in told_apart(docs, trusted_ids))
    counts = known.unionAll(unsure)
    learned = F.sum(F.col("n") * F.col("part")).alias("learned")
    scored = score_texts(docs, Models(counts.groupBy("model", "gram", "key").agg(F.sum("n").alias("n"), learned)))
    limits = scored.join(trusted_ids, "doc_id", "left_semi").groupBy("lang").agg((F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("limit"))
    allowance = F.exp(2 / F.sqrt("chars"))  # the perplexity of short texts varies more
    kept = F.coalesce(F.col("perplexity") <= F.col("limit") * allowance, F.col("chars") > 0)
    # One row for each language, as many as there are models in every task.
    return scored.join(F.broadcast(limits), "lang", "left").select("doc_id", "perplexity", "limit", kept.alias("kept"))


def documents_like_trusted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_by_trusted_text(read_table(spark, data_dir, "documents"), good)
