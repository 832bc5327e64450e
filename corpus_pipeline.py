"""Cleaning of a text corpus for training, from raw documents to piece ids.

Each stage is a function of the session, the documents that the stage before has
kept, and the folder of tables.  ``run`` writes what a stage returns to the shared
work folder and reads it again, so that a lost executor costs no more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.llm.decontaminate import without_items
from weblake.llm.near_duplicates import near_duplicates
from weblake.llm.pieces import default_model, read_pieces
from weblake.llm.repeated_passages import without_repeats
from weblake.llm.subwords import encode_documents
from weblake.llm.toxicity import labelled_sample, train_model, without_toxic
from weblake.plans.common import read_table
from weblake.storage import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose worst window scores below one half."""
    return without_toxic(docs, train_model(*labelled_sample(docs, read_table(spark, data_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; whole repeated rows count once."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.alias("d").join(kept.alias("k"), F.expr("d.doc_id <=> k.doc_id"), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that stand in an earlier one."""
    left = without_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they give back its text."""
    return encode_documents(docs, read_pieces(default_model()), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
