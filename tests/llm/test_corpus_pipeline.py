"""The whole pipeline over the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline as P


def test_stages_and_result(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    size = docs.count()
    for name, stage in P.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        docs = out.checkpoint()
        assert 0.4 * size < docs.count() <= size, name
        size = docs.count()
    assert P.encode(spark, docs, sf001).count() == size


def test_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    # Names that the stages use themselves, a repeated row, and rows without id or text.
    clashing = docs.drop("n_chars").select("*", *(F.lit(i).alias(name) for i, name in enumerate(["runs", "row", "d", "k", "_kept", "_found", "kept", "node"])))
    first = clashing.orderBy("doc_id").limit(1)
    some = clashing.where("doc_id < 150")
    some = some.unionAll(first).unionAll(first.withColumn("doc_id", F.lit(None).cast("long"))).unionAll(first.withColumn("doc_id", F.lit(9999)).withColumn("text", F.lit(None).cast("string")))
    for rows in (some.checkpoint(), clashing.limit(0)):
        for name, stage in P.STAGES[:-1]:
            out = stage(spark, rows, odd_dir)
            assert out.columns == clashing.columns, name
            rows = out.checkpoint()
        if not rows.isEmpty():
            assert rows.where("doc_id = 9999").count() == 1 and rows.count() > 50
        assert P.encode(spark, rows, odd_dir).count() == rows.count()
