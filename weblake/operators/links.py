"""Rows tied together by links: connected groups, and everything above a node of a hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblake.storage import work_root


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node ``root`` of every ``node`` in ``edges`` of columns ``a`` and ``b``.

    Alternates two steps until nothing changes: larger neighbours of a node move
    to its smallest neighbour, then smaller ones do.  Every step is a grouped
    minimum and a join, so that no component has to fit into one task.  Nodes
    without an edge to another one are left out.
    """
    work_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        moved = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        rest = moved.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = rest.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def ancestors(tree: DataFrame, node: str, parent: str) -> DataFrame:
    """Every ``node`` with itself and each node ``above`` it, once each, also where parents form a circle.

    Known ways are joined with each other, so that their length doubles with every
    round.  A parent that is no node leads nowhere.
    """
    work_root(tree.sparkSession)
    nodes = tree.select(F.col(node).alias("node")).where("node IS NOT NULL").distinct()
    up = tree.select(F.col(node).alias("node"), F.col(parent).alias("above")).join(nodes.select(F.col("node").alias("above")), "above", "left_semi")
    known = nodes.select("node", F.col("node").alias("above")).unionByName(up.where("node IS NOT NULL")).distinct().checkpoint()
    size = known.count()
    while True:
        further = known.select(F.col("node").alias("above"), F.col("above").alias("top"))
        known = known.join(further, "above").select("node", F.col("top").alias("above")).distinct().checkpoint()
        before, size = size, known.count()
        if size == before:
            return known
