"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function orders all shingles; a document's sketch is the smallest few of
its own.  Lists of the documents that retain a value bring similar ones together.
What two sketches have in common among the smallest values of both estimates the
similarity, and documents that may be similar form loose groups.  Within these,
links are confirmed on the full sets.

Three things keep the work bounded where many documents share text.  Documents
with equal sets are one from the start.  A document is listed only under its
rarest retained values, as many as a similar document must share one of.  And
groups are compared in pieces and give back one link less than they have members,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.llm.graph import link_within, number_lists
from weblake.llm.texts import in_slices
from weblake.llm.words import mix, windows, word_hashes
from weblake.operators.links import components
from weblake.plans.common import read_table
from weblake.storage import work_root

SHINGLE = 5
#: Documents are linked from this many hundredths of similarity on.
SIMILAR = 75
#: Values in a sketch.
RETAINED = 64
#: Share of the joint sketch that two linked documents have in common, but for one pair in 100 million.
COMMON = 0.42
#: Sketch values and shingles that a task compares with each other, times two.
MOST_SKETCHED, MOST_SHINGLES = 64 * 4000, 2_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted different shingle hashes of each text; a text of fewer than five words is one shingle."""
    words, first = word_hashes(texts, lower=True)
    hashes, at = windows(words, first, SHINGLE)
    edges = np.searchsorted(at, first)
    for a, b, w, v in zip(edges[:-1].tolist(), edges[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
        if b > a:
            yield np.unique(hashes[a:b])
        else:
            short = np.uint64(v - w)
            for h in words[w:v]:
                short = mix(np.array([short ^ h]))[0]
            yield np.array([short] if v > w else [], np.uint64)


def _node(values: np.ndarray) -> int:
    """Number of a set: equal for equal sets."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))]))[0].astype(np.int64))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size ``n_shingles``, set number ``node``, retained values ``sketch`` and their upper halves ``profile``."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, size=2 << 20):
            sets = list(shingle_sets(batch.column("text")))
            low = [s[:RETAINED] for s in sets]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([s.astype(np.int64) for s in low], pa.list_(pa.int64())),
                    pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in low], pa.binary()),
                ],
                ["doc_id", "n_shingles", "node", "sketch", "profile"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id long, n_shingles long, node long, sketch array<long>, profile binary")


def full_sets(docs: DataFrame) -> DataFrame:
    """``node`` and all shingles ``shingles`` of rows with ``text`` and the set number ``wanted``; a row with another set is left out."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, size=2 << 20):
            wanted = batch.column("wanted").to_pylist()
            sets = list(shingle_sets(batch.column("text")))
            right = [i for i, s in enumerate(sets) if len(s) and _node(s) == wanted[i]]
            yield pa.record_batch(
                [
                    batch.column("root").take(pa.array(right, pa.int64())),
                    pa.array([wanted[i] for i in right], pa.int64()),
                    pa.array([sets[i].tobytes() for i in right], pa.binary()),
                ],
                ["root", "node", "shingles"],
            )

    return docs.select("root", "wanted", "text").mapInArrow(made, "root long, node long, shingles binary")


def possibly_similar(group: pa.Table) -> np.ndarray:
    """First member of each set of rows whose sketches chain them together."""
    flat, starts = number_lists(group.column("profile"), np.uint32)
    size = np.diff(starts)
    table = np.full((len(size), RETAINED), 0xFFFFFFFF, np.uint32)
    table[np.arange(RETAINED) < size[:, None]] = flat
    label, left = np.full(len(size), -1), np.arange(len(size))
    while len(left):
        root, left = left[0], left[1:]
        label[root], queue = root, [root]
        while queue and len(left):
            own = table[p := queue.pop(), : size[p]]
            other = table[left]
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            same = (own[at] == other) & (np.arange(RETAINED) < size[left, None])
            upto = np.cumsum(same, axis=1)
            rank = np.arange(1, RETAINED + 1) + at + 1 - upto  # in the joint sketch
            joint = np.minimum(RETAINED, size[p] + size[left] - upto[:, -1])
            hit = (same & (rank <= RETAINED)).sum(axis=1) >= COMMON * joint
            label[left[hit]] = root
            queue += left[hit].tolist()
            left = left[~hit]
    return label


def surely_similar(group: pa.Table) -> np.ndarray:
    """First member of each set of rows that links of full sets chain together."""
    flat, starts = number_lists(group.column("shingles"), np.uint64)
    size = np.diff(starts)
    values, ids = np.unique(flat, return_inverse=True)
    marked = np.zeros(len(values), bool)
    label, left = np.full(len(size), -1), np.ones(len(size), bool)
    open_ids, owner = ids, np.repeat(np.arange(len(size)), size)
    for root in range(len(size)):
        if not left[root]:
            continue
        label[root], left[root], queue = root, False, [root]
        while queue and left.any():
            own = ids[starts[p := queue.pop()] : starts[p + 1]]
            marked[own] = True
            common = np.bincount(owner[marked[open_ids]], minlength=len(size))
            marked[own] = False
            hit = left & (100 * common >= SIMILAR * (size[p] + size - common))
            if hit.any():
                label[hit] = root
                left &= ~hit
                queue += np.flatnonzero(hit).tolist()
                still = left[owner]
                open_ids, owner = open_ids[still], owner[still]
    return label


def candidate_lists(sets: DataFrame) -> DataFrame:
    """``value`` and ``node`` for the rarest retained values of each set that others have too.

    Two similar sets share at least ``COMMON`` of their sketches.  If each leaves
    out one value less than that, in one order for all, they still share a listed
    one.  The most frequent are left out, so text that very many documents share
    seldom forms a list.
    """
    retained = sets.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = retained.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (
        retained.join(shared, "value")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"))
        .withColumn("listed", F.size("values") - F.ceil(F.lit(COMMON) * F.col("size")).cast("int") + 1)
        .where("listed > 0")
    )
    lists = ordered.select("node", F.explode(F.slice("values", F.lit(1), F.col("listed"))["value"]).alias("value")).checkpoint()
    # Lists of the same members lead to the same comparisons.
    members = lists.groupBy("value").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("who"))
    return lists.join(members.where("n > 1").groupBy("n", "who").agg(F.min("value").alias("value")).select("value"), "value")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Words are lower-cased (A to Z) and parted by ASCII white space.  Documents
    whose sets of five-word shingles have a similarity of 0.75 or more are linked;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    document with that id.  A text without words has an empty set, is linked with
    nothing and is kept.  Repeated rows give repeated results, rows with one id but
    different texts are linked by their texts.  Null ids count as no id: such a row
    is kept only if all in its component are without one.  Columns other than
    ``doc_id`` and ``text`` are left aside.
    """
    work_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    rows = sketches(docs).checkpoint()
    sets = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("profile").alias("profile"))
    listed = candidate_lists(sets).join(sets.select("node", "profile"), "node")
    loose = components(link_within(listed, "value", F.lit(RETAINED), MOST_SKETCHED, possibly_similar))
    loose = loose.unionAll(loose.select(F.col("root").alias("node"), "root").distinct())
    wanted = loose.join(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "node").withColumnRenamed("node", "wanted")
    texts = docs.join(wanted.select("doc_id", "wanted", "root"), docs["doc_id"].eqNullSafe(wanted["doc_id"]))
    full = full_sets(texts).checkpoint()
    linked = components(link_within(full, "root", F.length("shingles") / 8, MOST_SHINGLES, surely_similar))
    linked = linked.unionAll(linked.select(F.col("root").alias("node"), "root").distinct())
    ids = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("own")).join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = ids.groupBy("root").agg(F.min("own").alias("component_id"))
    found = ids.join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
