"""Hard negatives for training embeddings: rows of another label that score almost as
high against an anchor as its positives do.

Anchors and rows meet in blocks of bounded size.  In a block, anchors are put into
clusters by direction.  Each cluster sorts the rows once by the highest score that any
vector within its angle could reach with them.  Every member then walks that list and
stops when no later row can enter its result, which the bound certifies.  Results
therefore equal those of a full search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblake.llm.texts import stored

#: Rows and searches that one task holds.
ROWS, SEARCHES = 1 << 16, 1 << 14
#: Rows of a list that are scored at a time.
STEP = 1 << 11
#: Rounds of clustering; more make lists tighter, never results different.
ROUNDS = 3
SCALE = 256


@dataclass
class Searches:
    """What to find for each vector: rows of its own label or of others, that score at most
    ``high`` and, in hundredths of it, at least ``low``."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    high: np.ndarray
    low: int
    same: bool

    def __getitem__(self, at: np.ndarray) -> Searches:
        return Searches(self.vectors[at], self.ids[at], self.labels[at], self.high[at], self.low, self.same)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-12)[:, None], lengths


def _clusters(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A centre for about every 64 directions, and the nearest centre of each."""
    centres = units[:: max(1, min(64, len(units)))]
    for _ in range(ROUNDS):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        centres = _unit(sums)[0]
    return centres, np.argmax(units @ centres.T, axis=1)


def nearest(searches: Searches, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` fitting rows of each search, by falling score and then rising id:
    number of the search, number of the row, and score.  A search never finds its own id."""
    units, lengths = _unit(vectors)
    members, sizes = _unit(searches.vectors)
    centres, own = _clusters(members)
    place = np.empty(len(ids), np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    out = []
    for c in np.unique(own):
        inside = np.flatnonzero(own == c)
        angle = lambda cosine: np.arccos(np.clip(cosine, -1, 1))
        width = angle(members[inside] @ centres[c])[sizes[inside] > 0].max(initial=0.0)
        # The slack outweighs rounding in the angles.
        bound = lengths * np.minimum(np.cos(np.maximum(angle(units @ centres[c]) - width, 0)) + 1e-6, 1)
        order = np.argsort(-bound, kind="stable")
        best = np.full((len(inside), k), -np.inf)  # scores found so far, the lowest first
        rows = np.full((len(inside), k), -1)
        live = np.arange(len(inside))
        for a in range(0, len(order), STEP):
            reach = bound[order[a]] * sizes[inside[live]] + 1e-3
            walking = searches[inside[live]]
            live = live[(reach >= best[live, 0]) & ((walking.low == 0) | (100 * reach >= walking.low * walking.high))]
            if not len(live):
                break
            some, part = searches[inside[live]], order[a : a + STEP]
            scores = some.vectors @ vectors[part].T
            fits = (scores >= best[live, :1]) & (scores <= some.high[:, None]) & ((some.labels[:, None] == labels[part]) == some.same)
            if some.low:
                fits &= 100 * scores >= some.low * some.high[:, None]
            who, which = np.nonzero(fits)
            found = part[which]
            other = ids[found] != some.ids[who]
            who, found, score = live[who[other]], found[other], scores[who[other], which[other]]
            # What was found before and now, in order within each search; its first k stay.
            before, slot = np.nonzero(rows[live] >= 0)
            who, found, score = np.concatenate([who, live[before]]), np.concatenate([found, rows[live][before, slot]]), np.concatenate([score, best[live][before, slot]])
            sort = np.lexsort([place[found], -score, who])
            who, found, score = who[sort], found[sort], score[sort]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            top = rank < k
            best[live], rows[live] = -np.inf, -1
            best[who[top], k - 1 - rank[top]] = score[top]
            rows[who[top], k - 1 - rank[top]] = found[top]
        who, slot = np.nonzero(rows >= 0)
        out.append((inside[who], rows[who, slot], best[who, slot]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size in whole steps of ``1 / SCALE``, as exact integers in floating point."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(column), len(values) // len(column))


def search(rows: DataFrame, wanted: DataFrame, k: int, same_label: bool, low: int = 0) -> DataFrame:
    """``search_id``, ``vec_id`` and ``score`` of the first ``k`` rows for each row of ``wanted``.

    ``rows`` has ``vec_id``, ``vector`` and ``label``; ``wanted`` also has ``search_id``
    and ``high``, the highest score allowed.  Only vectors of one length meet.
    """
    # Both are cut into blocks of bounded size, and every block of one meets every block of the other.
    parts = [max(1, -(-side.count() // most)) for side, most in ((rows, ROWS), (wanted, SEARCHES))]
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = wanted.select("*", F.size("vector").alias("size"), part("search_id", parts[1]).alias("own"), every(parts[0]).alias("other"))
    right = rows.select("*", F.size("vector").alias("size"), part("vec_id", parts[0]).alias("other"), every(parts[1]).alias("own"))

    def meet(these: pa.Table, those: pa.Table) -> pa.Table:
        names, kinds = ["search_id", "vec_id", "score"], [pa.int64(), pa.int64(), pa.int64()]
        if not len(these) or not len(those):
            return pa.table([pa.array([], t) for t in kinds], names)
        ids, labels = (those.column(c).to_numpy() for c in ("vec_id", "label"))
        searches = Searches(_matrix(these.column("vector")), *(these.column(c).to_numpy() for c in ("vec_id", "label", "high")), low, same_label)
        who, found, score = nearest(searches, _matrix(those.column("vector")), ids, labels, k)
        return pa.table([pa.array(these.column("search_id").to_numpy()[who]), pa.array(ids[found]), pa.array(score.astype(np.int64))], names)

    keys = ["size", "own", "other"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "search_id long, vec_id long, score long")
    order = Window.partitionBy("search_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` has the ``vec_id`` of
    those rows to find negatives for.  An anchor's positives are the rows of its label
    with the highest scores.  The negatives of each are the highest-scoring rows of other
    labels that score at least ``low`` hundredths of the positive and no more than it.

    A score is the inner product in whole steps of 1/256 for each component; of equal
    ones the smaller ``vec_id`` comes first.  Rows with a null id, label or vector, and
    vectors with a null or non-finite component, take no part.  Where repeated rows share
    an id, none is a partner of another.  An anchor without positives, or a positive
    without negatives, gives no row, and so does an empty table.  Other columns are left aside.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = stored(usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.col("label").cast("long").alias("label")), "vectors")
    chosen = stored(usable.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").dropDuplicates(["vec_id"]), "anchors")

    wanted = chosen.select("*", F.col("vec_id").alias("search_id"), F.lit(float("inf")).alias("high"))
    pairs = search(usable, wanted, positives, same_label=True).select(
        F.col("search_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("search_id") * positives + F.col("rank") - 1).alias("pair"),
    )
    pairs = stored(pairs, "positives")
    wanted = pairs.where("positive_score >= 0").join(chosen.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
    wanted = wanted.select(F.col("anchor_id").alias("vec_id"), "vector", "label", F.col("pair").alias("search_id"), F.col("positive_score").cast("double").alias("high"))
    found = search(usable, wanted, negatives, same_label=False, low=low)
    found = found.select(F.col("search_id").alias("pair"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(found, "pair").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
