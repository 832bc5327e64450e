"""Character language models with modified Kneser-Ney smoothing.

Every character is a symbol of its own, whatever its script, case or accent, and
every n-gram of the texts counts.  Counts and probabilities stay in Spark tables.
Tasks that read texts hold the costs of common n-grams only, of which there are
few enough; places of all others are joined with the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblake.llm.texts import in_slices, strings
from weblake.storage import work_root

ORDER = 4
#: Number of code points; before anything is counted, all are equally likely.
SYMBOLS = 0x110000
#: Most n-grams, of all models together, whose costs every task holds.
COMMON = 2_000_000
#: N-grams that a task collects before it hands on their counts.
HELD = 1_000_000
#: Most tasks that count, for each core.
TASKS_PER_CORE = 2
#: Bytes of a character in an n-gram.
WIDTH = 4
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(ORDER)], np.uint64)


@dataclass
class Grams:
    """N-grams of some texts, each of which has one line feed after it and line feeds before it."""

    codes: np.ndarray
    #: Keys of the different n-grams, their 64-bit hashes.
    keys: np.ndarray
    #: Which of them ends at each place.
    which: np.ndarray
    #: The first and the last place of each text.
    first: np.ndarray
    last: np.ndarray

    def inside(self) -> np.ndarray:
        """Whether a place belongs to a text."""
        change = np.zeros(len(self.which) + 1, np.int8)
        change[self.first], change[self.last + 1] = 1, -1
        return np.cumsum(change[:-1], dtype=np.int8) > 0

    def letters(self, kinds: np.ndarray) -> pa.Array:
        """Some of the different n-grams themselves, as the bytes of their code points."""
        place = np.zeros(len(self.keys), np.int64)
        place[self.which] = np.arange(len(self.which))
        codes = self.codes[place[kinds][:, None] + np.arange(ORDER)]
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(ORDER * WIDTH), len(kinds), [None, pa.py_buffer(codes.tobytes())]).cast(pa.binary())


def grams(texts: list[str]) -> Grams:
    gap = "\n" * (ORDER - 1)
    codes = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    places = len(codes) - ORDER + 1
    hashes = sum(codes[i : i + places] * power for i, power in enumerate(_POWERS))
    found = pa.array(hashes).dictionary_encode()
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.concatenate([[0], np.cumsum(lengths + len(gap))[:-1]]).astype(np.int64)
    return Grams(codes, found.dictionary.to_numpy().view(np.int64), found.indices.to_numpy(), first, first + lengths)


def gram_counts(docs: DataFrame) -> DataFrame:
    """``model``, ``gram``, its ``key``, ``part`` and how often it stands in the texts of that part (``n``).

    ``docs`` has ``text`` and, never null, the name of its ``model`` and the number of its ``part``.
    """
    names = ["model", "gram", "key", "part", "n"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in in_slices(batches):
            models = batch.column("model").to_numpy(zero_copy_only=False)
            parts = batch.column("part").to_numpy()
            texts = np.array(strings(batch.column("text")), object)
            for model in set(models):
                for part in set(parts[models == model]):
                    chosen = [t for t in texts[(models == model) & (parts == part)] if t]
                    if not chosen:
                        continue
                    g = grams(chosen)
                    n = np.bincount(g.which[g.inside()], minlength=len(g.keys))
                    kinds = np.flatnonzero(n)
                    columns = [pa.array([model] * len(kinds), pa.string()), g.letters(kinds), pa.array(g.keys[kinds]), pa.array(np.full(len(kinds), part)), pa.array(n[kinds])]
                    held.append(pa.table(columns, names))
                    rows += len(kinds)
            if rows > HELD:
                held = [added_up(held)]
                rows = held[0].num_rows
                if rows > HELD // 2:
                    yield from held[0].to_batches()
                    held, rows = [], 0
        if held:
            yield from added_up(held).to_batches()

    def added_up(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by(names[:4]).aggregate([("n", "sum")]).select([*names[:4], "n_sum"]).rename_columns(names)

    # Every task hands on most of the n-grams of a language once, so fewer tasks shuffle less.
    tasks = TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    counts = docs.select("model", "text", F.col("part").cast("int")).coalesce(tasks).mapInArrow(counted, "model string, gram binary, key long, part int, n long")
    return counts.groupBy(*names[:4]).agg(F.sum("n").alias("n"))


def _last(gram: str, n: int, order: int) -> Column:
    """The last ``n`` characters of n-grams of ``order``."""
    return F.substring(gram, (order - n) * WIDTH + 1, n * WIDTH)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``model``, ``gram``, ``key``, ``n`` and smoothed probability ``p`` of every row.

    ``counts`` has one row for each n-gram of a model, with ``learned``, how often it
    stands in the texts to learn from, and ``n``, how often in all texts.

    With ``p(k)`` for the probability of a character after ``k - 1`` others, ``p(k)
    = own(gram) + rest(context) * p(k - 1)``.  ``own`` is 0 for an n-gram and
    ``rest`` is 1 for a context that was not learned; ``p(0)`` is uniform.  The
    highest order takes counts as they are, the lower ones how many different
    characters came before.  Discounts are those of Chen and Goodman; where a count
    of counts is zero, the plain discount of one half is taken.  A model
    without learned texts has null for ``p``.
    """
    level, orders = counts.withColumnRenamed("learned", "times"), []
    for order in range(ORDER, 0, -1):
        kinds = [F.count_if(F.col("times") == i).alias(f"n{i}") for i in range(1, 5)]
        y = F.expr("n1 / (n1 + 2.0 * n2)")
        discounts = level.groupBy("model").agg(*kinds).select(
            "model",
            *(
                F.when((F.col(f"n{i}") > 0) & (F.col(f"n{i + 1}") > 0) & (F.col("n1") > 0), F.greatest(F.lit(0.05), i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}")))
                .otherwise(0.5).alias(f"d{i}")
                for i in (1, 2, 3)
            ),
        )
        cut = F.when(F.col("times") == 0, 0.0).when(F.col("times") == 1, F.col("d1")).when(F.col("times") == 2, F.col("d2")).otherwise(F.col("d3"))
        # At most as many rows as there are characters follow one context.
        context = Window.partitionBy("model", F.substring("gram", 1, (order - 1) * WIDTH))
        total = F.sum("times").over(context)
        rest = F.try_divide(F.sum("cut").over(context), total)
        # Discounts are one row for each model.
        orders.append(
            level.join(F.broadcast(discounts), "model").withColumn("cut", cut).select(
                *level.columns, F.coalesce(F.try_divide(F.col("times") - F.col("cut"), total), F.lit(0.0)).alias("own"),
                # Only a model without learned texts has nothing after the empty context.
                (F.coalesce(rest, F.lit(1.0)) if order > 1 else rest).alias("rest"), _last("gram", order - 1, order).alias("shorter"),
            )
        )
        if order > 1:
            level = level.groupBy("model", _last("gram", order - 1, order).alias("gram")).agg(F.count_if(F.col("times") > 0).alias("times")).checkpoint()
    p = orders.pop().select("model", "gram", (F.col("own") + F.col("rest") / SYMBOLS).alias("p"))
    while orders:
        longer = orders.pop()
        lower = p.select("model", F.col("gram").alias("shorter"), F.col("p").alias("less"))
        names = ["model", "gram"] if orders else ["model", "gram", "key", "n"]
        p = longer.join(lower, ["model", "shorter"]).select(*names, (F.col("own") + F.col("rest") * F.col("less")).alias("p"))
    return p


class Models:
    """Costs (negative log probabilities) of the n-grams of some texts: the common ones at hand, the others in a table."""

    def __init__(self, counts: DataFrame, common: int = COMMON):
        """``counts`` as for ``kneser_ney``, with every n-gram of the texts that the models serve."""
        work_root(counts.sparkSession)
        cost = F.coalesce(-F.log("p"), F.lit(float("nan")))
        self.table = kneser_ney(counts.checkpoint()).select("model", "key", "n", cost.alias("cost")).checkpoint()
        # How many n-grams have counts of each number of binary digits: at most 64 rows.
        digits = F.length(F.bin("n"))
        sizes = self.table.groupBy(digits.alias("digits")).count().orderBy(F.desc("digits")).collect()
        least = min((r["digits"] for r, total in zip(sizes, np.cumsum([r["count"] for r in sizes])) if total <= common), default=65)
        held = self.table.where(digits >= least).select("model", "key", F.col("cost").cast("float")).toArrow().sort_by("key")
        parts = {model: held.filter(pc.equal(held["model"], model)) for model in pc.unique(held["model"]).to_pylist()}
        self.common = counts.sparkSession.sparkContext.broadcast({model: (rows["key"].to_numpy(), rows["cost"].to_numpy()) for model, rows in parts.items()})

    def perplexities(self, scored: DataFrame) -> DataFrame:
        """``scored`` with ``perplexity`` per character instead of ``cost`` and ``others``, which ``costs`` gives.

        It needs ``model``, ``chars`` and a ``row`` that tells its rows apart.  Empty
        texts and models without learned texts have null.
        """
        others = scored.select("row", "model", F.explode("others").alias("key")).join(self.table, ["model", "key"]).groupBy("row").agg(F.sum("cost").alias("more"))
        mean = (F.col("cost") + F.coalesce("more", F.lit(0.0))) / (F.col("chars") + 1)
        perplexity = F.when((F.col("chars") > 0) & ~F.isnan(mean), F.exp(mean))
        return scored.join(others, "row", "left").withColumn("perplexity", perplexity).drop("row", "cost", "others", "more")


@lru_cache(maxsize=1)
def _in_worker(common: Broadcast) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    return common.value


def costs(batch: pa.RecordBatch, shared: Broadcast) -> tuple[pa.Array, pa.Array]:
    """Cost of the common n-grams of each text, and the keys of its other ones, as often as they stand there."""
    common, models = _in_worker(shared), batch.column("model").to_numpy(zero_copy_only=False)
    texts = np.array(strings(batch.column("text")), object)
    total, others = np.zeros(len(texts)), [None] * len(texts)
    for model in set(models):
        at = np.flatnonzero((models == model) & (texts != ""))
        if not len(at):
            continue
        g = grams(texts[at].tolist())
        keys, values = common.get(model, (np.zeros(0, np.int64), np.zeros(0, np.float32)))
        place = np.searchsorted(keys, g.keys)
        known = np.append(keys, 0)[place] == g.keys
        known &= place < len(keys)
        upto = np.concatenate([[0.0], np.cumsum(np.where(known, np.append(values, 0)[place], 0)[g.which], dtype=np.float64)])
        total[at] = upto[g.last + 1] - upto[g.first]
        unknown = np.flatnonzero(~known[g.which])
        for i, a, b in zip(at, np.searchsorted(unknown, g.first), np.searchsorted(unknown, g.last + 1)):
            if a < b:
                others[i] = g.keys[g.which[unknown[a:b]]]
    return pa.array(total), pa.array(others, pa.list_(pa.int64()))
