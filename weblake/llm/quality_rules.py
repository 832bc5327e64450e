"""Rules that reject junk text: too short, too repetitive, or oddly predictable or unpredictable.

Perplexity comes from character models of each language, which learn from all
its documents but those full of symbols; either half is judged by the model of
the other.  A
language's documents must stay between a lower and an upper limit, set by the
quartiles of all its documents; short texts, whose perplexity varies more, have
more room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.llm.char_model import Models, costs, gram_counts
from weblake.llm.texts import fold_of, in_slices, strings, utf8
from weblake.llm.words import WHITE, mix, windows, word_hashes
from weblake.plans.common import read_table
from weblake.storage import work_root

MIN_WORDS = 50
#: Limits of log perplexity: so many times the width of the middle half beyond its edges.
REACH = 1.5
#: Room for short texts: so many more widths, divided by the root of the number of characters.
SHORT_REACH = 20.0
NO_LANGUAGE = ""
SYMBOLS = "#*$%&|<>"
#: Models learn from texts with at most this share of symbols.
CLEAN = 0.02
_SYMBOLS = np.isin(np.arange(256), list(SYMBOLS.encode()))
_WHITE_TEXT = " \t\n\v\f\r"


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts that the rules rest on, for each text."""
    body, starts = utf8(texts)
    words, first = word_hashes(texts)
    inside = ~WHITE[body] & ((body & 0xC0) != 0x80)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    hashes, at = windows(words, first, 3)
    _, which, times = np.unique(mix(hashes + mix(doc[at])), return_inverse=True, return_counts=True)
    repeated, covered = at[times[which] > 1], np.zeros(len(words), bool)
    for i in range(3):
        covered[repeated + i] = True
    lines = [[x for x in t.split("\n") if x.strip(_WHITE_TEXT)] for t in strings(texts)]
    return {
        "n_words": np.diff(first),
        "word_chars": total(inside),
        "n_symbols": total(_SYMBOLS[body]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(covered)])[first]),
    }


_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _model_of(half: Column, lang: str) -> Column:
    return F.concat(half.cast("string"), F.lit(" "), lang).alias("model")


def of_other_half(counts: DataFrame) -> DataFrame:
    """Two models for each one of ``counts``: texts of either half are judged by what the other half teaches.

    Were a text to teach its own model, n-grams that only it has would look likely.
    """
    learned = [F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)) for part in (1, 2)]
    halves = F.array(F.struct(F.lit(1).alias("half"), learned[1].alias("learned")), F.struct(F.lit(2).alias("half"), learned[0].alias("learned")))
    both = counts.groupBy("model", "gram", "key").agg(F.sum("n").alias("n"), halves.alias("halves")).withColumn("to", F.explode("halves"))
    return both.select(_model_of(F.col("to.half"), "model"), "gram", "key", "n", "to.learned")


def judge_by_rules(docs: DataFrame, min_words: int = MIN_WORDS, reach: float = REACH) -> DataFrame:
    """Statistics, perplexity and verdict of every row.

    ``base_failed`` is true with under ``min_words`` words or with more than half
    of the words in three-word runs that the text repeats.  ``kept`` is false
    then, and else tells whether ``perplexity`` lies within the limits of the
    document's language; where no other document has that language, it is true.  A null text counts as empty, documents without a
    language form one of their own.  Repeated rows give repeated results; columns
    other than ``doc_id``, ``lang`` and ``text`` are left aside.
    """
    work_root(docs.sparkSession)
    half = F.coalesce(fold_of(F.col("doc_id"), 2), F.lit(0)) + 1
    docs = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text", half.alias("half"))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    part = F.when(symbols <= CLEAN * F.length("text"), F.col("half")).otherwise(0).alias("part")
    models = Models(of_other_half(gram_counts(docs.select(F.col("lang").alias("model"), "text", part))))
    common = models.common

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, size=2 << 20):
            statistics = text_statistics(batch.column("text"))
            chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64())
            columns = [*(batch.column(c) for c in ("row", "doc_id", "lang", "model")), *(pa.array(statistics[k], pa.int64()) for k in _STATISTICS), chars, *costs(batch, common)]
            yield pa.record_batch(columns, ["row", "doc_id", "lang", "model", *_STATISTICS, "chars", "cost", "others"])

    schema = "row long, doc_id long, lang string, model string, " + ", ".join(f"{k} long" for k in _STATISTICS) + ", chars long, cost double, others array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", _model_of(F.col("half"), "lang"), "text")
    judged = models.perplexities(rows.mapInArrow(scored, schema).checkpoint())
    judged = judged.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    quarter = F.percentile_approx(F.log("perplexity"), [0.25, 0.75], 10_000)
    limits = judged.where("NOT base_failed").groupBy("lang").agg(quarter.alias("q")).select("lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    width = (F.col("high") - F.col("low")) * (reach + SHORT_REACH / F.sqrt(F.greatest("word_chars", F.lit(1))))
    within = F.log("perplexity").between(F.col("low") - width, F.col("high") + width)
    return judged.join(limits, "lang", "left").select(
        "doc_id", *_STATISTICS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"), "perplexity"
    )


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_by_rules(read_table(spark, data_dir, "documents"))
