"""Languages of a text, and how much of it each one has.

Each language is a distribution of letter trigrams, counted over all labelled
documents.  A text is taken as words that each come from one of several
languages.  Expectation-maximisation fits the languages' shares; a language is
added to the set as long as it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.llm.texts import characters, fold_of, in_slices, strings
from weblake.plans.common import read_table

#: Trigrams are hashed into so many buckets; a language's model has one number for each.
BUCKETS = 1 << 16
ROUNDS = 10
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    lower = [(c.lower() if len(c.lower()) == 1 else c) if c.isalpha() else "\0" for c in map(chr, range(0x110000))]
    return np.array([ord(c) for c in lower], np.uint32)


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around every letter, where each word begins among them, and each text's first word (one more entry than texts)."""
    codes, starts = characters(texts)
    c = np.concatenate([[np.uint32(0)], _letters()[codes], [np.uint32(0)]]).astype(np.uint32)
    h = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA6B) + c[2:] * np.uint32(0xC2B2AE35)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    letter = c[1:-1] > 0
    begins = letter & (c[:-2] == 0)
    before = np.concatenate([[0], np.cumsum(begins)])
    return (h >> np.uint32(16))[letter], np.flatnonzero(begins[letter]), before[starts]


def trigram_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and count ``n`` over all texts with a language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in in_slices(batches):
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            texts = np.array(strings(batch.column("text")), object)
            for lang in set(langs):
                buckets, _, _ = letter_trigrams(texts[langs == lang].tolist())
                counts[lang] = counts.get(lang, 0) + np.bincount(buckets, minlength=BUCKETS)
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at], pa.int64())], ["lang", "bucket", "n"])

    parts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(counted, "lang string, bucket int, n long")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def language_models(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each bucket in each.

    As large as the number of languages times ``BUCKETS``, whatever the corpus.
    """
    rows = counts.toPandas()
    langs = sorted(rows["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.1)
    table[rows["bucket"], np.searchsorted(langs, rows["lang"])] += rows["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixtures(words: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Share of each language in each text.

    ``words`` has the log-likelihood of every word in every language, ``first``
    the number of each text's first word; every text has a word.  ``penalty``
    times the logarithm of one more than the number of words is what a further
    language must add to the log-likelihood.
    """
    n_docs, n_langs = len(first), words.shape[1]
    doc = np.zeros(len(words), np.int64)
    doc[first[1:]] = 1
    doc = np.cumsum(doc)
    total = np.add.reduceat(words, first, axis=0, dtype=np.float64)
    share = np.zeros((n_docs, n_langs))
    share[np.arange(n_docs), total.argmax(axis=1)] = 1
    top = words.max(axis=1, keepdims=True)
    likely, top = np.exp(words - top), top[:, 0].astype(np.float64)
    now = words[np.arange(len(words)), total.argmax(axis=1)[doc]].astype(np.float64)
    cost = penalty * np.log1p(np.diff(np.append(first, len(words))))
    open_, failed = np.arange(n_docs), np.zeros((n_docs, n_langs), bool)
    while True:
        # A language can add no more than what its better words gain.
        inside = np.isin(doc, open_) if len(open_) < n_docs else np.ones(len(doc), bool)
        at = np.flatnonzero(inside)
        edges = np.searchsorted(doc[at], open_)
        gain = np.add.reduceat(np.maximum(words[at] - now[at, None], 0), edges, axis=0)
        gain[(share[open_] > 0) | failed[open_]] = 0
        more = gain.max(axis=1) > cost[open_]
        if not more.any():
            break
        open_, new = open_[more], gain.argmax(axis=1)[more]
        at = np.flatnonzero(np.isin(doc, open_))
        edges, own = np.searchsorted(doc[at], open_), np.searchsorted(open_, doc[at])
        trial = share[open_] * 0.8
        trial[np.arange(len(open_)), new] = 0.2
        part = likely[at]
        for _ in range(ROUNDS):
            joint = part * trial[own]
            joint /= joint.sum(axis=1, keepdims=True)
            trial = np.add.reduceat(joint, edges, axis=0)
            trial /= trial.sum(axis=1, keepdims=True)
        fitted = np.log((part * trial[own]).sum(axis=1)) + top[at]
        better = np.add.reduceat(fitted - now[at], edges) > cost[open_]
        share[open_[better]] = trial[better]
        now[at] = np.where(better[own], fitted, now[at])
        # Where a language adds too little, the next one has its turn; a new mixture opens the choice again.
        failed[open_[better]] = False
        failed[open_[~better], new[~better]] = True
    return share


@lru_cache(maxsize=1)
def _models_in_worker(shared: Broadcast) -> tuple[list[str], np.ndarray]:
    return shared.value


def identify_languages(docs: DataFrame, langs: list[str], models: np.ndarray, penalty: float = 4.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``langs`` and ``shares`` of every row.

    ``lang_pred`` is the language with the largest share (the first in order of
    equal ones) and ``score`` that share; ``langs`` and ``shares`` list the whole
    set, largest first.  A text that is null or has no letter, and every text
    when there are no models, gets ``und`` with score 0.  Repeated rows give
    repeated results; columns other than ``doc_id`` and ``text`` are left aside.
    """
    shared = docs.sparkSession.sparkContext.broadcast((langs, models))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = _models_in_worker(shared)
        for batch in in_slices(batches, size=2 << 20):
            buckets, word_at, first = letter_trigrams(strings(batch.column("text")))
            known = np.flatnonzero(np.diff(first)) if names else np.zeros(0, np.int64)
            share = np.zeros((batch.num_rows, len(names)))
            if len(known):
                share[known] = mixtures(np.add.reduceat(table[buckets], word_at, axis=0), first[:-1][known], penalty)
            has = share.sum(axis=1) > 0
            best = share.argmax(axis=1) if names else np.zeros(batch.num_rows, int)
            sets = [[(names[k], s[k]) for k in np.argsort(-s, kind="stable") if s[k] > 0] for s in share]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array([names[b] if h else UNKNOWN for b, h in zip(best, has)], pa.string()),
                    pa.array(share.max(axis=1, initial=0.0).clip(0, 1), pa.float64()),
                    pa.array([[k for k, _ in x] for x in sets], pa.list_(pa.string())),
                    pa.array([[v for _, v in x] for x in sets], pa.list_(pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "langs", "shares"],
            )

    return docs.select("doc_id", "text").mapInArrow(identified, "doc_id long, lang_pred string, score double, langs array<string>, shares array<double>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models of the two thirds of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    langs, models = language_models(trigram_counts(docs.where(fold_of(F.col("doc_id"), 3) != 1)))
    held_out = F.coalesce(fold_of(F.col("doc_id"), 3) == 1, F.lit(False))
    return identify_languages(docs, langs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "langs", "shares")
