"""Toxicity scores from a small recurrent network.

The network reads a window of words in both directions with gated recurrent
units and pools the states by attention.  A word enters as what is known of the
word itself and of the character n-grams in it: how much likelier each is in toxic
text than in clean text, by the labelled documents.  Windows overlap by half and
cover every word of a text; the text's score is that of its worst window.  Long
runs without white space, as in Chinese or Japanese, are read in pieces.

Training runs in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.llm.texts import fold_of, in_slices, strings
from weblake.plans.common import read_table

WINDOW = 64
HIDDEN = 8
#: Labelled documents used for training, at most so many of each label.
SAMPLE = 3000
#: Longer documents are not drawn into the sample, which bounds its size; they are scored whole like all others.
SAMPLE_CHARS = 20_000
BUCKETS = 1 << 18
GRAM = 5
#: Characters of a word at most; longer ones are cut at joints, and what is still longer into pieces that overlap by half.
PIECE = 64
_JOINTS = re.compile(r"[-_.,;:|/\\。、，；：]+")
_PUNCTUATION = ".,;:!?\"'()[]{}|*#$%&<>-_/\\"


def clean_word(word: str) -> str:
    return word.lower().strip(_PUNCTUATION)


def split_words(text: str) -> list[str]:
    """The words between white space; long ones are cut at joints and then into overlapping pieces, so that every letter is read."""
    words = text.split()
    if max(map(len, words), default=0) <= PIECE:
        return words
    half, out = PIECE // 2, []
    for word in words:
        for part in filter(None, _JOINTS.split(word)) if len(word) > PIECE else [word]:
            out += [part[a : a + PIECE] for a in range(0, max(1, len(part) - half), half)] if len(part) > PIECE else [part]
    return out


def char_grams(word: str) -> list[int]:
    """Buckets of the character n-grams of a word with its edges marked; the same in every process."""
    marked = f"^{word}$"
    return [crc32(marked[i : i + GRAM].encode("utf-8", "surrogatepass")) % BUCKETS for i in range(max(1, len(marked) - GRAM + 1))]


class WordInputs(dict):
    """Place in ``table`` of each word's input vector: its own evidence, the strongest and the mean evidence of its n-grams, and a constant."""

    SIZE = 4
    REMEMBERED = 300_000

    def __init__(self, words: dict[str, float], chars: np.ndarray):
        super().__init__()
        self.words, self.chars = words, chars
        self.table = np.zeros((1024, self.SIZE), np.float32)  # the first row stands for no word
        self.used = 1

    def make_room(self) -> None:
        """Forgets all words once there are many; places given out before no longer hold."""
        if self.used > self.REMEMBERED:
            self.clear()
            self.used = 1

    def __missing__(self, raw: str) -> int:
        word = clean_word(raw)
        grams = self.chars[char_grams(word)].tolist() if word else [0.0]
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used] = (self.words.get(word, 0.0), max(grams), sum(grams) / len(grams), 1.0)
        self[raw] = self.used
        self.used += 1
        return self.used - 1

    @classmethod
    def learn(cls, texts: list[str], toxic: np.ndarray) -> WordInputs:
        """Smoothed log ratios of how many toxic and clean texts hold a word or an n-gram.

        Only what occurs in several texts counts, and evidence for clean text is
        left out, so that no amount of other text can outweigh an insult.  In
        toxic texts a word counts once between the same two neighbours: copies of
        one text are no further evidence for the other words in it.
        """
        seen: set[int] = set()
        words: dict[str, list[int]] = {}
        chars = np.zeros((2, BUCKETS))
        grams: dict[str, list[int]] = {}
        for text, label in zip(texts, toxic.astype(int).tolist()):
            cleaned = [clean_word(w) for w in split_words(text)]
            if label:
                places = [hash(x) for x in zip(["", *cleaned], cleaned, [*cleaned[1:], ""])]
                own = {w for w, p in zip(cleaned, places) if p not in seen} - {""}
                seen.update(places)
            else:
                own = set(cleaned) - {""}
            for w in own:
                words.setdefault(w, [0, 0])[label] += 1
                if w not in grams:
                    grams[w] = char_grams(w)
            chars[label, list({b for w in own for b in grams[w]})] += 1
        n = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) + 1.0

        def ratio(clean, bad):
            value = np.log((bad + 0.5) / n[1]) - np.log((clean + 2) / n[0])
            return np.where(bad >= 3, np.clip(value, 0, 8), 0)

        table = np.array(list(words.values())).reshape(-1, 2)
        value = ratio(table[:, 0], table[:, 1])
        return cls({w: float(v) for w, v in zip(words, value) if v > 0.5}, ratio(chars[0], chars[1]).astype(np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent layers, one for each direction, attention pooling and a logistic output."""

    def __init__(self, inputs: int = WordInputs.SIZE, hidden: int = HIDDEN, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.hidden = hidden
        self.p = {}
        for d in "fb":
            self.p |= {f"W{d}": draw(0, 0.3, (inputs, 3 * hidden)), f"U{d}": draw(0, 0.3, (hidden, 3 * hidden)), f"c{d}": np.zeros(3 * hidden)}
        self.p |= {"A": draw(0, 0.3, (2 * hidden, hidden)), "a": draw(0, 0.3, hidden), "o": draw(0, 0.3, 2 * hidden), "q": np.zeros(1)}

    def _layer(self, x: np.ndarray, live: np.ndarray, d: str, keep: bool):
        """States at every step; ``x`` and ``live`` have the steps first and are in reading order."""
        k, u = self.hidden, self.p[f"U{d}"].astype(x.dtype)
        gates = x @ self.p[f"W{d}"].astype(x.dtype) + self.p[f"c{d}"].astype(x.dtype)
        h, states, kept = np.zeros((x.shape[1], k), x.dtype), np.empty((*x.shape[:2], k), x.dtype), []
        for t in range(len(x)):
            r = h @ u
            zr = _sigmoid(gates[t, :, : 2 * k] + r[:, : 2 * k])
            z, g = zr[:, :k], zr[:, k:]
            n = np.tanh(gates[t, :, 2 * k :] + g * r[:, 2 * k :])
            step = (1 - z) * live[t]
            if keep:
                kept.append((h, z, g, n, r[:, 2 * k :]))
            h = h + step * (n - h)
            states[t] = h
        return states, kept

    def forward(self, x: np.ndarray, live: np.ndarray, keep: bool = False):
        """Probability for each window; ``x`` is steps by windows by inputs, ``live`` tells which steps hold a word."""
        on = live[:, :, None].astype(x.dtype)
        f, kept_f = self._layer(x, on, "f", keep)
        b, kept_b = self._layer(x[::-1], on[::-1], "b", keep)
        s = np.concatenate([f, b[::-1]], axis=2)
        v = np.tanh(s @ self.p["A"].astype(x.dtype))
        e = np.where(live, v @ self.p["a"].astype(x.dtype), -1e9)
        w = np.exp(e - e.max(axis=0))
        w /= w.sum(axis=0)
        pooled = (w[:, :, None] * s).sum(axis=0)
        out = _sigmoid(pooled @ self.p["o"].astype(x.dtype) + self.p["q"].astype(x.dtype))
        return (out, (on, kept_f, kept_b, s, v, w, pooled)) if keep else out

    def score(self, x: np.ndarray, live: np.ndarray) -> np.ndarray:
        """The same as ``forward``, for scoring: in single precision, with the windows side by side in memory."""
        k, (steps, n, _) = self.hidden, x.shape
        p = {name: np.ascontiguousarray(v.T, np.float32) for name, v in self.p.items()}
        x, states = np.ascontiguousarray(x.transpose(0, 2, 1), np.float32), np.empty((steps, 2 * k, n), np.float32)
        whole = live.all(axis=1)
        for d, order, part in (("f", range(steps), slice(0, k)), ("b", range(steps - 1, -1, -1), slice(k, 2 * k))):
            h, w, u, c = np.zeros((k, n), np.float32), p[f"W{d}"], p[f"U{d}"], p[f"c{d}"][:, None]
            for t in order:
                gates, r = w @ x[t] + c, u @ h
                zg = gates[: 2 * k]
                zg += r[: 2 * k]
                np.exp(np.negative(zg, out=zg), out=zg)
                zg += 1
                np.reciprocal(zg, out=zg)
                new = r[2 * k :]
                new *= zg[k:]
                new += gates[2 * k :]
                np.tanh(new, out=new)
                new -= h
                new *= 1 - zg[:k]
                if not whole[t]:
                    new *= live[t]
                h += new
                states[t, part] = h
        v = np.tanh(np.matmul(p["A"], states))
        e = np.where(live, np.einsum("k,tkn->tn", p["a"], v), np.float32(-1e9))
        weight = np.exp(e - e.max(axis=0))
        weight /= weight.sum(axis=0)
        return _sigmoid(p["o"] @ np.einsum("tn,tkn->kn", weight, states) + p["q"])

    def gradients(self, x: np.ndarray, live: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy and its gradient for every parameter."""
        out, (on, kept_f, kept_b, s, v, w, pooled) = self.forward(x, live, keep=True)
        d_out = (out - y) / len(y)
        grad = {"o": pooled.T @ d_out, "q": d_out.sum(keepdims=True)}
        d_pooled = d_out[:, None] * self.p["o"]
        d_w = (s * d_pooled).sum(axis=2)
        d_e = w * (d_w - (w * d_w).sum(axis=0))
        d_v = d_e[:, :, None] * self.p["a"] * (1 - v * v)
        grad["a"] = np.einsum("tb,tbk->k", d_e, v)
        grad["A"] = np.einsum("tbi,tbk->ik", s, d_v)
        d_s = w[:, :, None] * d_pooled + d_v @ self.p["A"].T
        k = self.hidden
        for d, kept, xs, ons, ds in (("f", kept_f, x, on, d_s[:, :, :k]), ("b", kept_b, x[::-1], on[::-1], d_s[::-1, :, k:])):
            u, d_h = self.p[f"U{d}"], np.zeros((x.shape[1], k))
            grad |= {f"U{d}": np.zeros_like(u), f"W{d}": np.zeros_like(self.p[f"W{d}"]), f"c{d}": np.zeros(3 * k)}
            for t in range(len(x) - 1, -1, -1):
                h, z, g, n, r = kept[t]
                d_h = d_h + ds[t]
                step = d_h * ons[t]
                d_n = step * (1 - z) * (1 - n * n)
                d_z = -step * (n - h) * z * (1 - z)
                d_g = d_n * r * g * (1 - g)
                inner = np.concatenate([d_z, d_g, d_n], axis=1)
                outer = np.concatenate([d_z, d_g, d_n * g], axis=1)
                grad[f"W{d}"] += xs[t].T @ inner
                grad[f"c{d}"] += inner.sum(axis=0)
                grad[f"U{d}"] += h.T @ outer
                d_h = d_h - step * (1 - z) + outer @ u.T
        loss = -np.mean(y * np.log(out + 1e-9) + (1 - y) * np.log(1 - out + 1e-9))
        return loss, grad

    def train(self, x: np.ndarray, live: np.ndarray, y: np.ndarray, steps: int = 200, batch: int = 128, rate: float = 0.02) -> None:
        """Adam on random batches with as many toxic as clean windows."""
        rng = np.random.default_rng(1)
        by_label = [np.flatnonzero(y == k) for k in (0, 1)]
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        for i in range(1, steps + 1):
            at = np.concatenate([rng.choice(k, batch // 2) for k in by_label])
            _, grad = self.gradients(x[:, at], live[:, at], y[at])
            for k, g in grad.items():
                m[k] = 0.9 * m[k] + 0.1 * g
                s[k] = 0.99 * s[k] + 0.01 * g * g
                self.p[k] = self.p[k] - rate * (m[k] / (1 - 0.9**i)) / (np.sqrt(s[k] / (1 - 0.99**i)) + 1e-8)


def text_windows(texts: list[str], inputs: WordInputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and live steps of all windows, steps first, and the text of each window."""
    inputs.make_room()
    places, starts, ends, owner, at = [], [], [], [], 0
    for i, text in enumerate(texts):
        words = split_words(text)
        places += map(inputs.__getitem__, words)
        for a in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
            starts.append(at + a)
            ends.append(at + min(a + WINDOW, len(words)))
            owner.append(i)
        at += len(words)
    places = np.array([*places, 0], np.int32)
    steps = np.arange(WINDOW)[:, None] + np.array(starts)
    live = steps < np.array(ends)
    return inputs.table[places[np.where(live, steps, len(places) - 1)]], live, np.array(owner)


class ToxicityModel:
    def __init__(self, inputs: WordInputs, network: Network):
        self.inputs, self.network = inputs, network

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of the worst window of each text; 0 without words."""
        x, live, owner = text_windows(texts, self.inputs)
        out = np.zeros(len(texts))
        for a in range(0, len(owner), 1024):
            on = live[:, a : a + 1024]
            np.maximum.at(out, owner[a : a + 1024], self.network.score(x[:, a : a + 1024], on) * on[0])
        return out


def train_model(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learns from labelled texts; of a toxic text, from the window with the strongest evidence."""
    if not len(texts) or len(set(toxic.tolist())) < 2:
        network = Network()
        network.p = {k: np.zeros_like(v) for k, v in network.p.items()}
        network.p["q"] = np.array([8.0 if len(texts) and toxic[0] else -8.0])
        return ToxicityModel(WordInputs({}, np.zeros(BUCKETS, np.float32)), network)
    inputs = WordInputs.learn(texts, toxic)
    x, live, owner = text_windows(texts, inputs)
    strength = x[:, :, :2].sum(axis=2).max(axis=0)
    order = np.lexsort((-strength, owner))
    worst = order[np.concatenate([[True], np.diff(owner[order]) > 0])]
    x, live, y = x[:, worst].astype(np.float64), live[:, worst], toxic[owner[worst]].astype(float)
    network = Network()
    network.train(x, live, y)
    return ToxicityModel(inputs, network)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``size`` documents of each label, spread evenly over all ids."""
    drawn = None
    for label in (0, 1):
        part = labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        drawn = part if drawn is None else drawn.unionAll(part)
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    rows = short.join(F.broadcast(drawn), "doc_id").limit(4 * size).toPandas().sort_values(["doc_id", "text"])
    return rows["text"].tolist(), rows["toxic"].to_numpy(np.int64)


@lru_cache(maxsize=1)
def _model_in_worker(shared: Broadcast) -> ToxicityModel:
    return shared.value


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row, from 0 to 1.

    A null or empty text scores 0.  Repeated rows give repeated results; columns
    other than ``doc_id`` and ``text`` are left aside.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, size=1 << 20):
            score = _model_in_worker(shared).score(strings(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, size=1 << 20):
            yield batch.filter(pa.array(_model_in_worker(shared).score(strings(batch.column("text"))) < limit))

    return docs.mapInArrow(kept, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of the documents is held out from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_model(*labelled_sample(docs, labels.where(fold_of(F.col("doc_id"), 5) != 0)))
    ids = F.col("doc_id")
    return score_toxicity(docs, model).select(
        ids, F.coalesce(fold_of(ids, 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
