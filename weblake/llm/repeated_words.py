"""Removal of word passages that an earlier document already holds.

Every word in a window of 50 words that also stands in a document with a smaller id
is removed.

Windows are filed under their anchor, the run of eight words in them whose hash is
smallest, so that equal windows meet wherever they stand.  Neighbouring windows
mostly share an anchor and travel as one segment.  Equal segments are settled by
their hash: all but the first document's are repeats.  The different segments of one
anchor are a shard of reference text.  A suffix automaton reads it in the order of
documents and tells for every word of the next segment how many words up to there
stand in an earlier one; where there are 50 or more, a window is repeated.

An automaton of the whole corpus, or its parts sent to every task, would make each
document pass every part.  Under anchors a document passes only those shards that can
hold one of its windows.  Anchors with very many different segments, such as those in
a common phrase, are not read by one task: their windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblake.llm.texts import in_slices, stored, strings
from weblake.llm.words import mix, powers, word_hashes
from weblake.plans.common import read_table

#: Words of the shortest repeat, and of an anchor.
LENGTH, ANCHOR = 50, 8
#: Different segments of one anchor that one automaton reads.
SHARD = 500
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_SEGMENT = "key long, kind long, doc_id long, row int, start int, n int, repeat boolean"


class Automaton:
    """Suffix automaton of a growing text of words: one state for all word sequences
    that end at the same places."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def read(self, words: list[int]) -> None:
        """Adds a text; nothing in it runs on into the next."""
        self.last = 0
        for word in words:
            self._add(word)

    def _add(self, word: int) -> None:
        following, link, length, p = self.next, self.link, self.length, self.last
        known = following[p].get(word)
        if known is not None and length[known] == length[p] + 1:
            self.last = known
            return
        if known is None:
            new = len(following)
            following.append({})
            length.append(length[p] + 1)
            link.append(0)
            while p >= 0 and word not in following[p]:
                following[p][word] = new
                p = link[p]
            self.last = new
            if p < 0:
                return
            known = following[p][word]
            if length[known] == length[p] + 1:
                link[new] = known
                return
            link[new] = self._split(p, word, known)
        else:
            self.last = self._split(p, word, known)

    def _split(self, p: int, word: int, state: int) -> int:
        """A state of its own for those sequences of ``state`` that end the shorter way over ``p``."""
        copy = len(self.next)
        self.next.append(self.next[state].copy())
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[state])
        self.link[state] = copy
        while p >= 0 and self.next[p].get(word) == state:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def statistics(self, words: list[int]) -> list[int]:
        """For each word, how many words up to and with it are the longest sequence that the text holds."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        out = []
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            else:
                matched = 0
            out.append(matched)
        return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


class _Hashes:
    """Hashes of runs of words, equal for equal runs."""

    def __init__(self, words: np.ndarray):
        self.upto = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_BASE, len(words)), out=self.upto[1:], dtype=np.uint64)
        self.back = powers(_BACK, len(words) + 1)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.upto[ends] - self.upto[begins]) * self.back[begins] + (ends - begins).astype(np.uint64))


def segments(words: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: ``key`` is the anchor's hash,
    ``kind`` that of all words of the run, ``start`` the number of its first word and
    ``n`` how many windows it has."""
    count = len(words) - LENGTH + 1
    if count < 1:
        return {"key": np.zeros(0, np.uint64), "kind": np.zeros(0, np.uint64), "start": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)}
    hashes = _Hashes(words)
    at = np.arange(len(words) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    place = (_smallest((anchors & ~_PLACE) | at.astype(np.uint64), LENGTH - ANCHOR + 1) & _PLACE).astype(np.int64)
    text = np.searchsorted(first, np.arange(len(words)), "right")
    live = text[:count] == text[LENGTH - 1 :]
    same = np.concatenate([[False], live[1:] & live[:-1] & (place[1:] == place[:-1]), [False]])
    begins, ends = np.flatnonzero(live & ~same[:-1]), np.flatnonzero(live & ~same[1:]) + 1
    return {"key": anchors[place[begins]], "kind": hashes.of(begins, ends + LENGTH - 1), "start": begins, "n": ends - begins}


def _settled(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Marks segments that a smaller document of the same batch holds, so that few equal ones meet later."""
    order = np.lexsort([rows["doc_id"], rows["kind"], rows["key"]])
    rows = {k: v[order] for k, v in rows.items()}
    new = np.concatenate([[True], (rows["key"][1:] != rows["key"][:-1]) | (rows["kind"][1:] != rows["kind"][:-1])])[: len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeat = rows["doc_id"] > rows["doc_id"][first]
    columns = [rows["key"].view(np.int64), rows["kind"].view(np.int64), rows["doc_id"], *(rows[k].astype(np.int32) for k in ("row", "start", "n")), repeat]
    return pa.record_batch([pa.array(c) for c in columns], ["key", "kind", "doc_id", "row", "start", "n", "repeat"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        words, first = word_hashes(batch.column("text"))
        found = segments(words, first)
        own = np.searchsorted(first, found["start"], "right") - 1
        ids, rows = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()
        yield _settled(found | {"start": found["start"] - first[own], "doc_id": ids[own], "row": rows[own]})


_PIECE = "key long, doc_id long, row int, start int, words array<long>, repeat boolean"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the segments listed beside each text; of those in a crowded shard, the hash of every window."""
    for batch in in_slices(batches):
        words, first = word_hashes(batch.column("text"))
        listed = batch.column("segments")
        own = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
        key, start, n, crowded = (listed.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("key", "start", "n", "crowded"))
        begin, ids, rows = first[own] + start, batch.column("doc_id").to_numpy()[own], batch.column("row").to_numpy()[own]

        few = np.flatnonzero(~crowded)
        size = n[few] + LENGTH - 1
        ends = np.cumsum(size)
        inside = words[np.repeat(begin[few] - (ends - size), size) + np.arange(size.sum())].view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(inside))
        yield pa.record_batch([pa.array(key[few]), pa.array(ids[few]), pa.array(rows[few]), pa.array(start[few]), lists, pa.array(np.zeros(len(few), bool))], ["key", "doc_id", "row", "start", "words", "repeat"])

        many = np.repeat(np.flatnonzero(crowded), n[crowded])
        if len(many):
            step = np.arange(len(many)) - np.repeat(np.cumsum(n[crowded]) - n[crowded], n[crowded])
            at = begin[many] + step
            found = {"key": _Hashes(words).of(at, at + LENGTH), "kind": np.zeros(len(many), np.uint64), "doc_id": ids[many], "row": rows[many], "start": start[many] + step, "n": np.ones(len(many), np.int64)}
            windows = _settled(found)
            none = pa.nulls(len(many), pa.list_(pa.int64()))
            yield pa.record_batch([*(windows.column(k) for k in ("key", "doc_id", "row", "start")), none, windows.column("repeat")], ["key", "doc_id", "row", "start", "words", "repeat"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the segments of each shard, which come in the order of documents."""
    key, doc_id, automaton, unread = None, None, Automaton(), []
    for batch in batches:
        found = []
        for k, d, row, start, words in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "row", "start", "words"))):
            if k != key:
                key, doc_id, automaton, unread = k, d, Automaton(), []
            elif d != doc_id:
                for text in unread:
                    automaton.read(text)
                doc_id, unread = d, []
            if len(automaton.next) > 1:
                repeated = [matched >= LENGTH for matched in automaton.statistics(words)[LENGTH - 1 :]]
                found += [(d, row, start + i, 1) for i, r in enumerate(repeated) if r]
                if all(repeated):
                    continue  # the automaton holds it already
            unread.append(words)
        columns = list(zip(*found)) or [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], ["doc_id", "row", "start", "n"])


def _listed(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    return rows.groupBy("doc_id", "row").agg(F.collect_list(F.struct(*columns)).alias(name))


def _with_earliest(rows: DataFrame, *by: str) -> DataFrame:
    return rows.withColumn("earliest", F.min("doc_id").over(Window.partitionBy(*by)))


def with_repeats(docs: DataFrame, name: str = "_repeats") -> DataFrame:
    """``docs`` with an array ``name`` of the repeated windows in each text: number of the first word and how many neighbouring ones; null where there are none."""
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("d"), F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), F.hash("text").alias("row"))
    texts = keyed.select("doc_id", "row", F.col("d.text").alias("text"))
    found = stored(texts.mapInArrow(_segments, _SEGMENT), "segments")
    marked = stored(_with_earliest(found.where("NOT repeat"), "key", "kind"), "first-segments")
    leading = marked.where("doc_id = earliest")
    shards = leading.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    different = leading.join(shards, "key").withColumn("crowded", F.col("size") > SHARD)
    pieces = stored(texts.join(_listed(different, "segments", "key", "start", "n", "crowded"), ["doc_id", "row"]).mapInArrow(_pieces, _PIECE), "pieces")
    shared = pieces.where("words IS NOT NULL").repartition("key").sortWithinPartitions("key", "doc_id", "row", "start")
    windows = pieces.where("words IS NULL").withColumn("n", F.lit(1))
    place = ["doc_id", "row", "start", "n"]
    parts = [
        found.where("repeat"),
        marked.where("doc_id > earliest"),
        shared.mapInArrow(_match, "doc_id long, row int, start int, n int"),
        windows.where("repeat"),
        _with_earliest(windows.where("NOT repeat"), "key").where("doc_id > earliest"),
    ]
    repeats = parts[0].select(place)
    for part in parts[1:]:
        repeats = repeats.unionAll(part.select(place))
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    return keyed.join(_listed(repeats, "_repeats", "start", "n"), ["doc_id", "row"], "left").select(*names, F.col("_repeats").alias(name))


def _kept_words(text: str, repeats: pa.Scalar) -> tuple[int, list[bytes]]:
    """How many words a text has, and those outside its repeated windows."""
    words = text.encode().split()  # bytes part at the same six blanks as words do
    if not repeats.is_valid:
        return len(words), words
    change = np.zeros(len(words) + 1, np.int32)
    start, n = (repeats.values.field(k).to_numpy() for k in ("start", "n"))
    np.add.at(change, start, 1)
    np.add.at(change, start + n + LENGTH - 1, -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def repeat_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words,
    joined by one space) of every row.

    Words are parted by ASCII white space and compared unchanged.  Windows are judged
    on the input, not on what is left of it, and never match within one document id.
    A null text has no words.  Repeated rows give repeated results; rows without an id
    come before all others.  A long text is read whole by one task.  Other columns are
    left aside; an empty table gives an empty report.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            kept = [_kept_words(text, repeats) for text, repeats in zip(strings(batch.column("text")), batch.column("_repeats"))]
            columns = [[n for n, _ in kept], [n - len(words) for n, words in kept]]
            hashes = [hashlib.sha256(b" ".join(words)).hexdigest() for _, words in kept]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(hashes, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return with_repeats(docs.select("doc_id", "text")).mapInArrow(report, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with repeated words cut from ``text``.  What is left of such a text is joined by
    single spaces; other texts stay as they are."""

    names = docs.columns
    marks = "_repeats" + "_" * max(map(len, names))  # longer than any other name

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [b" ".join(_kept_words(text.as_py(), repeats)[1]).decode() if repeats.is_valid else text.as_py() for text, repeats in zip(batch.column("text"), batch.column(marks))]
            yield pa.record_batch([pa.array(texts, pa.string()) if k == "text" else batch.column(k) for k in names], names)

    return with_repeats(docs, marks).mapInArrow(cut, docs.schema)


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passages of 50 words from earlier documents take from every document."""
    return repeat_report(read_table(spark, data_dir, "documents"))
