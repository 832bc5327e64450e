"""Removal of passages that already stand earlier in the corpus.

Every byte that lies in a string of 100 bytes which also starts earlier, in an
earlier document or further up in the same one, is removed.

Each 100-byte string is filed under its anchor, the 32 bytes in it whose hash is
smallest, so that equal strings meet wherever they stand.  Neighbouring strings
mostly have the same anchor and travel as one run.  Equal runs are settled at
once: all but the first are repeats.  Only where runs with one anchor differ, at
the edges of a repeated passage, are they cut into cells of eight strings, and
only where these differ are strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.llm.texts import in_slices, stored, utf8
from weblake.llm.words import SpanHashes, mix
from weblake.plans.common import read_table

#: Bytes of the shortest repeat, and of an anchor.
LENGTH, ANCHOR = 100, 32
_PLACE = np.uint64((1 << 24) - 1)
#: Strings whose anchors are sought at once.
BLOCK = 1 << 21
_RUN = "key long, kind long, doc_id long, row int, start int, n int, lead int, repeat boolean"
#: Strings in a cell, and so the bytes around the part that all of them share, plus one.
CELL = 8
_CELL = "key long, kind long, doc_id long, row int, start int, n int, lead int, repeat boolean, before long, after long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchored_runs(body: np.ndarray, starts: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Runs of neighbouring strings with one anchor.

    ``key`` is the hash of the anchor, ``kind`` that of all bytes of the run,
    ``start`` the place of its first string, ``n`` the number of strings and
    ``lead`` how far into the first one the anchor lies.
    """
    change = np.zeros(len(body) + 1, np.int32)
    long_enough = np.diff(starts) >= LENGTH
    np.add.at(change, starts[:-1][long_enough], 1)
    np.add.at(change, starts[1:][long_enough] - LENGTH + 1, -1)
    inside = np.cumsum(change[:-1]) > 0
    first_byte = np.zeros(len(body) + 1, bool)
    first_byte[starts] = True
    for a in range(0, max(0, len(body) - LENGTH + 1), BLOCK):
        part = body[a : a + BLOCK + LENGTH - 1]
        hashes = SpanHashes(part)
        anchors = hashes.of_length(ANCHOR)
        places = np.arange(len(anchors), dtype=np.uint64)
        place = (_smallest((anchors & ~_PLACE) | places, LENGTH - ANCHOR + 1) & _PLACE).astype(np.int64)
        live = np.concatenate([[False], inside[a : a + len(place)], [False]])
        turns = np.concatenate([[True], np.diff(place) != 0, [True]])
        begins = np.flatnonzero(live[1:-1] & (~live[:-2] | turns[:-1] | first_byte[a : a + len(place)]))
        ends = np.flatnonzero(live[1:-1] & (~live[2:] | turns[1:] | first_byte[a + 1 : a + len(place) + 1])) + 1
        yield {
            "key": anchors[place[begins]],
            "kind": hashes.of(begins, ends + LENGTH - 1),
            "start": begins + a,
            "n": ends - begins,
            "lead": place[begins] - begins,
        }


def _settle(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Marks all but the first of equal runs as repeats, so that one of them is left to meet those of other tasks."""
    order = np.lexsort([rows[k] for k in ("start", "row", "doc_id", "kind", "key")])
    rows = {k: v[order] for k, v in rows.items()}
    same = np.concatenate([[False], (rows["key"][1:] == rows["key"][:-1]) & (rows["kind"][1:] == rows["kind"][:-1])])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    repeat = same & _elsewhere(rows, first)
    # A repeat needs no partner any more; its new key spreads such rows over all tasks.
    spread = mix(rows["kind"] + mix((rows["start"] + (rows["doc_id"] << 32)).view(np.uint64)))
    rows |= {"key": np.where(repeat, spread, rows["key"]), "repeat": repeat}
    kinds = {"key": np.int64, "kind": np.int64, "before": np.int64, "after": np.int64}
    names = [x.split()[0] for x in (_CELL if "before" in rows else _RUN).split(", ")]
    arrays = [rows[k].view(np.int64) if k in kinds else rows[k] if k in ("doc_id", "repeat") else rows[k].astype(np.int32) for k in names]
    return pa.record_batch([pa.array(x) for x in arrays], names)


def _elsewhere(rows: dict[str, np.ndarray], first: np.ndarray) -> np.ndarray:
    """Whether a row stands at another place than the row ``first`` tells for it."""
    return np.any([rows[k] != rows[k][first] for k in ("doc_id", "row", "start")], axis=0)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, size=2 << 20):
        body, starts = utf8(batch.column("text"))
        ids, texts = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()
        for runs in anchored_runs(body, starts):
            own = np.searchsorted(starts, runs["start"], "right") - 1
            yield _settle(runs | {"start": runs["start"] - starts[own], "doc_id": ids[own], "row": texts[own]})


def _seven_bytes(body: np.ndarray, at: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Of the seven bytes from ``at`` on, those from ``first`` on, ``count`` of them, as one number."""
    out = np.zeros(len(at), np.uint64)
    for i in range(CELL - 1):
        used = (i >= first) & (i < first + count)
        out |= np.where(used, body[np.where(used, at + i, 0)], 0).astype(np.uint64) << np.uint64(8 * i)
    return out


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the runs listed beside each text into cells.

    A cell holds the strings that begin up to seven bytes before one place, which
    the anchor fixes.  ``key`` is the hash of the bytes that all of them share,
    ``before`` and ``after`` are the bytes around these, and ``lead`` is how many
    bytes before that place the first string begins.
    """
    for batch in in_slices(batches, size=1 << 20):
        body, starts = utf8(batch.column("text"))
        runs = batch.column("runs")
        own = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        start, n, lead = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "n", "lead"))
        low, high = (lead - n + 1) // CELL, lead // CELL
        count = high - low + 1
        which = np.repeat(np.arange(len(own)), count)
        cell = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        most = np.minimum(lead[which] - cell * CELL, CELL - 1)
        least = np.maximum(lead[which] - n[which] + 1 - cell * CELL, 0)
        place = starts[own[which]] + start[which] + lead[which] - cell * CELL
        core = SpanHashes(body).of(place, place + LENGTH - CELL + 1)
        before = _seven_bytes(body, place - CELL + 1, CELL - 1 - most, most)
        after = _seven_bytes(body, place + LENGTH - CELL + 1, np.zeros_like(most), CELL - 1 - least)
        own = own[which]
        yield _settle(
            {
                "key": core,
                "kind": mix(before + mix(after + mix((most * CELL + least).astype(np.uint64)))),
                "doc_id": batch.column("doc_id").to_numpy()[own],
                "row": batch.column("row").to_numpy()[own],
                "start": place - most - starts[own],
                "n": most - least + 1,
                "lead": most,
                "before": before,
                "after": after,
            }
        )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every string of a cell, its key the hash of the whole string."""
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = {k: batch.column(k).to_numpy() for k in ("key", "doc_id", "row", "start", "n", "lead", "before", "after")}
        which = np.repeat(np.arange(batch.num_rows), cells["n"])
        step = np.arange(len(which)) - np.repeat(np.cumsum(cells["n"]) - cells["n"], cells["n"])
        lead = (cells["lead"][which] - step).astype(np.uint64)
        unused = np.uint64(CELL - 1) - lead
        before = cells["before"][which].view(np.uint64) >> (np.uint64(8) * unused)
        after = cells["after"][which].view(np.uint64) & ((np.uint64(1) << (np.uint64(8) * unused)) - np.uint64(1))
        yield _settle(
            {
                "key": mix(cells["key"][which].view(np.uint64) + mix(before + mix(after + mix(lead)))),
                "kind": np.zeros(len(which), np.uint64),
                "doc_id": cells["doc_id"][which],
                "row": cells["row"][which],
                "start": cells["start"][which] + step,
                "n": np.ones(len(which), np.int64),
                "lead": np.zeros(len(which), np.int64),
            }
        )


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats, and the first run of each kind where a key has several kinds.

    Takes rows in order of key, kind and place.  Holds one batch and the first row
    of the last kind, however many rows share a key.
    """
    held, others = None, False  # first row of the last kind, and whether its key had another kind before
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {k: c.to_numpy(zero_copy_only=False) for k, c in zip(batch.schema.names, batch.columns)}
        if held is not None:
            rows = {k: np.concatenate([held[k], c]) for k, c in rows.items()}
        key, kind, repeat = rows["key"], rows["kind"], rows["repeat"]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (kind[1:] != kind[:-1])])
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        rows["repeat"] = again = repeat | (~new & _elsewhere(rows, first))
        kinds = np.flatnonzero(new & ~repeat)
        after = key[kinds][1:] == key[kinds][:-1]
        joined = np.concatenate([[others and held is not None], after])[: len(kinds)]
        several = joined | np.concatenate([after, [False]])[: len(kinds)]
        wait = len(kinds) > 0 and kinds[-1] == first[-1]
        out = np.concatenate([np.flatnonzero(again), kinds[: len(kinds) - wait][several[: len(kinds) - wait]]])
        yield pa.record_batch([pa.array(c[out]) for c in rows.values()], list(rows))
        held, others = ({k: c[first[-1] : first[-1] + 1] for k, c in rows.items()}, bool(joined[-1])) if wait else (None, False)
    if others:
        yield pa.record_batch([pa.array(c) for c in held.values()], list(held))


def _met(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", "kind", "doc_id", "row", "start").mapInArrow(_meet, rows.schema)


def _listed(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy("doc_id", "row").agg(F.collect_list(F.struct(*columns)).alias("runs"))


def with_repeats(docs: DataFrame, name: str = "runs") -> DataFrame:
    """``docs`` with an array ``name`` of the repeated strings in each text: place of the first and number of neighbouring ones; null where there are none."""
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("d"), F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), F.hash("text").alias("row"))
    texts = keyed.select("doc_id", "row", F.col("d.text").alias("text"))
    runs = stored(_met(texts.mapInArrow(_runs, _RUN)), "runs")
    differing = _listed(runs.where("NOT repeat"), "start", "n", "lead")
    cells = stored(_met(texts.join(differing, ["doc_id", "row"]).mapInArrow(_cells, _CELL)), "cells")
    strings = _met(cells.where("NOT repeat").mapInArrow(_strings, _RUN))
    repeats = [x.where("repeat").select("doc_id", "row", "start", "n") for x in (runs, cells, strings)]
    repeats = _listed(repeats[0].unionAll(repeats[1]).unionAll(repeats[2]), "start", "n")
    return keyed.join(repeats, ["doc_id", "row"], "left").select(*names, F.col("runs").alias(name))


def _covered(size: int, runs: pa.Scalar) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes lie in its repeated strings."""
    change = np.zeros(size + 1, np.int32)
    start, n = (runs.values.field(k).to_numpy() for k in ("start", "n"))
    np.add.at(change, start, 1)
    np.add.at(change, start + n + LENGTH - 1, -1)
    return np.cumsum(change[:-1]) > 0


def repeat_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row.

    Texts count as UTF-8 bytes, null as empty; matches never cross documents.
    Strings are judged on the input, not on what is left of it.  Repeated rows are
    one text at one place and give repeated results.  Of rows with one id but
    different texts, either may count as the earlier one; rows without an id come
    before all others.  Columns other than ``doc_id`` and ``text`` are left aside.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            body, starts = utf8(batch.column("text"))
            removed, spans, digests = [], [], []
            for a, b, runs in zip(starts[:-1].tolist(), starts[1:].tolist(), batch.column("runs")):
                text = body[a:b]
                gone = _covered(b - a, runs) if runs.is_valid else np.zeros(0, bool)
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                digests.append(hashlib.sha256((text[~gone] if removed[-1] else text).tobytes()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_repeats(docs.select("doc_id", "text"))
    return found.mapInArrow(reported, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character that a cut goes through is removed whole."""
    names = docs.columns
    marks = "runs" + "_" * max(map(len, names))  # longer than any other name

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = []
            for text, runs in zip(batch.column("text"), batch.column(marks)):
                if runs.is_valid:
                    body = np.frombuffer(text.as_py().encode(), np.uint8)
                    texts.append(body[~_covered(len(body), runs)].tobytes().decode("utf-8", "ignore"))
                else:
                    texts.append(text.as_py())
            yield pa.record_batch([pa.array(texts, pa.string()) if k == "text" else batch.column(k) for k in names], names)

    return with_repeats(docs, marks).mapInArrow(cut, docs.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document."""
    return repeat_report(read_table(spark, data_dir, "documents"))
