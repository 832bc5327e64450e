"""Groups of rows compared with each other in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_within(rows: DataFrame, key: str, weight: Column, most: int, find: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Edges ``a``, ``b`` between rows of the same ``key``, found by ``find``.

    ``rows`` has ``key``, the number ``node`` and further columns for ``find``,
    which takes a table of one group and returns for each row the position of
    the first row in its linked set.  A group whose weights add up to more than
    ``most`` is cut into parts, and every two parts are looked at in a task of
    their own: no task holds more than about twice ``most``.  Each set gives one
    edge less than it has rows.
    """
    parts = rows.groupBy(key).agg(F.ceil(F.sum(weight) / most).cast("int").alias("_parts"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    own = F.pmod(F.xxhash64("node"), F.col("_parts")).cast("int")
    others = F.when(F.col("_parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("_parts") - 1), F.col("_own")))
    dealt = (
        rows.join(parts, key)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumn("_group", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop(key, "_parts", "_own", "_other")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if batch.num_rows and held[0].num_rows and batch.column("_group")[-1] != held[0].column("_group")[0]:
                table = pa.Table.from_batches(held)
                group = table.column("_group").to_numpy()
                last = int(np.flatnonzero(group != group[-1])[-1]) + 1
                yield edges_of(table.slice(0, last), group[:last])
                held = table.slice(last).combine_chunks().to_batches()
            held = [x for x in held if x.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            yield edges_of(table, table.column("_group").to_numpy())

    def edges_of(table: pa.Table, group: np.ndarray) -> pa.RecordBatch:
        node = table.column("node").to_numpy()
        table = table.combine_chunks()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
        first = np.arange(len(group))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a > 1:
                first[a:b] = a + find(table.slice(a, b - a))
        at = np.flatnonzero(node != node[first])
        return pa.record_batch([pa.array(node[at]), pa.array(node[first[at]])], ["a", "b"])

    return dealt.repartition("_group").sortWithinPartitions("_group").mapInArrow(linked, "a long, b long").distinct()


def number_lists(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Numbers kept as bytes in a binary column, one row after the other, and where each row begins (one more entry than rows)."""
    column = column.combine_chunks().cast(pa.large_binary())
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    size = np.dtype(kind).itemsize
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, kind, (starts[-1] - starts[0]) // size, starts[0]), (starts - starts[0]) // size
