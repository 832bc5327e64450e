"""Questions about rows in time, answered with one sorted pass per key.

A key's rows are cut into chunks of time, and what a chunk needs of its
neighbours travels there as extra rows.  Each chunk is then a window group of its
own, so that a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000


def _all_before_and_self(*by: str):
    return Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, value: str, chunk_seconds: int = 3600) -> DataFrame:
    """``events`` with ``value``, that of the newest version of the same key not after the event.

    ``at`` and ``since`` are the timestamps of events and of versions.  Where no
    version is old enough, or the key is null, ``value`` is null; every event stays
    exactly once.  Of several versions with one time, the greatest value counts.
    """

    def timed(rows: DataFrame, time: str) -> list[Column]:
        micros = F.unix_micros(time)
        return [F.col(key).alias("_key"), F.floor(micros / (chunk_seconds * SECOND)).alias("_chunk"), micros.alias("_at")]

    no_event = F.lit(None).cast(events.select(F.struct("*").alias("e")).schema["e"].dataType)
    held = F.struct(F.unix_micros(since).alias("_since"), F.col(value).alias("value"))
    known = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(*timed(versions, since), no_event.alias("_event"), held.alias("_held"))
    no_version = F.lit(None).cast(known.schema["_held"].dataType)
    asked = events.select(*timed(events, at), F.struct("*").alias("_event"), no_version.alias("_held"))

    # The newest version of all earlier chunks enters a chunk as its first row.
    chunks = known.unionAll(asked.withColumn("_event", no_event)).groupBy("_key", "_chunk").agg(F.max("_held").alias("_held"))
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    entering = chunks.select("_key", "_chunk", F.lit(None).cast("long").alias("_at"), no_event.alias("_event"), F.last("_held", ignorenulls=True).over(earlier).alias("_held"))

    rows = known.unionAll(asked).unionAll(entering.where("_held IS NOT NULL"))
    upto = _all_before_and_self("_key", "_chunk").orderBy(F.col("_at").asc_nulls_first(), F.col("_event").isNotNull(), "_held")
    answered = rows.withColumn("_held", F.last("_held", ignorenulls=True).over(upto)).where("_event IS NOT NULL")
    return answered.select("_event.*", F.col("_held.value").alias(value))


def busiest_span(rows: DataFrame, key: str, ts: str, seconds: int = 60, chunk_seconds: int = 600) -> DataFrame:
    """``key``, ``requests``, ``peak`` and ``peak_start`` of every key: the most rows
    within any span of ``seconds``, its end excluded, and the first time from which
    such a span holds them.  Rows without a key or time take no part.

    Rows of one time are counted first.  Every time then adds its rows, and takes
    them away again one span later.  Just before it does, the running sum is what the
    span that begins there holds.  The first span of each chunk is also added to the
    chunk before, whose last spans reach into it.
    """
    width, span = chunk_seconds * SECOND, seconds * SECOND
    if span > width:
        raise ValueError("a chunk must not be shorter than the span")
    counted = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, F.unix_micros(ts).alias("_start")).agg(F.count(F.lit(1)).alias("_n"))
    start, chunk = F.col("_start"), F.floor(F.col("_start") / width)

    def step(chunk: Column, at: Column, change: Column, ends: bool) -> Column:
        return F.struct(chunk.alias("chunk"), at.alias("at"), F.lit(ends).alias("ends"), change.alias("change"))

    steps = F.array(
        step(chunk, start, F.col("_n"), False),
        step(chunk, start + span, -F.col("_n"), True),
        F.when(start - chunk * width < span, step(chunk - 1, start, F.col("_n"), False)),
    )
    moves = counted.select(key, F.inline(F.filter(steps, lambda s: s.isNotNull())))
    # What ends at a time goes before what begins there: the span's end is excluded.
    upto = _all_before_and_self(key, "chunk").orderBy("at", F.col("ends").desc())
    held = F.sum("change").over(upto) - F.col("change")
    spans = moves.select(key, "at", "ends", "change", held.alias("held")).where("ends")
    best = F.max(F.struct("held", (-(F.col("at") - span)).alias("earlier")))
    return spans.groupBy(key).agg(F.sum(-F.col("change")).alias("requests"), best.alias("_best")).select(
        key, "requests", F.col("_best.held").alias("peak"), F.timestamp_micros(-F.col("_best.earlier")).alias("peak_start")
    )
