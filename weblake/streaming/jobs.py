"""Structured Streaming jobs over arriving files.

Every job reads a folder of arriving Parquet files with a declared schema,
keeps its progress (and any aggregation state) in a checkpoint folder, and
writes each micro-batch with ``foreachBatch`` into a folder named after the
batch id, replacing it.  A batch replayed after a stop or failure therefore
rewrites the same folder: no row is lost or landed twice.

Aggregating jobs emit only changed groups (update mode); the current result
is the newest emitted value of each group (``latest``).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake import storage
from weblake.functions import useragent as ua
from weblake.functions import weblog as wl
from weblake.functions.text import tokens_of
from weblake.operators.weblog import classify_lines

ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ACTION_COLUMNS = "action_id BIGINT, user_id BIGINT, item_id BIGINT, action STRING, action_ts TIMESTAMP, platform STRING, search_term STRING"

#: Input of one micro-batch, at least one file.
BATCH_BYTES = 8 << 30

#: Batches after which a counting stream stores all its current values.
PERIOD = 50

TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

LANDED_COLUMNS = [
    "log_file", "line_no", "client_ip", "ts", "method", "url", "protocol", "status", "bytes_sent", "host",
    "referrer", "user_agent", "forwarded_for", "upstream_addr", "upstream_status", "upstream_time",
    "request_time", "received_at",
]


def arriving(spark: SparkSession, src: str, schema: T.StructType, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream of the Parquet files arriving under ``src`` (oldest first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(src)
    )


def _run(query_writer, available_now: bool = True, state_partitions: int | None = None):
    """Start a query (and, for an available-now trigger, wait for it).

    ``state_partitions`` sets the number of state-store partitions of a new
    query (Spark pins it in the checkpoint at the first start); the session
    setting is restored right after the query starts.
    """
    w = query_writer.trigger(availableNow=True) if available_now else query_writer
    spark = SparkSession.getActiveSession()
    old = spark.conf.get("spark.sql.shuffle.partitions") if state_partitions else None
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = w.start()
    finally:
        if state_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", old)
    if available_now:
        q.awaitTermination()
    return q


def ingest_logs(
    spark: SparkSession, src: str, dst: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES, available_now: bool = True
):
    """Land parsed log lines under ``dst/kind=clean`` and rejects with their
    reason under ``dst/kind=quarantine``, one folder per batch."""
    stream = arriving(spark, src, ACCESS_LINES_SCHEMA, bytes_per_batch)

    def land(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, keep=["log_file", "line_no", "line", "received_at"])
        kind = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
        (
            classified.withColumn("kind", kind)
            .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
            .write.mode("overwrite")
            .partitionBy("kind")
            .parquet(f"{dst}/batch={batch_id}")
        )

    return _run(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), available_now)


def landed(spark: SparkSession, dst: str) -> DataFrame:
    """The landed clean table of ``ingest_logs``."""
    return spark.read.parquet(dst).where(F.col("kind") == "clean").select(*LANDED_COLUMNS)


def quarantined(spark: SparkSession, dst: str) -> DataFrame:
    return spark.read.parquet(dst).where(F.col("kind") == "quarantine").select(
        "log_file", "line_no", "line", "reason", "received_at"
    )


def declare_landed_actions(spark: SparkSession, table: str, path: str, buckets: int = 64) -> None:
    """The table that ``ingest_actions`` lands in, hashed by event id into ``buckets``, with
    one partition for each batch.  Declaring it over a path that holds rows finds them again."""
    storage.make_dirs(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ACTION_COLUMNS}, batch BIGINT) USING parquet PARTITIONED BY (batch) "
        f"CLUSTERED BY (action_id) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def ingest_actions(
    spark: SparkSession, src: str, table: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES, available_now: bool = True
):
    """Land each user action once, however often and however late it is delivered again.

    A batch is compared with the ids of all earlier batches in the landed table, so
    the stream keeps no state and needs no limit in time.  The table is stored in
    buckets by id: only the batch is shuffled, and of the table only ids are read.  A
    replayed batch is compared with the same batches again and replaces its own rows.
    """
    buckets = int(spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        session.catalog.refreshTable(table)
        once = batch.repartition(buckets, "action_id").dropDuplicates(["action_id"])
        earlier = session.table(table).where(F.col("batch") < batch_id).select("action_id")
        new = once.join(earlier, "action_id", "left_anti").select(*batch.columns, F.lit(batch_id).cast("long").alias("batch"))
        new.write.insertInto(table, overwrite=True)

    stream = arriving(spark, src, T._parse_datatype_string(ACTION_COLUMNS), bytes_per_batch)
    return _run(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), available_now)


def landed_actions(spark: SparkSession, table: str) -> DataFrame:
    """The landed events, each once."""
    spark.catalog.refreshTable(table)
    return spark.table(table).drop("batch")


def _upsert_log(stream: DataFrame, keys: list[str], dst: str, checkpoint: str, available_now: bool, state_partitions: int | None):
    """Writes changed groups to ``dst/changes``, one folder per batch.

    The last batch of every period also stores the newest values of all groups in
    ``dst/whole``, so that readers never go back further than one period.
    """
    values = [c for c in stream.columns if c not in keys]

    def write(batch: DataFrame, batch_id: int) -> None:
        period = batch_id // PERIOD
        batch.write.mode("overwrite").parquet(f"{dst}/changes/period={period}/batch={batch_id}")
        if batch_id % PERIOD == PERIOD - 1:
            # A replayed batch must not read the folder that it replaces.
            newest = latest(batch.sparkSession, dst, keys, values, before=period)
            newest.write.mode("overwrite").parquet(f"{dst}/whole/period={period}")

    writer = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, state_partitions)


def latest(spark: SparkSession, dst: str, keys: list[str], values: list[str], before: int | None = None) -> DataFrame:
    """Newest emitted values per key of an update-mode job's output: those of the
    last finished whole table (of a period earlier than ``before``, if given) and
    the changes since."""
    numbers = lambda pattern: [int(re.search(r"period=(\d+)", path)[1]) for path in storage.matching(spark, f"{dst}/{pattern}")]
    whole = max((p for p in numbers("whole/period=*/_SUCCESS") if before is None or p < before), default=-1)
    changed = [f"{dst}/changes/period={p}" for p in numbers("changes/period=*") if p > whole]
    parts = [spark.read.parquet(path).select(*keys, *values, F.col("batch").cast("long").alias("batch")) for path in changed]
    if whole >= 0:
        parts.append(spark.read.parquet(f"{dst}/whole/period={whole}").select(*keys, *values, F.lit(-1).cast("long").alias("batch")))
    newest = reduce(DataFrame.unionAll, parts).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def word_count_stream(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """The batch word count, unchanged, over arriving text rows; one counter
    per distinct word lives in the state store."""
    stream = arriving(spark, src, TEXT_SCHEMA, bytes_per_batch)
    counts = stream.select(F.explode(tokens_of(F.col("content"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _upsert_log(counts, ["word"], dst, checkpoint, available_now, state_partitions)


def browser_count_stream(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Requests per browser over arriving raw lines, kept current."""
    stream = arriving(spark, src, ACCESS_LINES_SCHEMA, bytes_per_batch)
    agent = wl.field_after(F.col("line"), '"', 7)
    counts = stream.select(ua.browser(agent).alias("browser")).groupBy("browser").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _upsert_log(counts, ["browser"], dst, checkpoint, available_now, state_partitions)


def status_class(status) -> F.Column:
    hundreds = F.floor(status / 100)
    return (
        F.when(hundreds == 2, "2xx").when(hundreds == 3, "3xx").when(hundreds == 4, "4xx")
        .when(hundreds == 5, "5xx").otherwise("other")
    )


def traffic_window_stream(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    lateness: str = "7 days 1 hour",
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Requests per five-minute window of log time and status class.

    The watermark trails the newest log time by ``lateness``: lines up to that
    late are counted, and state of older windows is dropped.  A line dated after it
    was received counts in the window it names, but for the watermark its time is
    that of its receipt, so that one wrong clock does not make others late.  Read
    the result with ``traffic_windows``.
    """
    from weblake.operators.weblog import parse_access_log

    stream = arriving(spark, src, ACCESS_LINES_SCHEMA, bytes_per_batch)
    parsed = parse_access_log(stream).withColumn("seen", F.least("ts", "received_at"))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 300) * 300)
    counts = (
        parsed.withWatermark("seen", lateness)
        .groupBy(F.window("seen", "5 minutes").alias("w"), start.alias("window_start"), status_class(F.col("status")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("seen"), "window_start", "status_class", "requests")
    )
    return _upsert_log(counts, ["seen", "window_start", "status_class"], dst, checkpoint, available_now, state_partitions)


def traffic_windows(spark: SparkSession, dst: str) -> DataFrame:
    """Newest counts of ``traffic_window_stream``."""
    parts = latest(spark, dst, ["seen", "window_start", "status_class"], ["requests"])
    return parts.groupBy("window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"), "status_class").agg(
        F.sum("requests").alias("requests")
    )
