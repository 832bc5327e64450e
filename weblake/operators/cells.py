"""A versioned wide-column store as bulk DataFrame operations.

The store is a long table ``cells(row_key, family, qualifier, version,
value)``: one row per cell version.  Row keys compare as strings; the highest
version of a cell is its current value; a put at an existing version replaces
that version; nothing is deleted.

* ``to_cells`` turns a wide table into sparse cells (NULL makes no cell).
* ``scan`` / ``versions`` pick the newest version(s) of every cell.
* ``put`` applies ordered batches of puts in one pass (no per-batch loop).
* ``write_ranges`` / ``key_range`` keep the store in sorted, non-overlapping
  key ranges and read only the ranges a request overlaps.
* ``to_rows`` gives one row per key with a map per family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblake.operators.ranking import top_k_per_group

CELL = ["row_key", "family", "qualifier"]
COORD = CELL + ["version"]
COLUMNS = COORD + ["value"]


def to_cells(df: DataFrame, row_key: Column, version: Column, families: dict[str, dict[str, Column]]) -> DataFrame:
    """One cell per non-NULL value of the declared columns.

    ``families`` maps a family to ``{qualifier: value expression}``; values
    are stored as strings.
    """
    entries = [
        F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), expr.cast("string").alias("value"))
        for fam, cols in families.items()
        for q, expr in cols.items()
    ]
    return (
        df.select(row_key.alias("row_key"), version.alias("version"), F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull())
        .select(*COLUMNS)
    )


def scan(cells: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Newest version of every cell, optionally for some (family, qualifier)
    columns only.  A max-by aggregation, combined per task before the shuffle."""
    if columns:
        cond = None
        for fam, q in columns:
            c = (F.col("family") == fam) & (F.col("qualifier") == q)
            cond = c if cond is None else cond | c
        cells = cells.where(cond)
    newest = cells.groupBy(*CELL).agg(F.max_by(F.struct("version", "value"), "version").alias("_n"))
    return newest.select(*CELL, "_n.version", "_n.value")


def versions(cells: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` versions of each cell with ``rank`` 1 for the newest."""
    ranked = top_k_per_group(cells, CELL, [F.col("version").desc()], n)
    return ranked.select(*CELL, "rank", "version", "value")


def periods(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key and longest time in which none of its ``qualifiers`` changes:
    ``row_key``, ``valid_from``, ``valid_to`` (NULL for the last) and a column for each.

    A qualifier is NULL before its first version.  Versions of one time count together,
    and one that repeats the value starts no new row.
    """
    tracked = cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))
    changes = tracked.groupBy("row_key", "version").agg(*(F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers))
    order = Window.partitionBy("row_key").orderBy("version")
    values = F.struct(*(F.last(q, ignorenulls=True).over(order).alias(q) for q in qualifiers))
    held = changes.select("row_key", "version", values.alias("now")).withColumn("before", F.lag("now").over(order))
    kept = held.where(~F.col("now").eqNullSafe(F.col("before")))
    return kept.select("row_key", F.timestamp_millis("version").alias("valid_from"), F.timestamp_millis(F.lead("version").over(order)).alias("valid_to"), "now.*")


def get_rows(current: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Cells of the rows named in ``keys`` (each once however often named)."""
    wanted = keys.select(F.col(key).alias("row_key")).distinct()
    return current.join(wanted, "row_key", "left_semi")


def put(
    cells: DataFrame, batches: DataFrame, families: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply batches of puts (ascending ``batch_no``) to a store.

    A put naming another family is rejected (``unknown_family``).  Within a
    batch, equal puts at one coordinate count once; puts there with different
    values are all rejected (``conflicting_values``).  An accepted put adds its
    cell or replaces the value at that exact version; the latest batch wins.

    Returns ``(store, rejected)``; ``rejected`` carries the put, its batch and
    the reason.
    """
    known = F.col("family").isin(*families)
    valid = batches.where(known)
    per_coord = valid.groupBy("batch_no", *COORD).agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    accepted = per_coord.where(F.col("_lo") == F.col("_hi"))
    conflicts = per_coord.where(F.col("_lo") != F.col("_hi")).select("batch_no", *COORD)
    latest = accepted.groupBy(*COORD).agg(F.max_by("_lo", "batch_no").alias("value"))
    store = cells.select(*COLUMNS).join(latest.select(*COORD), COORD, "left_anti").unionByName(
        latest.select(*COLUMNS)
    )
    rejected = (
        batches.where(~known)
        .select("batch_no", *COLUMNS, F.lit("unknown_family").alias("reason"))
        .unionByName(
            valid.join(conflicts, ["batch_no", *COORD], "left_semi").select(
                "batch_no", *COLUMNS, F.lit("conflicting_values").alias("reason")
            )
        )
    )
    return store, rejected


#: Cells in a key range of a stored table, some tens of megabytes.
CELLS_PER_RANGE = 1_000_000


def write_ranges(cells: DataFrame, path: str, n: int | None = None) -> None:
    """Store cells in ``n`` sorted, non-overlapping row-key ranges, by default one
    for every ``CELLS_PER_RANGE`` cells.

    Range-partitions by row key (sampled bounds), sorts each range, and writes
    it under ``range_no=<k>``; a small ``_ranges`` index records each range's
    first and last key.
    """
    n = n or max(1, -(-cells.count() // CELLS_PER_RANGE))
    ranged = cells.repartitionByRange(n, "row_key").withColumn("range_no", F.spark_partition_id())
    (
        ranged.sortWithinPartitions("range_no", *COORD)
        .write.mode("overwrite")
        .partitionBy("range_no")
        .parquet(path)
    )
    spark = cells.sparkSession
    stored = spark.read.parquet(path)
    stored.groupBy("range_no").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key")
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/_ranges")


def key_range(spark: SparkSession, path: str, start: str, stop: str) -> DataFrame:
    """Cells with ``start <= row_key < stop`` from a ranged store, reading only
    the ranges that overlap the request (partition pruning), with the key
    filter pushed into the Parquet scan."""
    index = spark.read.parquet(f"{path}/_ranges")
    # The index has one row per range, a bound the writer fixed.
    hits = [
        r["range_no"]
        for r in index.where((F.col("first_key") < stop) & (F.col("last_key") >= start)).collect()
    ]
    data = spark.read.parquet(path)
    return data.where(
        F.col("range_no").isin(hits) & (F.col("row_key") >= start) & (F.col("row_key") < stop)
    ).select(*COLUMNS)


def to_rows(current: DataFrame, families: list[str]) -> DataFrame:
    """One row per row key; each family a map of qualifier to value, NULL when
    the row has no cell in that family."""
    aggs = []
    for fam in families:
        entries = F.collect_list(F.when(F.col("family") == fam, F.struct("qualifier", "value")))
        aggs.append(entries.alias(f"_{fam}"))
    grouped = current.groupBy("row_key").agg(*aggs)
    return grouped.select(
        "row_key",
        *[
            F.when(F.size(f"_{fam}") > 0, F.map_from_entries(f"_{fam}")).alias(fam)
            for fam in families
        ],
    )
