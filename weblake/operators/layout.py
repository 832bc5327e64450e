"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_out(df: DataFrame, partitions: int, by: list[str]) -> DataFrame:
    """The same rows in ``partitions`` partitions, dealt by a hash of ``by``.

    Per-row work such as regex parsing runs one task per input split, so a small
    file with a single row group keeps one core busy.  Spreading shuffles whole
    rows; large inputs have splits enough and are better read as they are.
    """
    return df.repartition(partitions, F.xxhash64(*by))
