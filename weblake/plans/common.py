"""Shared helpers for the named jobs: reading input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblake.operators.layout import spread_out

#: Session setting: number of partitions to spread raw lines over before parsing.
SPREAD_SETTING = "spark.weblake.linePartitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str, by: str) -> DataFrame:
    """A table of raw lines, spread over as many partitions as ``SPREAD_SETTING``
    asks for; without the setting, split as it is stored."""
    rows, partitions = read_table(spark, data_dir, name), spark.conf.get(SPREAD_SETTING, None)
    return spread_out(rows, int(partitions), [by]) if partitions else rows
