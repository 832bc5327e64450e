"""Shared work folders and small file-system helpers.

Jobs that write (sinks, tables, shards, streams) need a folder every executor
can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; jobs read it from the session and never fall back to
a machine-local folder there.  Only a local-mode session without the setting
gets a fresh temporary folder (tests and laptop runs).

File-system calls go through Spark's own file-system layer, so that object
stores, cluster file systems and local paths all behave the same.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Sets a
    temporary one only for a local-mode session that has none.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a folder "
                "shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="weblake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root (not created yet)."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (scheme and authority added)."""
    fs, p = _jvm_path(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that fit a glob pattern; nothing is read."""
    fs, p = _jvm_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, read from a new table in the shared folder: worked out once,
    and safe when executors are lost."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def refuse_overlap(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Raise when ``output`` equals or contains one of ``inputs``.

    Writing with overwrite to such a path would delete the input before it is
    read.
    """
    out = qualify(spark, output).rstrip("/") + "/"
    for src in inputs:
        s = qualify(spark, src).rstrip("/") + "/"
        if s.startswith(out):
            raise ValueError(f"output path {output!r} contains input {src!r}")
