"""Committed snapshot folders on any Hadoop file system.

A job that updates a curated table writes a complete new snapshot named after the batch it
applies, into a fresh attempt folder; Spark's output committer drops ``_SUCCESS`` in it only
once every task has committed. An attempt without that marker is an interrupted run: readers
ignore it and a restart writes a new attempt beside it, so nothing is ever deleted, and a batch
whose snapshot is committed is never applied twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written Spark output."""
    p, fs = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def committed_snapshots(spark: SparkSession, root: str, prefix: str = "batch=") -> list[str]:
    """Batch ids under ``root`` that hold a committed attempt, in ascending order."""
    return [
        name[len(prefix):]
        for name in list_children(spark, root)
        if name.startswith(prefix) and committed_attempt(spark, f"{root}/{name}")
    ]


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def new_attempt(path: str) -> str:
    """A new folder under ``path``; later ones sort after earlier ones."""
    return f"{path}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def committed_attempts(spark: SparkSession, path: str) -> list[str]:
    """All committed ``attempt=`` folders under ``path``, oldest first."""
    return [f"{path}/{name}" for name in list_children(spark, path)
            if name.startswith("attempt=") and is_committed(spark, f"{path}/{name}")]


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first committed ``attempt=`` folder under ``path``, or None."""
    return next(iter(committed_attempts(spark, path)), None)


def write_once(spark: SparkSession, path: str, write) -> str:
    """Write an output at ``path`` exactly once and return the folder holding it.

    Each try writes into a new ``attempt=<id>`` folder and nothing is ever deleted or
    overwritten: if a committed attempt exists, it is returned without writing; an attempt
    interrupted by a failure is left uncommitted and ignored by every reader.
    """
    done = committed_attempt(spark, path)
    if done:
        return done
    target = new_attempt(path)
    write(target)
    return target
