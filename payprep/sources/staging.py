"""Stage a table once to a fixed location and serve reads from the copy.

A target folder holds attempts, ``attempt-<time>-<id>``. Spark's commit
protocol writes ``_SUCCESS`` into an attempt only after every task committed,
so an attempt with that marker is a complete copy. Staging reuses the earliest
complete attempt; if there is none (never staged, or a stopped run left only
an incomplete attempt) it writes a new attempt. Nothing is deleted: an
incomplete attempt is ignored, and a complete one is never rewritten, so a
rerun leaves the target unchanged.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.session import shared_dir

ATTEMPT_PREFIX = "attempt-"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that a task writes without sorting; beyond that many it sorts the rest.
OPEN_FILES = 8


def _filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem of ``path``: the same storage layer Spark writes with."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` from its storage's root on, without scheme and host."""
    fs, hpath = _filesystem(spark, path)
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def complete_attempts(spark: SparkSession, target: str) -> list[str]:
    """Folders under ``target`` holding a complete copy, earliest first."""
    fs, root = _filesystem(spark, target.rstrip("/"))
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(ATTEMPT_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
            if fs.exists(marker):
                done.append(child.toString())
    return sorted(done)


@contextmanager
def _open_files(spark: SparkSession, n: int):
    """Let a task write to ``n`` partitions' files at once, instead of sorting its rows by partition first."""
    before = spark.conf.get(OPEN_FILES_CONF, None)
    if n:
        spark.conf.set(OPEN_FILES_CONF, str(n))
    try:
        yield
    finally:
        if n and before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        elif n:
            spark.conf.set(OPEN_FILES_CONF, before)


def stage_once(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    write_options: dict[str, str] | None = None,
    read_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` under ``target`` unless a complete copy exists; read it back.

    Reading back from storage also cuts the plan's lineage, so later stages
    never recompute this one, even after losing executors. Text formats hold no
    types, so they are read with those of ``df``.
    """
    spark = df.sparkSession
    done = complete_attempts(spark, target)
    if not done:
        name = f"{ATTEMPT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{target.rstrip('/')}/{name}"
        writer = df.write.mode("errorifexists").format(fmt).options(**(write_options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _open_files(spark, OPEN_FILES if partition_by else 0):
            writer.save(path)
        done = complete_attempts(spark, target)
    reader = spark.read.format(fmt).options(**(read_options or {}))
    return (reader if fmt == "parquet" else reader.schema(df.schema)).load(done[0])


def staging_target(spark: SparkSession, source: str, name: str) -> str:
    """The fixed folder for the staged copy of the files at ``source``.

    It depends on the files' paths, sizes and times of change, so a rerun finds
    its copy and changed input gets another one. No file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("*"), F.sum(state)).first()
    return f"{shared_dir(spark)}/payprep-staged/{name}/{n}-{total}"


def staged_copies(spark: SparkSession, folder: str) -> list[str]:
    """The complete copy of every target in ``folder``, in order of the targets' names."""
    fs, root = _filesystem(spark, folder)
    targets = sorted(s.getPath().toString() for s in fs.listStatus(root)) if fs.exists(root) else []
    return [done[0] for t in targets if (done := complete_attempts(spark, t))]


def latest_staged(spark: SparkSession, folder: str) -> str | None:
    """Of the targets in ``folder``, the complete copy of the last by name, if any."""
    return next(reversed(staged_copies(spark, folder)), None)
