"""Versioned table folders with an atomic commit marker.

Overwriting a Parquet folder in place is not atomic: a failed job can leave it
half written. A versioned table instead writes every load to a new
``version=<id>`` sub-folder and then creates one small, uniquely named marker
file under ``_commits/``. Creating a new file is atomic on HDFS and on object
stores, so readers see either the old version or the new one, never a mix. The
newest marker names the current version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def filesystem(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own form."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """Let readers of ``root`` see ``version``, whose files are complete."""
    fs, marker = filesystem(spark, f"{root.rstrip('/')}/{COMMITS}/{version}")
    out = fs.create(marker, False)
    out.write(bytearray(version_path(root, version).encode("utf-8")))
    out.close()


def commit_version(spark: SparkSession, root: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    version = new_version_id()
    target = version_path(root, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    make_current(spark, root, version)
    return target


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the committed version of the table at ``root``, or None if never committed."""
    fs, commits = filesystem(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(commits))
    return version_path(root, names[-1]) if names else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)
