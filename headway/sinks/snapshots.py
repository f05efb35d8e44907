"""Versioned table snapshots under a shared folder.

A job that updates a table (the feed catalog, its run log) never
rewrites the previous version: it writes a new ``version=<stamp>`` folder
and readers take the newest complete one.  A snapshot becomes visible
only when Spark's commit protocol writes its ``_SUCCESS`` marker, so a
failed or retried job never exposes a partial version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    now = time.time_ns()
    return f"version={time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}-{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and return its path."""
    path = f"{table_root.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def list_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if p.getName().startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.toString())
    return sorted(out)


def read_latest(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest complete version of a table, or None when there is none."""
    versions = list_versions(spark, table_root)
    return spark.read.parquet(versions[-1]) if versions else None
