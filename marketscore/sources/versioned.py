"""Tables kept as numbered, immutable versions under one folder.

A write goes to ``<root>/version=<n+1>``; Spark marks a finished write with a
``_SUCCESS`` file, and only finished versions are ever read. A stopped write
therefore never replaces the current version, and a rerun simply writes the next
one. Folders are listed through Arrow's file systems, so the root may be local,
HDFS or object storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PREFIX = "version="


def _list_versions(spark: SparkSession, root: str) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    filesystem = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not filesystem.exists(folder):
        return []
    done = []
    for entry in filesystem.listStatus(folder):
        name = entry.getPath().getName()
        if entry.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            if filesystem.exists(spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")):
                done.append(int(name[len(PREFIX):]))
    return sorted(done)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:06d}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest finished version, or None when there is none."""
    versions = _list_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def next_version_path(spark: SparkSession, root: str) -> str:
    """Path the next version is written to."""
    versions = _list_versions(spark, root)
    return version_path(root, (versions[-1] if versions else 0) + 1)
