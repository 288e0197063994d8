"""Tables replaced in place by publishing numbered versions.

A table root holds ``version=<n>`` folders. A writer adds version n+1 and
leaves older versions alone; readers take the greatest version whose write
finished (it has Spark's ``_SUCCESS`` marker). Replacing the table is thus
atomic for readers, a failed write leaves the previous version current, and
old versions can be expired by the operator's retention policy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def numbered(spark: SparkSession, root: str, kind: str) -> dict[int, str]:
    """Folders named ``<kind>=<n>`` below ``root``, by their number."""
    fs, hroot, _ = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hroot)] if fs.exists(hroot) else []
    return {int(m.group(1)): f"{root}/{name}" for name in names if (m := re.match(rf"^{kind}=(\d+)$", name))}


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None when the table has none yet."""
    versions = complete_versions(spark, root)
    return spark.read.parquet(version_path(root, versions[-1])) if versions else None


def next_path(spark: SparkSession, root: str) -> str:
    """Folder of the next version, one above every version begun so far."""
    fs, hroot, _ = _fs(spark, root)
    existing = [0]
    if fs.exists(hroot):
        existing += [int(m.group(1)) for s in fs.listStatus(hroot)
                     if (m := _VERSION.match(s.getPath().getName()))]
    return version_path(root, max(existing) + 1)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Make a version visible that was not written by Spark's own table writer."""
    fs, marker, _ = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker, False).close()


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path."""
    path = next_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return path
