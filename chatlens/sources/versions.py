"""Versions of a dataset: a folder each, of which readers take the newest published one."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

PUBLISHED_MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def new_version(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def mark_published(spark: SparkSession, version: str) -> None:
    """Make ``version`` current; call only after all of its writes committed."""
    p, fs = _fs(spark, f"{version}/{PUBLISHED_MARKER}")
    fs.create(p, True).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version folder under ``root``, if any."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v-")),
        reverse=True,
    )
    for name in names:
        marker, _ = _fs(spark, f"{root.rstrip('/')}/{name}/{PUBLISHED_MARKER}")
        if fs.exists(marker):
            return f"{root.rstrip('/')}/{name}"
    return None


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """All published version folders under ``root``, oldest first."""
    p, fs = _fs(spark, root)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []
    folders = [f"{root.rstrip('/')}/{name}" for name in names if name.startswith("v-")]
    return [folder for folder in folders if fs.exists(_fs(spark, f"{folder}/{PUBLISHED_MARKER}")[0])]


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write all ``tables`` into one new version under ``root`` and then make it current.

    Readers see all of them or none.  A run that is stopped leaves the version
    before it current, so that it can simply be run again.  Tables stored by
    month stay so.  Returns the version's folder.
    """
    version = new_version(root)
    for name, rows in tables.items():
        rows.write.partitionBy(*(["month"] if "month" in rows.columns else [])).parquet(f"{version}/{name}.parquet")
    mark_published(spark, version)
    return version
