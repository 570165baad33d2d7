"""Folders on the storage that Spark reads and writes, local or distributed."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolved(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _resolved(spark, path)
    return files.exists(target)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order; none if it does not exist."""
    files, target = _resolved(spark, path)
    if not files.exists(target):
        return []
    return sorted(entry.getPath().getName() for entry in files.listStatus(target) if entry.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    files, target = _resolved(spark, path)
    files.delete(target, True)
