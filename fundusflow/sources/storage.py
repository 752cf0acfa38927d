"""Files that executors write and read by themselves, in whatever file system the cluster uses."""

from __future__ import annotations

import re

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path. Without a scheme, it belongs to the cluster's default file system."""
    if re.match(r"\w[\w+.-]*:", path):
        return path
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(hadoop).makeQualified(target).toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().toString() for status in found or ()]


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """The bytes in a folder, and how many folders are in it; nothing if it does not exist."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return 0, 0
    summary = fs.getContentSummary(target)
    return summary.getLength(), summary.getDirectoryCount() - 1


def open_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a full URI, and the path in it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return pafs.FileSystem.from_uri(uri)
