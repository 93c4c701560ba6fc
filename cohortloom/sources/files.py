"""Helpers for file operations that Spark's readers and writers do not provide, on any Hadoop file system."""

from __future__ import annotations

import contextlib
import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern, or an empty list if ``folder`` is missing."""
    fs, path = get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def is_below_file_limits(
    spark: SparkSession, location: str, count: int, total_bytes: int
) -> bool:
    """Check whether a file or directory is below the file count and size limits. Stop listing at either limit."""
    fs, path = get_filesystem_and_path(spark, location)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext() and count > 0 and total_bytes > 0:
        status = statuses.next()
        count = count - 1 if status.isFile() else 0
        total_bytes = total_bytes - status.getLen()
    return count > 0 and total_bytes > 0


def read_first_bytes(spark: SparkSession, location: str, size: int) -> bytes:
    """Read the first ``size`` bytes of a file, decompressing it if its extension matches a compression codec."""
    fs, path = get_filesystem_and_path(spark, location)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(path)
    with contextlib.closing(
        codec.createInputStream(fs.open(path)) if codec else fs.open(path)
    ) as stream:
        return bytes(stream.readNBytes(size))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, path = get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
