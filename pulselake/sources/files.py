"""File system helpers that use the session's Hadoop configuration on the driver and Arrow in executor tasks."""

from __future__ import annotations

import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
IN_MEMORY_BYTES = 16 << 20
# By default, a streaming file source skips files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, location = hadoop_path(spark, path)
    file_system.mkdirs(location)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary directory. Use only for a randomly named directory the caller just created."""
    file_system, location = hadoop_path(spark, path)
    file_system.delete(location, True)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly inside a folder; none if it does not exist."""
    file_system, location = hadoop_path(spark, path)
    if not file_system.exists(location):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(location)]


def size_bytes(spark: SparkSession, path: str) -> int:
    file_system, location = hadoop_path(spark, path)
    return file_system.getContentSummary(location).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that all nodes resolve it consistently."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


class TaskFileResolver:
    """Resolves fully qualified paths inside a Python task, caching one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[arrow_fs.FileSystem, str]] = {}

    def resolve(self, location: str) -> tuple[arrow_fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", location, re.DOTALL
        ).groups("")
        root = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._roots:
            self._roots[root] = arrow_fs.FileSystem.from_uri(root)
        file_system, prefix = self._roots[root]
        return file_system, prefix.rstrip("/") + path

    @contextmanager
    def fetch(self, location: str) -> Iterator[BinaryIO]:
        """Yield a temporary local copy of a file, spilling to disk if it is large.

        Storage errors are raised here rather than in the code that reads the copy.
        """
        file_system, path = self.resolve(location)
        with tempfile.SpooledTemporaryFile(IN_MEMORY_BYTES) as temp_file:
            with file_system.open_input_file(path) as source_file:
                shutil.copyfileobj(source_file, temp_file, IN_MEMORY_BYTES)
            temp_file.seek(0)
            yield temp_file
