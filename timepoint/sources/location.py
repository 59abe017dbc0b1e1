"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """Recursive file count and total size of a directory."""

    files: int
    bytes: int


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        child = HadoopPath(self.spark, f"{self.path}/{name}")
        child.file_system = self.file_system
        return child

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return sorted(path.getName() for path in paths)

    def values_of(self, column: str) -> list[str]:
        """Return the sorted partition values of the ``<column>=<value>`` subdirectories."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def usage(self) -> StorageUsage:
        summary = self.file_system.getContentSummary(self.hadoop_path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def has(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self.file_system.globStatus((self / pattern).hadoop_path))

    def holders_of(self, name: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain an entry called ``name``."""
        statuses = self.file_system.globStatus((self / f"*/{name}").hadoop_path) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: HadoopPath) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Only use this on paths that the caller created."""
        self.file_system.delete(self.hadoop_path, True)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files only."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
