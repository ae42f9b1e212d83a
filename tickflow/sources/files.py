"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for a given path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self.hadoop = self.resolve(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def resolve(self, path: str) -> JavaObject:
        """Convert a path string to a Hadoop `Path`."""
        return self._path_class(path)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self.hadoop.exists(self.resolve(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self.hadoop.mkdirs(self.resolve(path))

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return sorted names matching a glob, or an empty list if the directory is missing."""
        return sorted(
            status.getPath().getName() for status in self._glob(directory, pattern)
        )

    def has_match(self, directory: str, pattern: str) -> bool:
        """Return whether any entry in a directory matches a glob."""
        return len(self._glob(directory, pattern)) > 0

    def any_data_file(self, directory: str) -> str | None:
        """Return the path of any file in a directory that Spark would read, or None."""
        return next(
            (status.getPath().toString() for status in self._glob(directory, "[^._]*")),
            None,
        )

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories. `target` must not exist."""
        self.hadoop.mkdirs(self.resolve(target).getParent())
        if not self.hadoop.rename(self.resolve(source), self.resolve(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 text file."""
        stream = self.hadoop.create(self.resolve(path))
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self.hadoop.open(self.resolve(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def _glob(self, directory: str, pattern: str) -> Sequence[JavaObject]:
        return self.hadoop.globStatus(self.resolve(f"{directory}/{pattern}")) or []
