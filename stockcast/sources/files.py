"""Lightweight file operations on the Hadoop file system that Spark resolves for a path."""

from functools import cached_property

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._gateway = spark.sparkContext._gateway

    @cached_property
    def _plain_fs(self) -> JavaObject:
        """The raw file system, used because checksum files cannot be renamed atomically with their data."""
        has_checksum_files = is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        return self._fs.getRawFileSystem() if has_checksum_files else self._fs

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme and with ``..`` segments resolved."""
        return (
            self._path(path)
            .makeQualified(self._fs.getUri(), self._fs.getWorkingDirectory())
            .toString()
        )

    def contains(self, directory: str, path: str) -> bool:
        """Return whether ``path`` is ``directory`` or one of its descendants."""
        return f"{self.qualified(path)}/".startswith(
            f"{self.qualified(directory).rstrip('/')}/"
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory."""
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        return (
            self._fs.getFileStatus(self._path(path)).getLen()
            if self.exists(path)
            else 0
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in self._paths(self._fs.listStatus(self._path(directory)))
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return self._paths(self._fs.globStatus(self._path(pattern)))

    def move(self, source: str, target: str) -> None:
        """Rename a file."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._plain_fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically. Readers see either the old or the new text, even after a crash."""
        temp_path = self._path(f"{path}.draft")
        stream = self._plain_fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._plain_fs.rename(temp_path, self._path(path)):
            self._rename_over(temp_path, self._path(path))

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        """Rename onto an existing file. Unlike a local disk, HDFS and object stores need an explicit overwrite."""
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            self._plain_fs, source, target, rename_options
        )

    def delete(self, path: str) -> None:
        """Recursively delete a path. Use ``scratch.delete_scratch`` instead, which checks ownership first."""
        self._fs.delete(self._path(path), True)

    def delete_on_exit(self, path: str) -> None:
        """Mark a directory for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._path(path))

    def _paths(self, statuses: JavaArray | None) -> list[str]:
        """Fetch the paths of a listing from the JVM in bulk, avoiding several Py4J calls per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
