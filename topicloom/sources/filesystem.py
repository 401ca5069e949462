"""Utilities for working with any file system that Spark can access."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        filesystem = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return filesystem, filesystem.makeQualified(path)

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, including the scheme."""
        return self._resolve()[1].toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._resolve()[1].depth()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_file(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.isFile(path)

    def _listed_like(self, pattern: str):
        filesystem, path = self._resolve()
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            filesystem.listStatus(path, glob_filter)
            if filesystem.isDirectory(path)
            else []
        )

    def count_like(self, pattern: str) -> int:
        """Count the direct children of this folder whose names match a glob pattern."""
        return len(self._listed_like(pattern))

    def last_like(self, pattern: str) -> str | None:
        """Return the lexicographically last name among the direct children matching a glob pattern, if any."""
        statuses = self._listed_like(pattern)
        jvm = self.spark._jvm
        if not len(statuses):
            return None
        # Fetch all paths as a single string to avoid several Py4J calls per path.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return max(f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def read_text(self) -> str:
        """Read a small text file, such as a marker."""
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        filesystem, path = self._resolve()
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        if filesystem.exists(path) or not filesystem.rename(
            temp_file._resolve()[1], path
        ):
            temp_file.remove()
            raise FileExistsError(f"another writer has made {self.path}")

    def remove(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Fail if the path already exists."""
        filesystem, path = self._resolve()
        if filesystem.exists(path):
            raise FileExistsError(self.path)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)


def open_in_task(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Location.uri`` to a PyArrow file system and path for Python workers, which cannot access the JVM."""
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
