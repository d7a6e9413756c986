"""File system operations not provided by DataFrame readers and writers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return `path` as an absolute path without the URI scheme and authority."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.partial")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


class ManagedFolder(FileSystem):
    """A new, uniquely named folder under `parent`. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str = "orderloom"):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"

    def remove(self) -> None:
        self._files.delete(self._path(self.path), True)
