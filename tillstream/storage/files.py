"""File operations using the cluster's Hadoop configuration, for any file system Spark supports."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system containing `root`. Paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def url(self, path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        entries = self._system.listStatus(self._path(path))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        temp_path = f"{path}.{uuid4().hex}.pending"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = self.move(temp_path, path)
        if not created:
            self._system.delete(self._path(temp_path), False)
        return created

    def move(self, source_path: str, target_path: str) -> bool:
        """Rename a file or folder. Return False if the target already exists."""
        if self.exists(target_path):
            return False
        return self._system.rename(self._path(source_path), self._path(target_path))

    def set_modified(self, path: str, modified_at: datetime) -> None:
        self._system.setTimes(self._path(path), int(modified_at.timestamp() * 1000), -1)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = f"{prefix}-{uuid4().hex}"
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))
        return self.url(path)

    def _path(self, path: str):
        return self._path_class(self.url(path))
