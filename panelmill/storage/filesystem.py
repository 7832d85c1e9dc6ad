"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob, in ascending order."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, or None if nothing matches."""
        entries = self._fs.globStatus(self._path(pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if `path` already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/_{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove(self, folder: str) -> None:
        self._fs.delete(self._path(folder), True)
