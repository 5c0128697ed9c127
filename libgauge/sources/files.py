"""File utilities for any file system Spark is configured to use (local, HDFS, object stores)."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for listing directories and reading or publishing table metadata files."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def is_file(self, location: str) -> bool:
        """Return whether the path exists and is a file."""
        fs, path = self._open(location)
        return fs.isFile(path)

    def qualified(self, location: str) -> str:
        """Return the location as a fully qualified URI."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toString()

    def exists(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches any file or directory."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last base name that matches a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if the target exists.

        Only HDFS rejects an existing target as part of the rename. On other file systems, concurrent writers can
        race past the existence check without detecting the conflict.
        """
        fs, path = self._open(location)
        temp_path = self._path_class(path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def _open(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def _matches(self, pattern: str):
        fs, path = self._open(pattern)
        return fs.globStatus(path) or []
