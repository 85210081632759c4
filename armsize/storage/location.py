"""File system access through Spark's Hadoop FileSystem client."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using Spark's default scheme and working directory."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def full_path(self) -> str:
        """Return the unescaped form of :meth:`uri`, as it appears in file listings."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds_data(self) -> bool:
        """Return whether this path contains anything besides hidden files that Spark ignores."""
        return any(not name.startswith(("_", ".")) for name in self.names())

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing in one JVM call to avoid several Py4J round trips per entry.
        paths = self._hadoop.FileUtil.stat2Paths(self._files.listStatus(self._path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        temp_path = self._hadoop.Path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was written by another job")
