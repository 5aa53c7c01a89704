"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

import uuid

from pyspark.sql import SparkSession

from leadmart.functions.text import escape_glob
from leadmart.functions.times import utc_now


def unique_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._locate(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories matching a glob pattern."""
        path = self._path_class(f"{escape_glob(self.path)}/{pattern}")
        return [
            status.getPath().getName() for status in self._system.globStatus(path) or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, failing if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"Another run wrote {self.child(name)} first.")

    def _locate(self, name: str):
        return self._path_class(self.child(name))
