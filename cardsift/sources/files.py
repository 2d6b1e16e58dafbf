"""File system operations missing from the DataFrame API, for any storage that Spark can access."""

from __future__ import annotations

from contextlib import closing
from functools import lru_cache
from types import SimpleNamespace

from py4j.java_gateway import JVMView
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop_classes(jvm: JVMView) -> SimpleNamespace:
    """Return Hadoop class handles, cached because resolving each name segment is a slow Py4J round trip."""
    return SimpleNamespace(
        Path=jvm.org.apache.hadoop.fs.Path,
        GlobFilter=jvm.org.apache.hadoop.fs.GlobFilter,
    )


def file_stream_options(max_bytes: int | None) -> dict[str, object]:
    """Return options to stream files recursively and regardless of age.

    By default Spark skips files more than a week older than the newest one.
    """
    rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return {"recursiveFileLookup": True, "maxFileAge": "365000d"} | rate_limit


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = _hadoop_classes(spark._jvm)
        path = self._hadoop.Path(location)
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.file_system.makeQualified(path)

    @property
    def uri(self) -> str:
        return self.path.toString()

    def create(self) -> None:
        self.file_system.mkdirs(self.path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching a glob, or an empty list if the directory is missing."""
        if not self.file_system.exists(self.path):
            return []
        statuses = self.file_system.listStatus(
            self.path, self._hadoop.GlobFilter(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def touch(self, name: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        with closing(
            self.file_system.create(self._hadoop.Path(self.path, name), False)
        ) as file:
            file.write(content)
