"""Directory operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A path bound to its Hadoop ``FileSystem``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._path_class(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def create(self) -> None:
        self._files.mkdirs(self._handle)

    def names(self) -> Iterator[str]:
        """List the names of direct children, excluding those Spark treats as hidden."""
        statuses = self._files.listStatus(self._handle) if self.exists() else ()
        child_names = (status.getPath().getName() for status in statuses)
        return (name for name in child_names if not name.startswith(("_", ".")))

    def is_complete(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self._files.exists(self._path_class(self._handle, "_SUCCESS"))

    def changed_at(self) -> int:
        """Return the modification time of this file or directory, in epoch milliseconds."""
        return self._files.getFileStatus(self._handle).getModificationTime()

    def add_file(self, name: str, contents: bytes) -> str:
        """Write a small new file to the directory and return its path."""
        stream = self._files.create((self / name)._handle, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        return (self / name).path

    def move_to(self, target: HadoopPath) -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Only use on directories the caller created during this run."""
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._handle)
