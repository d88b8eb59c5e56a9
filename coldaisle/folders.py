"""File system helpers for sources and sinks, built on the Hadoop FileSystem API."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on HDFS, an object store or the local disk. It may not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_uri(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, modification time in milliseconds and size of each non-hidden file."""
        if not self.exists():
            return
        # HDFS and object stores paginate this listing, so a large directory is never fully loaded into memory.
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath().toString()
            if path.rpartition("/")[2].startswith((".", "_")):
                continue
            if status.isDirectory():
                yield from Folder(self.spark, path).files()
            else:
                yield path, status.getModificationTime(), status.getLen()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._file_system.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: Folder) -> None:
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(
                f"cannot publish {self.uri} as {target.uri}; is another job writing there?"
            )

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
