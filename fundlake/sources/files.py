"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory at a Hadoop path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the default file system's scheme if none was given."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def has_any(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._path(pattern)))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.has(subdir):
            return []
        entries = self._files.listStatus(self._path(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._rename(temp_name, name)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield the relative path of a staging directory that replaces ``name`` on success.

        Any previous version is archived under ``_replaced``.
        """
        versioned_name = f"{name}-{uuid.uuid4().hex}"
        yield f"_drafts/{versioned_name}"
        if self.has(name):
            self._files.mkdirs(self._path("_replaced"))
            self._rename(name, f"_replaced/{versioned_name}")
        self._rename(f"_drafts/{versioned_name}", name)

    def _rename(self, source: str, target: str) -> None:
        if self.has(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(self._path(target).toString())

    def _path(self, name: str):
        return self._path_class(self._root, name)
