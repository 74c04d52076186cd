"""Utilities for small metadata files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable
from functools import lru_cache
from typing import Any
from urllib.parse import urlsplit

from pyspark import SparkContext
from pyspark.sql import SparkSession


class SharedPath:
    """A path accessible from every cluster node. Handles metadata only, never row data."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop)

    def mkdirs(self) -> SharedPath:
        self._fs.mkdirs(self._hadoop)
        return self

    def size(self) -> int:
        """Return the total size in bytes of this file or folder, recursively."""
        return self._fs.getContentSummary(self._hadoop).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def file_names(self) -> list[str]:
        """List entry names without globbing, so the folder's path may contain glob characters."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._hadoop)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, if any, without fetching the rest from the JVM."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a new file atomically, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = SharedPath(
            self.spark, f"{self.path.removesuffix(self.name)}_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path._hadoop, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value))

    def rename(self, target: SharedPath) -> None:
        if not self._fs.rename(self._hadoop, target._hadoop):
            raise OSError(f"cannot rename {self} to {target}")

    def remember(self, default_factory: Callable[[], Any]) -> Any:
        """Return the stored JSON value, initializing it from ``default_factory`` if missing."""
        if self.exists():
            return self.read_json()
        value = default_factory()
        self.write_json(value)
        return value

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._hadoop) or []

    @property
    def _hadoop(self):
        return _get_hadoop_path_class(self.spark.sparkContext)(self.path)

    @property
    def _fs(self):
        scheme, host = urlsplit(self.path)[:2]
        return _get_file_system(
            self.spark.sparkContext, f"{scheme}://{host}/" if scheme else "/"
        )


class ManagedFolder(SharedPath):
    """A newly created folder with a random name. The library only ever deletes these folders."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex[:16]}")
        self.mkdirs()

    def publish_as(self, target: SharedPath) -> bool:
        """Atomically rename to ``target``. Return False if another writer created it first."""
        # Renaming onto an existing folder nests the source inside it, which signals a conflict.
        nested_path = target / self.name
        self.rename(target)
        is_published = not nested_path.exists()
        self.path = target.path if is_published else nested_path.path
        return is_published

    def remove(self) -> None:
        self._fs.delete(self._hadoop, True)

    def subfolders(self) -> dict[str, ManagedFolder]:
        """Return the partition folders just written to this folder, keyed by name."""
        partition_dirs = {name: copy.copy(self) for name in self.names("*=*")}
        for name, partition_dir in partition_dirs.items():
            partition_dir.path = (self / name).path
        return partition_dirs


@lru_cache(maxsize=1)
def _get_hadoop_path_class(context: SparkContext):
    return getattr(context._jvm, "org.apache.hadoop.fs.Path")


@lru_cache(maxsize=16)
def _get_file_system(context: SparkContext, root: str):
    return _get_hadoop_path_class(context)(root).getFileSystem(
        context._jsc.hadoopConfiguration()
    )
