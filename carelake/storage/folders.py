"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# The placeholder Spark uses in partition folder names for null or empty values.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Folder:
    """A path or URI, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).depth()

    def children(self) -> list[Folder]:
        """Return the direct children sorted by name, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def partitions(self, column: str) -> dict[str, Folder]:
        """Return the direct ``<column>=<value>`` subfolders, keyed by partition value."""
        prefix = f"{column}="
        folders = {
            child.name.removeprefix(prefix): child
            for child in self.children()
            if child.name.startswith(prefix)
        }
        return {
            "" if value == EMPTY_PARTITION else unquote(value): child
            for value, child in folders.items()
        }

    def matches_any(self) -> bool:
        """Return whether this path matches anything when treated as a glob pattern."""
        file_system, path = self._resolve()
        return bool(file_system.globStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each file in a leaf folder, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        return (
            [entry.getLen() for entry in file_system.listStatus(path)]
            if file_system.exists(path)
            else []
        )

    def read(self, name: str) -> str | None:
        """Read a small text file from the folder, or return None if it does not exist."""
        file_system, path = (self / name)._resolve()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> str:
        """Write a small file to the folder and return its fully qualified path."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path)) as stream:
            stream.write(content)
        return (self / name).absolute()

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A folder created by this process. These are the only folders the library deletes."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
