"""File and directory operations on any file system Spark is configured to use."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20

# File systems with a hierarchical namespace. The others rename a directory by copying each file.
_HIERARCHICAL_SCHEMES = ("file:", "hdfs:", "viewfs:", "abfs:", "abfss:")


class Location:
    """A Hadoop path for driver-side file management. Table data is read and written by Spark."""

    def __init__(self, spark: SparkSession, path: str):
        if not str(path).strip():
            raise ValueError("a location must not be empty")
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.spark = spark
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return self.uri

    @property
    def parent(self) -> Location:
        if self._path.isRoot():
            raise ValueError(
                f"{self} is the root of its file system; use a folder below it"
            )
        return Location(self.spark, self._path.getParent().toString())

    def contains(self, other: Location) -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Like `exists`, but the path may be a glob."""
        return bool(self._fs.globStatus(self._path))

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def renames_folders_at_once(self) -> bool:
        return self.uri.startswith(_HIERARCHICAL_SCHEMES)

    def names(self, glob: str = "*") -> list[str]:
        """Return the sorted child names matching `glob`, or [] if the directory does not exist."""
        return sorted(status.getPath().getName() for status in self._entries(glob))

    def any_name(self, glob: str) -> str | None:
        """Return one child name matching `glob`, if any, without fetching the rest from the JVM."""
        return next(
            (status.getPath().getName() for status in self._entries(glob)), None
        )

    def count(self, glob: str) -> int:
        """Count the children matching `glob` without fetching their names from the JVM."""
        return len(self._entries(glob))

    def _entries(self, glob: str):
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(glob)
        return self._fs.listStatus(self._path, glob_filter)

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> Location:
        if not (self.is_folder() or self._fs.mkdirs(self._path)):
            raise OSError(f"could not create {self}")
        return self

    def make_temporary_folder(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named temporary subdirectory."""
        return TemporaryFolder(self, prefix)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def delete_own(self) -> None:
        """Recursively delete this directory. Use only if this run created it and all its contents."""
        self._fs.delete(self._path, True)

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A temporary directory that is deleted on application exit if not cleaned up earlier."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.uri.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def clear_away(self) -> None:
        self.delete_own()
        self.keep()

    def keep(self) -> None:
        """Cancel deletion of the directory on application exit."""
        self._fs.cancelDeleteOnExit(self._path)


def check_paths_disjoint(spark: SparkSession, **paths: str) -> None:
    """Raise ValueError if any two paths are equal or one is nested in the other."""
    locations = {role: Location(spark, path) for role, path in paths.items()}
    for role, location in locations.items():
        for other_role, other in locations.items():
            if role != other_role and location.contains(other):
                raise ValueError(
                    f"{other_role} ({other}) must lie outside {role} ({location})"
                )


def is_hidden(name: str) -> bool:
    """Return whether readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


class TaskFolder:
    """Executor-side counterpart of `Location`, using PyArrow as tasks cannot access JVM file systems."""

    def __init__(self, uri: str):
        scheme, authority, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
        ).groups()
        if scheme == "file":
            self._fs = arrow_fs.LocalFileSystem()
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._fs, path = arrow_fs.FileSystem.from_uri(
                f"{scheme}://{authority}{quote(path)}"
            )
        self._root = path.rstrip("/")

    def entries(self, key: str) -> list[arrow_fs.FileInfo]:
        """List the files and directories directly under `key`."""
        selector = arrow_fs.FileSelector(f"{self._root}/{key}", allow_not_found=True)
        return self._fs.get_file_info(selector)

    def read_chunks(self, key: str, chunk_size: int = CHUNK_BYTES) -> Iterator[bytes]:
        with self._fs.open_input_stream(
            f"{self._root}/{key}", compression=None
        ) as source:
            while chunk := source.read(chunk_size):
                yield chunk

    def open(self, key: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self._fs.open_input_file(f"{self._root}/{key}")

    def write_chunks(self, key: str, chunks: Iterable[bytes]) -> dict:
        """Write the bytes unchanged and return their `size_bytes` and `sha256`."""
        size, digest = 0, hashlib.sha256()
        path = f"{self._root}/{key}"
        with self._fs.open_output_stream(
            path, compression=None, buffer_size=1 << 16
        ) as target:
            for chunk in chunks:
                target.write(chunk)
                digest.update(chunk)
                size += len(chunk)
        return {"size_bytes": size, "sha256": digest.hexdigest()}

    def has(self, key: str) -> bool:
        return (
            self._fs.get_file_info(f"{self._root}/{key}").type
            != arrow_fs.FileType.NotFound
        )

    def move(self, key: str, target: TaskFolder, target_key: str) -> None:
        """Move a file to a directory on the same file system, overwriting any existing target."""
        self._fs.move(f"{self._root}/{key}", f"{target._root}/{target_key}")

    def move_once(self, key: str, target: TaskFolder, target_key: str) -> None:
        """Move a file idempotently: do nothing if an earlier task attempt already moved it."""
        try:
            self.move(key, target, target_key)
        except FileNotFoundError:
            if not target.has(target_key):
                raise
