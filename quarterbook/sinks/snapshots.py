"""Versioned table snapshots, for results that are read while they are being updated."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.session import create_empty_df
from quarterbook.storage import Location

_COMMIT_MARKER_PATTERN = re.compile(r"(([0-9]+)-[0-9a-f]+)\.complete")


class SnapshotStore:
    """A table with one Parquet folder per version, each committed by a sibling marker file.

    Nothing is moved or overwritten, so versions become visible atomically on any file system.
    If a version is written again, such as after a restart, only one copy is read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema

    def versions(self) -> list[int]:
        return sorted(self._folders())

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as `version`, by default the next one, and return the stored snapshot."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        folder_name = f"{version:010d}-{uuid.uuid4().hex}"
        df.select(*self._schema.names).write.parquet((self._root / folder_name).uri)
        (self._root / f"{folder_name}.complete").write_text("")
        return self._load([folder_name])

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the latest version (below `before`), or an empty DataFrame if there is none."""
        return self._load(self._names(before)[-1:])

    def history(self, before: int | None = None) -> DataFrame:
        """Return the union of all versions (below `before`), for tables used as append-only logs."""
        return self._load(self._names(before))

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the given versions, skipping any that do not exist. No other version is opened."""
        version_list = ",".join(f"{version:010d}" for version in versions)
        return self._load(list(self._folders(f"{{{version_list}}}-").values()))

    def _folders(self, prefix: str = "") -> dict[int, str]:
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                self._root.names(f"{prefix}*.complete"),
            ),
        )
        return {int(marker[2]): marker[1] for marker in markers}

    def _names(self, before: int | None) -> list[str]:
        sorted_folders = sorted(self._folders().items())
        return [
            name
            for version, name in sorted_folders
            if before is None or version < before
        ]

    def _load(self, folder_names: list[str]) -> DataFrame:
        if not folder_names:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._root}/{n}" for n in folder_names)
        )
