"""File listings as DataFrames. Spark's built-in file sources skip empty and hidden files."""

import fnmatch
import hashlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quarterbook.functions.text import is_hidden_name
from quarterbook.operators.file_tasks import run_file_tasks
from quarterbook.schema import columns
from quarterbook.session import materialize, get_shuffle_partitions
from quarterbook.storage import Location, TaskFolder

_ENTRY_SCHEMA = columns(
    object_key="string",
    size_bytes="long",
    modified_at="timestamp_ntz",
    is_file="boolean",
)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` with `object_key` (relative path), `size_bytes` and `modified_at`.

    The tree is traversed breadth-first, with each level's folders distributed across the
    executors. No files are opened.
    """
    levels = [materialize(_list_top_level(spark, root))]
    while not (folders := levels[-1].filter("NOT is_file")).isEmpty():
        levels.append(materialize(list_folders(folders, root)))
    return reduce(DataFrame.union, levels).filter("is_file").drop("is_file")


def list_folders(folders: DataFrame, root: str) -> DataFrame:
    """List the direct children of each `object_key`, with the `list_objects` columns and `is_file`."""
    repartitioned = folders.select("object_key").repartition(
        get_shuffle_partitions(folders.sparkSession), "object_key"
    )
    return run_file_tasks(repartitioned, _list_folder, _ENTRY_SCHEMA, root)


def list_visible_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List the `name` of each non-hidden file and subfolder directly in `folder`."""
    entries = _list_top_level(spark, folder).select(col("object_key").alias("name"))
    return entries.filter(~is_hidden_name(col("name")))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files directly in `folder` with `file_name`, `size_bytes` and `modified_at`."""
    files = _list_top_level(spark, folder).filter("is_file").drop("is_file")
    return files.withColumnRenamed("object_key", "file_name")


def list_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like `list_files`, but exclude hidden files."""
    return list_files(spark, folder).filter(~is_hidden_name(col("file_name")))


def list_matching_files(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the visible files for a folder or a glob such as `folder/*.csv`, and the folder path."""
    location = Location(spark, path)
    if location.is_folder():
        return list_visible_files(spark, path), path
    if not location.matches_anything():
        raise FileNotFoundError(location.uri)
    folder = location.parent.uri
    pattern = fnmatch.translate(location.uri.rpartition("/")[2])
    return (
        list_visible_files(spark, folder).filter(
            col("file_name").rlike(rf"\A{pattern}")
        ),
        folder,
    )


def with_sha256(files: DataFrame, folder: str) -> DataFrame:
    """Add a `sha256` column to a `list_visible_files` listing, reading each file in chunks."""
    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "file_name"
    )
    return run_file_tasks(
        repartitioned, _hash_file, columns(files.schema, sha256="string"), folder
    )


def _list_top_level(spark: SparkSession, root: str) -> DataFrame:
    root_df = spark.range(0, 1, numPartitions=1).select(lit("").alias("object_key"))
    return run_file_tasks(root_df, _list_folder, _ENTRY_SCHEMA, root)


def _list_folder(row: dict, root: TaskFolder) -> Iterable[dict]:
    for entry in root.entries(row["object_key"]):
        yield {
            "object_key": f"{row['object_key']}/{entry.base_name}".lstrip("/"),
            "size_bytes": entry.size,
            "modified_at": entry.mtime,
            "is_file": entry.is_file,
        }


def _hash_file(row: dict, folder: TaskFolder) -> Iterable[dict]:
    digest = hashlib.sha256()
    for chunk in folder.read_chunks(row["file_name"]):
        digest.update(chunk)
    yield {**row, "sha256": digest.hexdigest()}
