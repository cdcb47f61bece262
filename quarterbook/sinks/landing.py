"""Land files in the raw folder atomically, so that readers never see a partial file."""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    substring,
)

from quarterbook.operators.file_tasks import run_file_tasks
from quarterbook.schema import columns
from quarterbook.session import get_shuffle_partitions, cap_size_settings
from quarterbook.storage import CHUNK_BYTES, Location, TaskFolder

MAX_FILE_NAME_BYTES = 255

_FILE_RESULT_SCHEMA = columns(file_name="string")
_SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * CHUNK_BYTES}


def is_valid_file_name(name: Column) -> Column:
    """Return whether `name` is a legal file name that resolves directly inside its folder."""
    is_storable = octet_length(name).between(1, MAX_FILE_NAME_BYTES) & ~name.rlike(
        r"[/\x00]"
    )
    return name.isNotNull() & is_storable & ~name.isin(".", "..")


def new_staging_folder(spark: SparkSession, folder: str) -> str:
    """Create a staging folder under the parent of `folder`, so files can be renamed into place."""
    return Location(spark, folder).parent.make_temporary_folder("_incoming").uri


def land_files(staged_df: DataFrame, incoming: str, folder: str) -> None:
    """Rename each fully written `copy_name` in `incoming` to its `file_name` in `folder`."""
    spark = staged_df.sparkSession
    Location(spark, folder).make_folder()
    moves_df = staged_df.select("copy_name", "file_name").repartition(
        get_shuffle_partitions(spark), "file_name"
    )
    run_file_tasks(moves_df, _rename, _FILE_RESULT_SCHEMA, incoming, folder).count()


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `body` to the file `file_name` in `folder`.

    File contents are streamed to Python in chunks and small batches, so Python memory usage is
    independent of the number and size of the files.
    """
    spark = files_df.sparkSession
    target_uri = Location(spark, folder).make_folder().uri
    chunk_starts = sequence(lit(1), greatest(length("body"), lit(1)), lit(CHUNK_BYTES))
    chunks_df = files_df.select(
        "file_name", "body", explode(chunk_starts).alias("start")
    ).select(
        "file_name",
        "start",
        substring("body", col("start"), CHUNK_BYTES).alias("piece"),
    )
    write_files = partial(_store, new_staging_folder(spark, folder), target_uri)
    with cap_size_settings(spark, _SMALL_BATCHES_CONF):
        chunks_df.mapInArrow(write_files, _FILE_RESULT_SCHEMA).count()


def _rename(row: dict, incoming: TaskFolder, folder: TaskFolder) -> Iterable[dict]:
    incoming.move_once(row["copy_name"], folder, row["file_name"])
    yield row


def _store(
    staging_uri: str, target_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    staging = TaskFolder(staging_uri)
    target = TaskFolder(target_uri)
    for (file_name, temp_name), chunks in groupby(
        _iter_file_chunks(batches), lambda item: item[:2]
    ):
        if ".." in file_name.split("/"):
            raise ValueError(f"{file_name!r} would lie outside its folder")
        staging.write_chunks(temp_name, (chunk for *_, chunk in chunks))
        staging.move(temp_name, target, file_name)
    return iter(())


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, bytes]]:
    """Yield `(file_name, temp_name, chunk)` tuples, with a new temporary name for each file."""
    for batch in batches:
        for file_name, start, chunk in zip(*batch.to_pydict().values()):
            if start == 1:
                temp_name = uuid.uuid4().hex
            yield file_name, temp_name, chunk
