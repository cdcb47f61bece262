"""Distribute file operations across executors when Spark has no built-in reader or writer."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.storage import Location, TaskFolder

_ROWS_PER_BATCH = 4096


def run_file_tasks(
    tasks_df: DataFrame,
    action: Callable[..., Iterable],
    schema: StructType,
    *folders: str,
) -> DataFrame:
    """Call `action(row, *folders)` for each row on the executors and return the output rows.

    `action` receives the folders as `TaskFolder`s and yields dicts, tuples or Arrow batches. Spark
    may retry a task, so `action` must be idempotent. If it has side effects, materialize the result
    before reusing it.
    """
    uris = [Location(tasks_df.sparkSession, folder).uri for folder in folders]
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_folders = [TaskFolder(uri) for uri in uris]
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (result for row in rows for result in action(row, *task_folders))
        return to_record_batches(results, arrow_schema)

    return tasks_df.mapInArrow(process_partition, schema)


def to_record_batches(results: Iterable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert dicts and tuples to Arrow batches. Existing batches pass through unchanged."""
    for result_type, group in groupby(results, type):
        if result_type is pa.RecordBatch:
            yield from group
            continue
        while rows := list(islice(group, _ROWS_PER_BATCH)):
            if issubclass(result_type, dict):
                yield pa.RecordBatch.from_pylist(rows, schema)
            else:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
