"""Read row counts and column sizes from Parquet footers on the executors, without scanning data."""

from collections.abc import Collection, Iterable
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quarterbook.operators.file_tasks import run_file_tasks
from quarterbook.schema import columns
from quarterbook.session import get_shuffle_partitions
from quarterbook.storage import TaskFolder


def with_footer_sizes(
    files: DataFrame, root: str, column_names: Collection[str] = ()
) -> DataFrame:
    """Add `rows` and `column_bytes` for each `object_key` under `root`.

    `column_bytes` is the total compressed size of `column_names`. Both values are 0 for a file
    with no footer, such as one left by a killed writer.
    """
    repartitioned = files.repartition(get_shuffle_partitions(files.sparkSession))
    read_stats = partial(
        _read_footer_stats, tuple(f"{name.lower()}." for name in column_names)
    )
    schema = columns(files.schema, rows="long", column_bytes="long")
    return run_file_tasks(repartitioned, read_stats, schema, root)


def _read_footer_stats(
    prefixes: tuple[str, ...], file: dict, root: TaskFolder
) -> Iterable[dict]:
    with root.open(file["object_key"]) as source:
        try:
            footer = pq.read_metadata(source)
        except pa.ArrowInvalid:
            return [{**file, "rows": 0, "column_bytes": 0}]
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    chunks = (
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    )
    selected_chunks = (
        chunk
        for chunk in chunks
        if f"{chunk.path_in_schema.lower()}.".startswith(prefixes)
    )
    compressed_bytes = sum(chunk.total_compressed_size for chunk in selected_chunks)
    return [{**file, "rows": footer.num_rows, "column_bytes": compressed_bytes}]
