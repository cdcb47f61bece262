"""Read raw files as physical lines of UTF-8 text."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterbook.schema import columns
from quarterbook.session import materialize
from quarterbook.sources.blocks import (
    BYTE_TEXT_ENCODING,
    BYTE_TEXT_BOM,
    split_into_blocks,
    decode,
    find_header,
    has_content,
    iter_block_lines,
    read_blocks,
    split_after_header,
    iter_block_chunks,
)
from quarterbook.sources.listing import list_visible_files
from quarterbook.storage import TaskFolder

_LINE_SCHEMA = columns(file_name="string", text="string")
_NUMBERED_LINE_SCHEMA = columns(
    _LINE_SCHEMA, line_no="long", repeats_header="boolean", modified_at="timestamp_ntz"
)


def data_lines(files: DataFrame, folder: str) -> DataFrame:
    """Return `file_name` and `text` for lines after each header, skipping empty or all-space lines.

    `files` must have `file_name` and `size_bytes`, and may be streaming. Lines are never shuffled.
    """
    return read_blocks(split_into_blocks(files), folder, _read_block, _LINE_SCHEMA)


def numbered_lines(files: DataFrame, folder: str) -> DataFrame:
    """Like `data_lines`, but add `line_no`, `repeats_header` and the file's `modified_at`.

    Line numbers are 1-based and include skipped lines. A first pass materializes only the line
    count of each block.
    """
    blocks = split_into_blocks(files)
    line_counts = read_blocks(
        blocks, folder, _count, columns(blocks.schema, lines="long")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("start")
    )
    numbered_blocks = materialize(
        line_counts.withColumn("first_no", running_total - col("lines") + 1)
    )
    return read_blocks(
        numbered_blocks, folder, _read_numbered_block, _NUMBERED_LINE_SCHEMA
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `file_name` and its `header` (null if missing) without reading the whole file."""
    headers = read_blocks(
        list_visible_files(spark, folder), folder, _read_header, _LINE_SCHEMA
    )
    return headers.withColumnRenamed("text", "header")


def _read_block(block: dict, folder: TaskFolder) -> Iterable[pa.RecordBatch]:
    _, data_block = split_after_header(block, folder)
    for _, text in iter_block_chunks(data_block, folder):
        lines = pa.array(decode(text).encode().splitlines(), pa.string())
        lines = lines.filter(pc.not_equal(pc.ascii_ltrim(lines, " "), ""))
        yield pa.record_batch(
            [pa.repeat(block["file_name"], len(lines)), lines], _LINE_SCHEMA.names
        )


def _count(block: dict, folder: TaskFolder) -> Iterable[dict]:
    chunks = (
        text.encode(BYTE_TEXT_ENCODING) for _, text in iter_block_chunks(block, folder)
    )
    yield {**block, "lines": sum(len(chunk.splitlines()) for chunk in chunks)}


def _read_numbered_block(block: dict, folder: TaskFolder) -> Iterable[tuple]:
    file_name = block["file_name"]
    modified_at = block["modified_at"]
    header_offset, header = find_header(folder, file_name)
    for line_no, (offset, line) in enumerate(
        iter_block_lines(block, folder), block["first_no"]
    ):
        if offset > header_offset and has_content(line):
            text = line.rstrip("\r\n")
            yield file_name, decode(text), line_no, text.removeprefix(
                BYTE_TEXT_BOM
            ) == header, modified_at


def _read_header(file: dict, folder: TaskFolder) -> Iterable[tuple]:
    _, header = find_header(folder, file["file_name"])
    yield file["file_name"], header and decode(header)
