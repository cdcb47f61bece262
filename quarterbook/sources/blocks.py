"""Block-based reading of raw files. All raw files are read as byte ranges, regardless of name or size.

Spark's file readers infer a compression codec from the file name and skip certain names, but
publishers give plain files arbitrary names. Files therefore come from a listing, and each is split
into *blocks* that tasks read in parallel. A line belongs to the block it starts in, and ends at LF,
CRLF or CR.

Within a task, lines are held as *byte text* (one character per byte) until their charset is known.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence
from pyspark.sql.types import StructType

from quarterbook.functions.csv import BYTE_ORDER_MARK, UNCLOSED_QUOTE
from quarterbook.operators.file_tasks import run_file_tasks
from quarterbook.session import get_shuffle_partitions, get_conf_bytes
from quarterbook.storage import CHUNK_BYTES, TaskFolder

BYTE_TEXT_ENCODING = "iso-8859-1"
BYTE_TEXT_BOM = BYTE_ORDER_MARK.encode("utf-8").decode(BYTE_TEXT_ENCODING)

_HEADER_READ_BYTES = 1 << 14
_match_unclosed_quote = re.compile(UNCLOSED_QUOTE).match


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Split each file by `size_bytes` into one or more block rows with `start` and `end` offsets.

    The block size is derived from the same settings Spark uses for its own input splits.
    """
    spark = files.sparkSession
    file_size = col("size_bytes")
    min_bytes, max_bytes = (
        lit(get_conf_bytes(spark, f"spark.sql.files.{name}"))
        for name in ("openCostInBytes", "maxPartitionBytes")
    )
    block_size = least(
        max_bytes,
        greatest(min_bytes, floor(file_size / get_shuffle_partitions(spark)) + 1),
    )
    start_offsets = sequence(lit(0), greatest(file_size - 1, lit(0)), block_size)
    blocks = files.withColumn("start", explode(start_offsets))
    return blocks.withColumn("end", least(col("start") + block_size, file_size))


def read_blocks(
    blocks: DataFrame,
    folder: str,
    read_fn: Callable[[dict, TaskFolder], Iterable],
    schema: StructType,
) -> DataFrame:
    """Repartition the blocks across tasks and return the rows `read_fn` produces for each block."""
    repartitioned = blocks.repartition(get_shuffle_partitions(blocks.sparkSession))
    return run_file_tasks(repartitioned, read_fn, schema, folder)


def iter_lines_from_offset(
    folder: TaskFolder, file_name: str, start: int, buffer_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, str]]:
    """Yield (offset, byte text) for each line starting at or after `start`, keeping line endings."""
    with _open_at_line(folder, file_name, start, buffer_size) as (offset, lines):
        for line in lines:
            yield offset, line
            offset += len(line)


def iter_block_lines(block: dict, folder: TaskFolder) -> Iterator[tuple[int, str]]:
    """Iterate over (offset, byte text) for each line that starts within the block."""
    lines = iter_lines_from_offset(folder, block["file_name"], block["start"])
    end = block["end"]
    return takewhile(lambda line: line[0] < end, lines)


def iter_block_chunks(
    block: dict, folder: TaskFolder, chunk_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, str]]:
    """Like `iter_block_lines`, but yield chunks of about `chunk_size` bytes for bulk processing."""
    file_name = block["file_name"]
    start = block["start"]
    end = block["end"]
    if start >= end:
        return
    with _open_at_line(folder, file_name, start, CHUNK_BYTES) as (offset, file):
        while offset < end and (
            text := file.read(min(chunk_size, end - offset) - 1) + file.readline()
        ):
            yield offset, text
            offset += len(text)


def split_after_header(block: dict, folder: TaskFolder) -> tuple[dict, dict]:
    """Split a block in two after its file's header line. Either part may be empty."""
    header_offset, _ = find_header(folder, block["file_name"])
    split_offset = min(max(block["start"], header_offset + 1), block["end"])
    return block | {"end": split_offset}, block | {"start": split_offset}


def find_header(
    folder: TaskFolder, file_name: str, bom: str = BYTE_TEXT_BOM
) -> tuple[float, str | None]:
    """Return the offset and byte text of the first non-blank line, ignoring a leading `bom`."""
    for offset, line in iter_lines_from_offset(
        folder, file_name, 0, _HEADER_READ_BYTES
    ):
        line = line if offset else line.removeprefix(bom)
        if has_content(line):
            return offset, line.rstrip("\r\n")
    return float("inf"), None


def has_content(line: str) -> bool:
    return bool(line.strip(" \r\n"))


def decode(text: str, charset: str = "utf-8") -> str:
    """Decode byte text using `charset`, replacing invalid bytes with U+FFFD."""
    return (
        text
        if text.isascii()
        else text.encode(BYTE_TEXT_ENCODING).decode(charset, "replace")
    )


def ends_inside_quotes(line: str, starts_in_quotes: bool) -> bool:
    """Return whether one or more lines end inside a quoted field, given the initial quote state."""
    if '"' not in line:
        return starts_in_quotes
    return _match_unclosed_quote('"' + line if starts_in_quotes else line) is not None


@contextmanager
def _open_at_line(
    folder: TaskFolder, file_name: str, start: int, buffer_size: int
) -> Iterator[tuple[int, io.TextIOWrapper]]:
    """Open a byte text stream at the first line at or after `start`, and yield (offset, stream)."""
    offset = max(start - 1, 0)
    with io.BufferedReader(folder.open(file_name), buffer_size) as file:
        file.seek(offset)
        stream = io.TextIOWrapper(file, BYTE_TEXT_ENCODING, newline="")
        if start:
            offset += len(stream.readline())
        yield offset, stream
