"""Lossless CSV reader that detects each file's charset and preserves line breaks in quoted fields.

Spark's multiline CSV reader uses one charset for all files and reads each file in a single task,
regardless of size. Here, a first pass summarizes each block in one row. The summaries determine
each file's charset and which blocks start inside quotes, so every block can then be read
independently. No text is shuffled or persisted between passes.
"""

import codecs
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, lag, last, when
from pyspark.sql.pandas.types import to_arrow_schema

from quarterbook.functions.csv import parse_record, split_fields
from quarterbook.notices import report_problems
from quarterbook.operators.file_tasks import to_record_batches
from quarterbook.schema import LEDGER_COLUMNS, columns
from quarterbook.session import materialize
from quarterbook.sources.blocks import (
    BYTE_TEXT_ENCODING,
    BYTE_TEXT_BOM,
    split_into_blocks,
    decode,
    ends_inside_quotes,
    find_header,
    has_content,
    iter_lines_from_offset,
    read_blocks,
    split_after_header,
    iter_block_chunks,
)
from quarterbook.sources.listing import list_visible_files
from quarterbook.storage import TaskFolder

UNDECODABLE = "undecodable"

_SUMMARY_SCHEMA = columns(
    file_name="string",
    start="long",
    end="long",
    data_lines="long",
    garbled_lines="long",
    is_ascii="boolean",
    is_utf8="boolean",
    fits_code_page="boolean",
    open_from_outside="boolean",
    open_from_inside="boolean",
)
_RECORD_SCHEMA = columns(
    file_name="string",
    charset="string",
    block="long",
    offset="long",
    is_header="boolean",
    record="string",
)


@dataclass(frozen=True)
class DecodedFolder:
    """The decoded CSV files of a folder.

    `files` has each `file_name` with its `charset` and counts of `data_lines` and `garbled_lines`
    (data lines that are invalid UTF-8). `records` covers the decodable files and has `file_name`,
    `charset`, `block`, byte `offset`, `is_header`, the `record` text and its `fields`.
    `headers` has the first record of each file, read without scanning the rest.
    """

    files: DataFrame
    records: DataFrame
    headers: DataFrame
    _blocks: DataFrame
    _folder: str

    def records_with(self, file_metadata: DataFrame) -> DataFrame:
        """The `records` of each `file_name` in `per_file`, with that table's other columns.

        The table is joined to the blocks before they are read, so no record is shuffled.
        """
        metadata_schema = file_metadata.drop("file_name").schema
        # Force a sort-merge join: similar rows compress so well that Spark would broadcast too many.
        blocks = self._blocks.join(file_metadata.hint("merge"), "file_name")
        read_fn = partial(
            _read_block_with_columns,
            to_arrow_schema(_RECORD_SCHEMA),
            to_arrow_schema(metadata_schema),
        )
        records = read_blocks(
            blocks, self._folder, read_fn, columns(_RECORD_SCHEMA, metadata_schema)
        )
        return records.withColumn("fields", split_fields(col("record")))

    def ledger_rows(self) -> DataFrame:
        """Parse the data records into the ledger columns as untrimmed strings."""
        values = parse_record(col("record"), LEDGER_COLUMNS)
        data_records = self.records.where("NOT is_header").withColumn("values", values)
        return data_records.select(
            col("file_name").alias("source_file"), "charset", "values.*"
        )

    def warn_about_undecodable(self) -> int:
        """Report the files skipped as undecodable and return their count."""
        skipped = self.files.where(col("charset") == UNDECODABLE).select("file_name")
        return report_problems(skipped, "undecodable files")


def decode_folder(
    spark: SparkSession, folder: str, fallback: str = "windows-1250"
) -> DecodedFolder:
    """Decode each file by trying ASCII, UTF-8, then the `fallback` code page; skip it if all fail.

    An unclosed quote causes the rest of its file to be read as a single record.
    """
    _check_code_page(fallback)
    blocks = split_into_blocks(list_visible_files(spark, folder))
    summaries = read_blocks(
        blocks, folder, partial(_summarize_block, fallback), _SUMMARY_SCHEMA
    )
    resolved_blocks = materialize(_resolve_block_states(summaries, fallback))
    line_counts = (F.sum(name).alias(name) for name in ("data_lines", "garbled_lines"))
    decodable_blocks = resolved_blocks.where(col("charset") != UNDECODABLE)
    fields = split_fields(col("record"))
    records = read_blocks(decodable_blocks, folder, _read_block, _RECORD_SCHEMA)
    headers = read_blocks(
        decodable_blocks.where("start = 0"), folder, _read_header, _RECORD_SCHEMA
    )
    return DecodedFolder(
        resolved_blocks.groupBy("file_name", "charset").agg(*line_counts),
        records.withColumn("fields", fields),
        headers.withColumn("fields", fields),
        decodable_blocks,
        folder,
    )


def _check_code_page(code_page: str) -> None:
    # A multi-byte decoder returns an empty string for a lead byte while it waits for more input.
    decoder = codecs.getincrementaldecoder(code_page)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    if "" in characters or characters[:128] != [chr(byte) for byte in range(128)]:
        raise ValueError(f"{code_page} is not a single-byte superset of ASCII")


def _summarize_block(
    code_page: str, block: dict, folder: TaskFolder
) -> Iterable[tuple]:
    """Summarize a block's line counts, valid charsets and final quote state.

    It is not yet known whether the block starts inside quotes, so both cases are tracked. A file's
    first block has a different ambiguity: a BOM is ordinary text in a code page. Its second quote
    state tracks that case instead.
    """
    header_block, data_block = split_after_header(block, folder)
    data_line_count = garbled_line_count = 0
    is_ascii = is_utf8 = fits_code_page = True
    open_from_outside, open_from_inside = False, True
    for offset, text in chain(
        iter_block_chunks(header_block, folder), iter_block_chunks(data_block, folder)
    ):
        raw_bytes = text.encode(BYTE_TEXT_ENCODING)
        lines = raw_bytes.splitlines() if offset >= data_block["start"] else []
        data_line_count += sum(1 for line in lines if line.strip(b" "))
        if not text.isascii():
            is_ascii = False
            fits_code_page = fits_code_page and _is_decodable(raw_bytes, code_page)
            if not _is_decodable(raw_bytes, "utf-8"):
                is_utf8 = False
                garbled_line_count += sum(
                    not (line.isascii() or _is_decodable(line, "utf-8"))
                    for line in lines
                )
        if not offset:
            open_from_outside = ends_inside_quotes(
                text.removeprefix(BYTE_TEXT_BOM), False
            )
            open_from_inside = ends_inside_quotes(text, False)
        elif open_from_outside == open_from_inside:
            open_from_outside = open_from_inside = ends_inside_quotes(
                text, open_from_inside
            )
        else:
            open_from_outside = ends_inside_quotes(text, open_from_outside)
            open_from_inside = ends_inside_quotes(text, open_from_inside)
    block_range = block["file_name"], block["start"], block["end"]
    yield *block_range, data_line_count, garbled_line_count, is_ascii, is_utf8, fits_code_page, open_from_outside, open_from_inside


def _is_decodable(raw_bytes: bytes, charset: str) -> bool:
    try:
        raw_bytes.decode(charset)
    except UnicodeDecodeError:
        return False
    return True


def _resolve_block_states(summaries: DataFrame, code_page: str) -> DataFrame:
    """Add the file's `charset` and `starts_inside`, whether the block starts inside quotes.

    A block either preserves the quote state, flips it, or resets it to a fixed value. The current
    state is therefore the last reset value (or the initial state) with all later flips applied.
    """
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("start")
    charset = (
        when(bool_and("is_ascii").over(file_window), "ascii")
        .when(bool_and("is_utf8").over(file_window), "utf-8")
        .when(bool_and("fits_code_page").over(file_window), code_page)
        .otherwise(UNDECODABLE)
    )
    open_from_outside = col("open_from_outside")
    open_from_inside = col("open_from_inside")
    is_flipped = (
        count_if(open_from_outside & ~open_from_inside).over(running_window) % 2 == 1
    )
    reset_state = when(
        open_from_outside == open_from_inside, open_from_outside != col("flipped")
    )
    base_state = coalesce(
        last(reset_state, True).over(running_window), col("charset") == code_page
    )
    return (
        summaries.withColumns({"charset": charset, "flipped": is_flipped})
        .withColumn("ends_inside", base_state != col("flipped"))
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(running_window))
    )


def _read_block(block: dict, folder: TaskFolder) -> Iterable[tuple]:
    file_name = block["file_name"]
    charset = block["charset"]
    bom = BYTE_TEXT_BOM if charset == "utf-8" else ""
    header_offset, _ = find_header(folder, file_name, bom)
    for offset, record in _iter_block_records(block, folder, bom):
        if has_content(record):
            text = decode(record, charset)
            yield file_name, charset, block[
                "start"
            ], offset, offset == header_offset, text


def _read_block_with_columns(
    record_schema: pa.Schema,
    metadata_schema: pa.Schema,
    block: dict,
    folder: TaskFolder,
) -> Iterable[pa.RecordBatch]:
    metadata_values = [
        pa.scalar(block[field.name], field.type) for field in metadata_schema
    ]
    for batch in to_record_batches(_read_block(block, folder), record_schema):
        metadata_columns = [pa.repeat(value, len(batch)) for value in metadata_values]
        yield pa.record_batch(
            batch.columns + metadata_columns,
            record_schema.names + metadata_schema.names,
        )


def _read_header(block: dict, folder: TaskFolder) -> Iterable[tuple]:
    return islice(_read_block(block | {"end": float("inf")}, folder), 1)


def _iter_block_records(
    block: dict, folder: TaskFolder, bom: str
) -> Iterable[tuple[int, str]]:
    """Yield (offset, byte text) for records starting in the block. The last may extend past its end."""
    record_lines = []
    in_quotes = block["starts_inside"]
    for offset, line in iter_lines_from_offset(
        folder, block["file_name"], block["start"]
    ):
        if not record_lines:
            record_offset = offset
        if record_offset >= block["end"]:
            break
        line = line if offset else line.removeprefix(bom)
        if record_lines or not in_quotes:
            record_lines.append(line)
        in_quotes = ends_inside_quotes(line, in_quotes)
        if record_lines and not in_quotes:
            yield record_offset, "".join(record_lines).rstrip("\r\n")
            record_lines = []
    if record_lines:
        yield record_offset, "".join(record_lines)
