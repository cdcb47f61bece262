"""Permissive production CSV reader: one row per line, fields mapped by position, no rows rejected.

Files are read as UTF-8 and every line break ends a row, so large files can be split across tasks
without a pre-scan. See `quarterbook.sources.records` for the slower, lossless reader.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index

from quarterbook.functions.csv import parse_amount, parse_integer, parse_record
from quarterbook.functions.text import is_hidden_name
from quarterbook.schema import LEDGER_COLUMNS, LOADED_SCHEMA, POSTED_AMOUNT
from quarterbook.sources.lines import data_lines, numbered_lines
from quarterbook.sources.listing import list_matching_files
from quarterbook.storage import Location

_STREAM_OPTIONS = {
    # Landed files have no checksum files, and the lookup fails if the file name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    # By default, Spark silently skips files more than a week older than the newest file.
    "maxFileAge": "36500d",
    # Without this, one file name with a glob character such as `[` duplicates its whole batch.
    "recursiveFileLookup": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read each data line in a folder, or in `folder/*.csv`, as ledger columns plus `source_file`.

    Missing fields are padded with nulls, extra fields are dropped, and unparseable amounts are null.
    """
    return read_ledger_files(*list_matching_files(spark, folder))


def read_ledger_files(files: DataFrame, folder: str) -> DataFrame:
    """Like `read_ledger_csv`, but read only the given `files` from the folder's listing."""
    return parse_lines(data_lines(files, folder))


def read_typed_csv(
    spark: SparkSession,
    folder: str,
    integer_columns: Iterable[str] = ("deptid", "account"),
) -> DataFrame:
    """Like `read_ledger_csv`, but read only `*.csv` and cast `integer_columns` (null if invalid)."""
    files, folder = list_matching_files(spark, folder)
    rows = read_ledger_files(files.filter(col("file_name").endswith(".csv")), folder)
    return rows.withColumns(
        {name: parse_integer(col(name)) for name in integer_columns}
    )


def read_loaded_lines(files: DataFrame, folder: str) -> DataFrame:
    """Like `read_ledger_files`, but add `line_no` and the file's `modified_at` as `retrieved_at`.

    This is the input schema for the revision and audit jobs.
    """
    lines = numbered_lines(files, folder).withColumnRenamed(
        "modified_at", "retrieved_at"
    )
    return parse_lines(lines, keep=["retrieved_at", "line_no"]).select(
        *LOADED_SCHEMA.names
    )


def stream_ledger_csv(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Like `read_ledger_csv`, but stream files as they arrive under the folder, reading each once.

    Spark's file source is used only for file discovery. It treats a name ending in `._COPYING_`
    as an upload in progress and skips the file until it is renamed.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_STREAM_OPTIONS)
    )
    file_stream = reader.load(folder, maxFilesPerTrigger=files_per_batch)
    relative_path = substr(
        "path", lit(len(Location(spark, folder).uri.rstrip("/")) + 2)
    )
    files = file_stream.select(
        relative_path.alias("file_name"), col("length").alias("size_bytes")
    )
    base_name = substring_index("file_name", "/", -1)
    lines = data_lines(files.filter(~is_hidden_name(base_name)), folder)
    return parse_lines(lines.withColumn("file_name", base_name))


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse (`file_name`, `text`) rows into the `read_ledger_csv` schema, plus the `keep` columns."""
    fields = parse_record(col("text"), LEDGER_COLUMNS).alias("fields")
    parsed = lines.select(fields, col("file_name").alias("source_file"), *keep)
    rows = parsed.select("fields.*", "source_file", *keep)
    # Spark's built-in cast would also accept `Inf`, `12d` and hexadecimal numbers.
    return rows.withColumn(POSTED_AMOUNT, parse_amount(col(POSTED_AMOUNT)))
