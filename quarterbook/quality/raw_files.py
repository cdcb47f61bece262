"""File-level data quality checks for the raw folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    octet_length,
    posexplode,
    sha2,
    struct,
    when,
)

from quarterbook.functions.csv import header_name, split_fields
from quarterbook.functions.text import is_hidden_name
from quarterbook.operators.lookup import lookup
from quarterbook.schema import LEDGER_COLUMNS
from quarterbook.session import materialize
from quarterbook.sources.lines import read_headers
from quarterbook.sources.listing import list_visible_files, with_sha256
from quarterbook.sources.records import UNDECODABLE, decode_folder


def header_drift(spark: SparkSession, raw_path: str) -> DataFrame:
    """Return each position where a file's header differs from the expected schema.

    Fields are read by position, so a mismatch loads values into the wrong column. `drift` is
    `missing`, `extra`, `moved` (another schema column is at that position) or `renamed`. The
    comparison ignores ASCII case and leading or trailing spaces.
    """
    expected_columns = lit(list(LEDGER_COLUMNS))
    fields = coalesce(split_fields(col("header")), array())
    column_pairs = arrays_zip(expected_columns.alias("name"), fields.alias("field"))
    expected_name = col("expected_name")
    found_name = col("found_name")
    normalized_name = header_name(found_name)
    drift = (
        when(found_name.isNull(), "missing")
        .when(expected_name.isNull(), "extra")
        .when(normalized_name.isin(*LEDGER_COLUMNS), "moved")
        .otherwise("renamed")
    )
    return (
        read_headers(spark, raw_path)
        .select("file_name", posexplode(column_pairs))
        .select(
            "file_name",
            (col("pos") + 1).alias("column_no"),
            col("col.name").alias("expected_name"),
            col("col.field").alias("found_name"),
        )
        .filter(~normalized_name.eqNullSafe(expected_name))
        .withColumn("drift", drift)
    )


def detect_csv_corruption(spark: SparkSession, raw_path: str) -> DataFrame:
    """Count rows per file that the production reader corrupts or splits, versus a correct parse.

    `line_rows` counts the production reader's rows and `garbled_rows` those with invalid UTF-8.
    `record_rows` counts logical CSV records and `split_records` the multiline ones; both are null
    if the file cannot be decoded.
    """
    decoded = decode_folder(spark, raw_path)
    record_counts = (
        decoded.records.filter("NOT is_header")
        .groupBy("file_name")
        .agg(
            count("*").alias("record_rows"),
            count_if(col("record").rlike(r"[\r\n]")).alias("split_records"),
        )
    )
    is_decoded = col("charset") != UNDECODABLE
    return (
        decoded.files.join(record_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "charset",
            col("data_lines").alias("line_rows"),
            col("garbled_lines").alias("garbled_rows"),
            when(is_decoded, col("record_rows")).alias("record_rows"),
            when(is_decoded, col("split_records")).alias("split_records"),
        )
    )


def hash_folder_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """Hash raw files for `find_duplicate_files`. Files with a unique size are not read."""
    files = materialize(list_visible_files(spark, raw_path))
    duplicate_sizes = files.groupBy("size_bytes").count().filter("count > 1")
    return with_sha256(lookup(files, duplicate_sizes, ["size_bytes"], "semi"), raw_path)


def hash_file_bodies(files: DataFrame) -> DataFrame:
    """Hash files stored as (`file_name`, `modified_at`, `body`) rows for `find_duplicate_files`."""
    return files.filter(~is_hidden_name(col("file_name"))).select(
        "file_name",
        octet_length("body").cast("bigint").alias("size_bytes"),
        "modified_at",
        sha2("body", 256).alias("sha256"),
    )


def find_duplicate_files(file_hashes: DataFrame) -> DataFrame:
    """Find non-empty, byte-identical files, which the silver layer counts more than once.

    In each group, the most recently modified file is `kept_file` and the rest are `redundant`.
    """
    files = materialize(file_hashes.filter("size_bytes > 0"))
    hash_groups = files.groupBy("sha256").agg(
        count("*").alias("copies"),
        max_by("file_name", struct("modified_at", "file_name")).alias("kept_file"),
    )
    return lookup(files, hash_groups.filter("copies > 1"), ["sha256"]).select(
        "file_name",
        "sha256",
        "size_bytes",
        "copies",
        "kept_file",
        (col("file_name") != col("kept_file")).alias("redundant"),
    )
