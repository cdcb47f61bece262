"""Rewrite raw files so the line-based production reader matches the record-aware reader."""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quarterbook.functions.csv import (
    header_name,
    is_clean_record,
    join_fields,
    plain_amount,
    split_fields,
)
from quarterbook.operators.file_tasks import to_record_batches, run_file_tasks
from quarterbook.schema import LEDGER_COLUMNS, POSTED_AMOUNT, columns
from quarterbook.session import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shuffle_partitions,
)
from quarterbook.sinks.landing import new_staging_folder
from quarterbook.sinks.tables import replace_table
from quarterbook.sources.records import UNDECODABLE, decode_folder
from quarterbook.storage import Location, TaskFolder, check_paths_disjoint

_PART_OR_REJECT = columns(
    file_name="string", offset="long", part="string", reason="string", record="string"
)


@scratch_scope()
def repair_files(
    spark: SparkSession, raw_path: str, repaired_path: str, rejects_path: str
) -> DataFrame:
    """Rewrite each file in `raw_path` to `repaired_path` as UTF-8 with the expected header.

    Columns are matched by name, falling back to position if the header there is unrecognized.
    Line breaks within fields become spaces, and amounts such as `($1,234.50)` become plain numbers.
    File names and record order are preserved. Records are repaired block by block; only the
    concatenation of a file's parts runs in a single task.

    Returns the table written to `rejects_path`: `file_name`, `reason`, `offset` and `record`.
    The rejection reason is `undecodable` or `no_ledger_columns` for files, and `repeated_header`
    or `wrong_width` for records.
    """
    check_paths_disjoint(
        spark, raw=raw_path, repaired=repaired_path, rejects=rejects_path
    )
    decoded = decode_folder(spark, raw_path)
    column_mappings = materialize(_map_header_columns(decoded.headers))
    rejected_records = _write_files(
        _repair_records(decoded.records_with(column_mappings)), repaired_path
    )

    reject_reason = when(col("charset") == UNDECODABLE, UNDECODABLE).otherwise(
        "no_ledger_columns"
    )
    rejected_files = decoded.files.join(
        column_mappings.hint("merge"), "file_name", "anti"
    )
    all_rejects = rejected_records.unionByName(
        rejected_files.select("file_name", reject_reason.alias("reason")), True
    )
    return replace_table(all_rejects, rejects_path)


def _map_header_columns(headers: DataFrame) -> DataFrame:
    """Map ledger columns to source field indexes (`sources`) for each usable `header`.

    The result is joined to every record, so the header is kept as a single string with its most
    used properties precomputed: `width`, `first_name` and `is_declared` (matches the schema).
    """
    expected_columns = lit(list(LEDGER_COLUMNS))
    header_names = col("names")

    def get_source_index(name: Column, position: Column) -> Column:
        is_unrecognized = ~array_contains(expected_columns, get(header_names, position))
        index_by_name = when(
            array_contains(header_names, name), array_position(header_names, name) - 1
        )
        return index_by_name.when(is_unrecognized, position).cast("int")

    return (
        headers.withColumn("names", transform("fields", header_name))
        .where(arrays_overlap(header_names, expected_columns))
        .select(
            "file_name",
            col("record").alias("header"),
            size("fields").alias("width"),
            get("fields", 0).alias("first_name"),
            (header_names == expected_columns).alias("is_declared"),
            transform(expected_columns, get_source_index).alias("sources"),
        )
    )


def _repair_records(records: DataFrame) -> DataFrame:
    """Add a rejection `reason` and a `text` column with the repaired line or the original record.

    Parsing is skipped for records that are already clean in files with the expected header.
    """
    record, fields = col("record"), col("fields")
    is_clean = col("is_declared") & is_clean_record(
        record, len(LEDGER_COLUMNS), LEDGER_COLUMNS.index(POSTED_AMOUNT)
    )
    starts_like_header = get(fields, 0) == col("first_name")
    reason = (
        when(col("is_header") | fields.isNull(), None)
        .when(size(fields) != col("width"), "wrong_width")
        .when(
            starts_like_header & (fields == split_fields(col("header"))),
            "repeated_header",
        )
    )
    text = (
        when(col("is_header"), ",".join(LEDGER_COLUMNS).upper())
        .when(fields.isNull() | isnotnull("reason"), record)
        .otherwise(_build_repaired_line())
    )
    return (
        records.withColumn("fields", when(~is_clean, fields))
        .withColumn("reason", reason)
        .withColumn("text", text)
    )


def _build_repaired_line() -> Column:
    values = {
        name: get("fields", col("sources")[i]) for i, name in enumerate(LEDGER_COLUMNS)
    }
    values[POSTED_AMOUNT] = plain_amount(values[POSTED_AMOUNT])
    return regexp_replace(join_fields(array(*values.values())), r"\r\n|[\r\n]", " ")


def _write_files(records: DataFrame, folder: str) -> DataFrame:
    """Write valid records and return those with a rejection `reason`, in a single pass.

    Each task receives the records of each of its blocks in order and writes them as part files.
    """
    spark = records.sparkSession
    parts_uri = create_scratch_folder(spark, "parts")
    lines = records.select("file_name", "block", "reason", "offset", "text")
    write_results = materialize(
        lines.mapInArrow(partial(_write_parts, parts_uri), _PART_OR_REJECT)
    )
    written_parts = write_results.where("part IS NOT NULL")
    sorted_parts = sort_array(collect_list(struct("offset", "part")))["part"].alias(
        "parts"
    )
    files = (
        written_parts.repartition(get_shuffle_partitions(spark), "file_name")
        .groupBy("file_name")
        .agg(sorted_parts)
    )
    folders = (
        parts_uri,
        new_staging_folder(spark, folder),
        Location(spark, folder).make_folder().uri,
    )
    run_file_tasks(
        files, _concatenate_parts, columns(file_name="string"), *folders
    ).count()
    return write_results.where("reason IS NOT NULL").select(
        "file_name", "reason", "offset", "record"
    )


def _write_parts(
    parts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = TaskFolder(parts_uri)
    rows = (row for batch in batches for row in _write_batch(batch, parts))
    return to_record_batches(rows, to_arrow_schema(_PART_OR_REJECT))


def _write_batch(batch: pa.RecordBatch, parts: TaskFolder) -> Iterable[dict]:
    """Write a part file per block in the batch, and yield a row per part and per rejected record.

    Each part is tagged with the offset of the last record read for it, which is its sort key.
    """
    records = zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )
    for (file_name, _), block_records in groupby(records, itemgetter(0, 1)):
        lines = []
        for _, _, reason, offset, text in block_records:
            if reason:
                yield {
                    "file_name": file_name,
                    "offset": offset,
                    "reason": reason,
                    "record": text,
                }
            else:
                lines.append(text)
        if lines:
            part_name = uuid.uuid4().hex
            parts.write_chunks(part_name, ["\n".join(lines).encode(), b"\n"])
            yield {"file_name": file_name, "offset": offset, "part": part_name}


def _concatenate_parts(
    file: dict, parts: TaskFolder, incoming: TaskFolder, folder: TaskFolder
) -> Iterable:
    temp_name = uuid.uuid4().hex
    incoming.write_chunks(
        temp_name,
        (
            chunk
            for part_name in file["parts"]
            for chunk in parts.read_chunks(part_name)
        ),
    )
    incoming.move(temp_name, folder, file["file_name"])
    yield file
