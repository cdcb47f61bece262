"""Collect an ingest's catalog, fetch and read problems into one table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from quarterbook.functions.text import is_hidden_name
from quarterbook.notices import log
from quarterbook.plans.ingest import get_last_fetched_per_file
from quarterbook.session import scratch_scope
from quarterbook.sinks.tables import replace_table
from quarterbook.sources.catalog import rejected_responses
from quarterbook.sources.listing import list_files
from quarterbook.sources.records import UNDECODABLE, decode_folder


@scratch_scope()
def store_problems(
    responses: DataFrame, outcomes: DataFrame, raw_path: str, output_path: str
) -> DataFrame:
    """Write one row per problem with its `stage`, `subject`, `file_name` and `reason`.

    `outcomes` comes from ingesting `responses` into `raw_path`. The stages and their reasons are:

    - `catalog`, for a dataset: `http_error`, `bad_envelope`.
    - `fetch`, for a new or updated resource: `bad_name`, `no_answer`, `http_error`, `no_body`, or
      `overwritten` by a later resource of the same name.
    - `read`, for any file currently in the raw folder: `hidden`, `undecodable`, `no_records`.
    """
    null_file_name = lit(None).cast("string")
    stage_problems = [
        _rows(
            rejected_responses(responses),
            "catalog",
            "dataset_id",
            null_file_name,
            "response_status",
        ),
        _rows(
            _find_unfetched_resources(outcomes),
            "fetch",
            "resource_id",
            "resource_name",
            "reason",
        ),
        _rows(
            _find_unreadable_files(responses.sparkSession, raw_path),
            "read",
            "file_name",
            "file_name",
            "reason",
        ),
    ]
    report = replace_table(
        reduce(DataFrame.union, stage_problems).filter("reason IS NOT NULL"),
        output_path,
    )
    log.warning("the ingest's problems, if any, are listed in %s", output_path)
    return report


def _rows(
    problems: DataFrame,
    stage: str,
    subject_col: str,
    file_col: Column | str,
    reason_col: str,
) -> DataFrame:
    selected = problems.select(
        lit(stage), col(subject_col).cast("string"), file_col, reason_col
    )
    return selected.toDF("stage", "subject", "file_name", "reason")


def _find_unfetched_resources(outcomes: DataFrame) -> DataFrame:
    attempted = outcomes.filter("outcome != 'skipped'")
    unfetched = attempted.join(
        get_last_fetched_per_file(outcomes).select("resource_id"), "resource_id", "anti"
    )
    return unfetched.withColumn("reason", coalesce("failure", lit("overwritten")))


def _find_unreadable_files(spark: SparkSession, raw_path: str) -> DataFrame:
    hidden_files = list_files(spark, raw_path).filter(is_hidden_name(col("file_name")))
    decoded = decode_folder(spark, raw_path)
    files_with_data = (
        decoded.records.filter("NOT is_header").select("file_name").distinct()
    )
    reason = when(col("charset") == UNDECODABLE, UNDECODABLE).otherwise("no_records")
    files_without_data = decoded.files.join(
        files_with_data, "file_name", "anti"
    ).select("file_name", reason.alias("reason"))
    return files_without_data.union(hidden_files.select("file_name", lit("hidden")))
