"""Load all published files into one typed table to explore a dataset before defining its schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, size, struct, when
from pyspark.sql.types import StructType

from quarterbook.notices import report_problems
from quarterbook.operators.lookup import lookup
from quarterbook.plans.ingest import (
    fetch_resources,
    get_last_fetched_per_file,
    warn_about_failures,
)
from quarterbook.session import keeping_only_result, materialize
from quarterbook.sources.catalog import listed_resources
from quarterbook.sources.inference import infer_schema, cast_records
from quarterbook.sources.portal import Portal
from quarterbook.sources.records import decode_folder
from quarterbook.storage import Location


@keeping_only_result
def load_exploration_table(
    responses: DataFrame, portal: Portal, download_path: str, table_name: str
) -> DataFrame:
    """Create a table with the first file's inferred schema and append each compatible file.

    Files are appended by column position and never partially loaded. Returns each `file_name` with
    its `rows_loaded` and an `outcome`: `appended`, `unreadable`, `wrong_width` or `bad_value`. If
    no readable file has data, no schema can be inferred and no table is created.
    """
    spark = responses.sparkSession
    Location(spark, download_path).make_folder()
    fetched = fetch_resources(listed_resources(responses), portal, download_path)
    warn_about_failures(fetched)
    # Identify files by their download names from here on, since readers never treat them as hidden.
    files = get_last_fetched_per_file(fetched).select(
        col("copy_name").alias("file_name"),
        col("file_name").alias("listed_name"),
        struct("dataset_id", "entry_no").alias("listed_at"),
    )
    records = decode_folder(spark, download_path).records.withColumn(
        "width", size("fields")
    )
    records = materialize(records.select("file_name", "is_header", "width", "fields"))
    file_stats = materialize(
        files.join(_compute_file_stats(records), "file_name", "left")
    )

    schema = _infer_first_file_schema(records, file_stats)
    typed_records = cast_records(records, schema)
    report = materialize(_build_load_outcomes(file_stats, typed_records, len(schema)))
    is_appended = col("outcome") == "appended"
    if schema.fields:
        spark.catalog.createTable(table_name, source="parquet", schema=schema)
        valid_records = lookup(
            typed_records, report.filter(is_appended).select("file_name"), ["file_name"]
        )
        valid_records.select("row.*").write.insertInto(table_name)
    report_problems(
        report.filter(~is_appended).select("listed_name", "outcome"), "rejected files"
    )
    return report.select(
        col("listed_name").alias("file_name"), "outcome", "rows_loaded"
    )


def _compute_file_stats(records: DataFrame) -> DataFrame:
    header_width = F.max(when(col("is_header"), col("width")))
    return records.groupBy("file_name").agg(
        header_width.alias("width"),
        (F.max("width") <= header_width).alias("is_readable"),
        count_if(~col("is_header")).alias("data_rows"),
    )


def _infer_first_file_schema(records: DataFrame, file_stats: DataFrame) -> StructType:
    first_file = (
        file_stats.filter("is_readable AND data_rows > 0").orderBy("listed_at").first()
    )
    if first_file is None:
        return StructType()
    return infer_schema(records.filter(col("file_name") == first_file.file_name))


def _build_load_outcomes(
    file_stats: DataFrame, typed_records: DataFrame, num_columns: int
) -> DataFrame:
    cast_results = typed_records.groupBy("file_name").agg(
        bool_and("fits").alias("fits")
    )
    outcome = (
        when(~col("is_readable").eqNullSafe(True), "unreadable")
        .when(col("width") != num_columns, "wrong_width")
        .when(~col("fits"), "bad_value")
        .otherwise("appended")
    )
    rows_loaded = when(outcome == "appended", col("data_rows")).otherwise(0)
    return file_stats.join(cast_results, "file_name", "left").select(
        "file_name",
        "listed_name",
        outcome.alias("outcome"),
        rows_loaded.alias("rows_loaded"),
    )
