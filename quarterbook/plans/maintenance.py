"""Silver table maintenance: compaction, vacuuming, and storage and scan size reports."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    regexp_extract,
    struct,
)

from quarterbook.functions.csv import parse_integer
from quarterbook.functions.fiscal import is_excluded_year
from quarterbook.functions.money import total
from quarterbook.functions.rows import row_count
from quarterbook.operators.cleaning import clean_postings
from quarterbook.operators.compare import differing_years
from quarterbook.plans.serving import SCAN_LIMIT_BYTES
from quarterbook.plans.silver import read_silver
from quarterbook.session import materialize
from quarterbook.sinks.swaps import finish_interrupted_swaps, vacuum_table
from quarterbook.sinks.tables import partition_filter, replace_partitions
from quarterbook.sources.footers import with_footer_sizes
from quarterbook.sources.listing import list_objects
from quarterbook.storage import Location

TARGET_FILE_BYTES = 128 << 20


def scan_sizes(objects: DataFrame, prefix: str = "silver/fiscal_year=") -> DataFrame:
    """Count files and bytes per year in an object listing, flagging years over the scan limit.

    A data file is a non-hidden `.parquet` file directly in a folder named `prefix` plus a partition
    value. Non-integer values are grouped under a null year.
    """
    file_pattern = rf"\A{re.escape(prefix)}([^/]*)/[^/_.][^/]*\.parquet\z"
    year = parse_integer(regexp_extract("object_key", file_pattern, 1)).alias(
        "fiscal_year"
    )
    return (
        objects.filter(col("object_key").rlike(file_pattern))
        .groupBy(year)
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") < TARGET_FILE_BYTES).alias("small_files"),
        )
        .withColumn("over_budget", col("total_bytes") > SCAN_LIMIT_BYTES)
        .withColumn("served", ~is_excluded_year(col("fiscal_year")))
    )


def compact(
    spark: SparkSession, silver: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each year partition into at most `ceil(stored size / file_bytes)` files.

    Partitions already within that limit are skipped. New files are swapped in only after their
    counts, totals and row hashes match the originals. Returns each year's row count, source file
    count and total amount after compaction, with `files_before` and `files_after`.
    """
    finish_interrupted_swaps(Location(spark, silver))
    silver_df = read_silver(spark, silver)
    before = materialize(_get_partition_sizes(spark, silver))
    plan = before.withColumn("wanted", ceil(col("bytes") / file_bytes)).filter(
        "files > wanted"
    )
    target_file_counts = {row.fiscal_year: row.wanted for row in plan.collect()}
    if target_file_counts:
        original_df = silver_df.filter(
            partition_filter("fiscal_year", target_file_counts)
        )

        def validate_compaction(compacted_df: DataFrame) -> None:
            if years := differing_years(original_df, compacted_df):
                raise RuntimeError(f"compaction would change the rows of {years}")

        silver_df = replace_partitions(
            _repartition_for_compaction(silver_df, target_file_counts),
            silver,
            "fiscal_year",
            check=validate_compaction,
        )
    return _report(silver_df, before, _get_partition_sizes(spark, silver))


def reclaim_storage(spark: SparkSession, silver: str) -> DataFrame:
    """Vacuum this application's replaced and orphaned files; return `summarize_storage_usage`."""
    vacuum_table(Location(spark, silver))
    return summarize_storage_usage(spark, silver)


def summarize_storage_usage(spark: SparkSession, silver: str) -> DataFrame:
    """Compare live data with physical storage for each year.

    `row_count` and `total_amount` cover live rows. `held_rows` and `held_bytes` cover all data
    files, including hidden ones. Any excess is replaced or orphaned data.
    """
    partition_value = regexp_extract(
        "object_key", r"(?:\A|/)fiscal_year=([^/]*)/[^/]*\.parquet\z", 1
    )
    year_key = struct("fiscal_year").alias("year")
    storage_stats = (
        with_footer_sizes(
            list_objects(spark, silver).filter(partition_value != ""), silver
        )
        .withColumn("fiscal_year", parse_integer(partition_value))
        .groupBy(year_key)
        .agg(F.sum("rows").alias("held_rows"), F.sum("size_bytes").alias("held_bytes"))
    )
    live_by_year = clean_postings(read_silver(spark, silver)).groupBy(year_key)
    usage = live_by_year.agg(row_count(), total("amount").alias("total_amount")).join(
        storage_stats, "year", "right"
    )
    return (
        usage.select("year.fiscal_year", "*")
        .drop("year")
        .fillna({"row_count": 0, "total_amount": 0})
    )


def _report(silver_df: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the joins null-safe.
    year_key = struct("fiscal_year").alias("year")
    return (
        clean_postings(silver_df)
        .groupBy(year_key)
        .agg(
            row_count(),
            count_distinct("source_file").alias("source_files"),
            total("amount").alias("total_amount"),
        )
        .join(before.select(year_key, col("files").alias("files_before")), "year")
        .join(after.select(year_key, col("files").alias("files_after")), "year")
        .select("year.fiscal_year", "*")
        .drop("year")
    )


def _get_partition_sizes(spark: SparkSession, silver: str) -> DataFrame:
    """Return `files` and `bytes` per year using only the file listing."""
    files = spark.read.format("binaryFile").load(silver, recursiveFileLookup=True)
    year = parse_integer(regexp_extract("path", "/fiscal_year=([^/]*)/[^/]*$", 1))
    return files.groupBy(year.alias("fiscal_year")).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _repartition_for_compaction(
    silver_df: DataFrame, target_file_counts: dict[int | None, int]
) -> DataFrame:
    """Select the years to compact, limiting each to one Spark partition per target file."""
    # Coalesce multi-file years to avoid a shuffle: each task just reads several existing files.
    multi_file_dfs = [
        silver_df.filter(partition_filter("fiscal_year", [year])).coalesce(num_files)
        for year, num_files in target_file_counts.items()
        if num_files > 1
    ]
    is_single_file = partition_filter(
        "fiscal_year",
        [year for year, num_files in target_file_counts.items() if num_files == 1],
    )
    return reduce(
        DataFrame.union,
        multi_file_dfs,
        silver_df.filter(is_single_file).repartition("fiscal_year"),
    )
