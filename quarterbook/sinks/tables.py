"""Overwrite a Parquet table, or some of its partitions, by staging new files and swapping them in.

Spark's overwrite modes delete old files before moving new ones in, so a failure in between loses
rows. They also cannot rewrite a table from itself, truncate a partition, or validate the new files
first. See `swaps`.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quarterbook.session import use_default_settings
from quarterbook.sinks.swaps import (
    check_no_unfinished_swaps,
    finish_interrupted_swaps,
    staged_swap,
)
from quarterbook.storage import Location

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 24}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its columns in `schema` order, even if it has no data files.

    Raises `UnfinishedSwapError` rather than returning partial data.
    """
    check_no_unfinished_swaps(Location(spark, path))
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_for_update(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table that the caller will rewrite, first completing any interrupted swap."""
    finish_interrupted_swaps(Location(spark, path).make_folder())
    return read_table(spark, path, schema)


def write_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new table. Each task keeps one file open per partition instead of sorting its rows.

    A task that exceeds the limit in `CONCURRENT_WRITERS_CONF` falls back to sorting the rest.
    """
    with use_default_settings(rows.sparkSession, CONCURRENT_WRITERS_CONF):
        rows.write.parquet(path, partitionBy=partition_by)


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table with `rows` and return the stored table."""
    with staged_swap(rows.sparkSession, path) as staging_path:
        write_table(rows, staging_path, partition_by)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: str,
    also: Iterable[int | None] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the partitions present in `rows`, keep the others, and return the stored table.

    Partitions listed in `also` are truncated if `rows` has no data for them.
    `check` validates the staged data before the swap. If it raises, the table is left unchanged.
    """
    spark = rows.sparkSession
    with staged_swap(
        spark, path, only=partition_names(partition_by, also)
    ) as staging_path:
        write_table(rows, staging_path, partition_by)
        if check:
            check(read_table(spark, staging_path, rows.schema))
    return read_table(spark, path, rows.schema)


def partition_names(column: str, values: Iterable[int | None]) -> set[str]:
    """Return the Hive-style folder names for the given partition values."""
    return {
        f"{column}={NULL_PARTITION if value is None else value}" for value in values
    }


def get_partition_values(rows: DataFrame, column: Column | str) -> list[int | None]:
    """Collect the distinct values of a partition column in `rows`, one per partition folder."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def partition_filter(column: str, values: Iterable[int | None]) -> Column:
    """Build a partition-pruning predicate for the given values, which may include null."""
    values = set(values)
    predicate = col(column).isin(sorted(values - {None}))
    return predicate | col(column).isNull() if None in values else predicate
