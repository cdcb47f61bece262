"""Serve silver through path-based reads, an external SQL table, and scan-limited queries."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quarterbook.functions.fiscal import is_queryable_year
from quarterbook.plans.scan_cost import file_bytes, scan_bytes
from quarterbook.plans.silver import read_silver
from quarterbook.schema import SERVED_YEARS
from quarterbook.sinks.exports import export_csv
from quarterbook.storage import Location

SCAN_LIMIT_BYTES = 1 << 30


class QueryRejectedError(ValueError):
    """Raised when a statement is not a query or would exceed the scan limit."""


@dataclass(frozen=True)
class QueryResult:
    """A query's export path, exported rows, and upper bound on bytes scanned."""

    path: str
    rows: DataFrame
    scan_bytes: int


def read_years(spark: SparkSession, silver: str, start: int, end: int) -> DataFrame:
    """Read the served fiscal years from `start` to `end` inclusive, pruning other partitions."""
    year = col("fiscal_year")
    return read_silver(spark, silver).filter(
        is_queryable_year(year) & year.between(start, end)
    )


def ensure_database(spark: SparkSession, database: str, parent: str) -> None:
    """Create the database if it does not exist.

    Uses a dedicated folder under `parent`, because dropping a database deletes its folder.
    """
    folder = (Location(spark, parent) / f"{database}.db").uri
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{at}}",
        at=folder,
    )


def publish_table(
    spark: SparkSession, silver: str, database: str, table: str = "general_ledger"
) -> str:
    """Register silver as an external table and return its name. Call this after each write.

    Only served years found in storage are registered as partitions. Null and other years remain in
    storage but are not visible through the table. Dropping the table does not delete its files.
    """
    folder = Location(spark, silver)
    schema = read_silver(spark, silver).schema
    name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
    ensure_database(spark, database, folder.parent.uri)
    if spark.catalog.tableExists(name) and not _matches_table_definition(
        spark, name, folder, schema
    ):
        raise ValueError(
            f"{name} exists, but is not an external table of this schema on {folder}"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        "PARTITIONED BY (fiscal_year) LOCATION {at}",
        at=folder.uri,
    )

    served_partitions = {f"fiscal_year={year}" for year in SERVED_YEARS}
    stored_partitions = served_partitions.intersection(folder.names())
    catalog_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    for partition in sorted(stored_partitions - catalog_partitions):
        spark.sql(f"ALTER TABLE {name} ADD PARTITION ({partition})")
    for partition in sorted(catalog_partitions - stored_partitions):
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({partition})")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    spark.catalog.refreshTable(name)
    return name


def run_query(
    spark: SparkSession,
    sql: str,
    results_root: str,
    parameters: Mapping[str, Any] | None = None,
    scan_limit: int | None = SCAN_LIMIT_BYTES,
) -> QueryResult:
    """Run a query with `:name` parameters and export its result to a new folder in `results_root`.

    Raises `QueryRejectedError` before execution if the statement is not a query or its
    `scan_bytes` estimate exceeds `scan_limit`.
    """
    sql = sql.strip().rstrip(";")
    parameters = dict(parameters or {})
    try:
        # Spark executes commands eagerly, so validate inside a CTE, which only accepts queries.
        spark.sql(f"SELECT 1 FROM (WITH _asked AS (\n{sql}\n) SELECT 1)", parameters)
    except ParseException as error:
        raise QueryRejectedError(
            f"not a single well-formed query: {error.getMessage()}"
        ) from error
    result = spark.sql(sql, parameters)
    estimated_bytes = file_bytes(result)
    if scan_limit is not None and estimated_bytes > scan_limit:
        estimated_bytes = scan_bytes(result)
    if scan_limit is not None and estimated_bytes > scan_limit:
        raise QueryRejectedError(
            f"the query would scan {estimated_bytes:,} bytes but the limit is {scan_limit:,}; "
            "choose fewer columns, or add a condition on fiscal_year"
        )
    path = f"{results_root}/{uuid.uuid4()}"
    return QueryResult(path, export_csv(result, path), estimated_bytes)


def _matches_table_definition(
    spark: SparkSession, name: str, folder: Location, schema: StructType
) -> bool:
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return (
        details["Type"] == "EXTERNAL"
        and Location(spark, details["Location"]).uri == folder.uri
        and dict(spark.table(name).dtypes)
        == {f.name: f.dataType.simpleString() for f in schema}
    )


def _quote_identifier(identifier: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", identifier):
        raise ValueError(f"{identifier!r} is not a valid database or table name")
    return f"`{identifier}`"
