"""Partitioned, bucketed Parquet tables that can be joined on their key without a shuffle.

Spark only supports bucketing through its catalog, so each folder is temporarily registered under a
unique table name. The bucket count is stored in the file metadata, so it stays in sync with them.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.session import changed_settings, use_default_settings
from quarterbook.sinks.swaps import staged_swap
from quarterbook.sinks.tables import (
    CONCURRENT_WRITERS_CONF,
    partition_names,
    read_table,
)
from quarterbook.storage import Location

_PARTITION_DISCOVERY_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}
# Only the V2 Parquet data source can compute a count from file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# By default, Spark assigns files to tasks by size unless a join needs the buckets.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table at `path`. Other readers see an ordinary partitioned table."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    partition_by: str

    def buckets(self) -> int | None:
        """Return the bucket count, or None if the table is empty or not bucketed."""
        table = Location(self.spark, self.path)
        for folder in (table / name for name in table.names(f"{self.partition_by}=*")):
            if file_name := folder.any_name("part-*"):
                file_schema = self.spark.read.parquet((folder / file_name).uri).schema
                return file_schema[self.key].metadata.get("buckets")
        return None

    def count(self) -> int:
        """Return the row count from the Parquet footers, without scanning the data."""
        with changed_settings(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            return read_table(self.spark, self.path, self.schema).count()

    def read(self, num_buckets: int | None = None) -> DataFrame:
        """Read the table with its bucketing visible to Spark. Look up `num_buckets` if omitted."""
        unbucketed_df = read_table(self.spark, self.path, self.schema)
        if not (num_buckets := num_buckets or self.buckets()):
            return unbucketed_df
        with self._catalog_entry() as table_name:
            uri = (
                Location(self.spark, self.path)
                .uri.replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet"
                f" PARTITIONED BY ({self.partition_by})"
                f" CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION '{uri}'"
            )
            return self.spark.table(table_name).select(*self.schema.names)

    def write(
        self,
        df: DataFrame,
        num_buckets: int,
        partition_values: Iterable[int | None] | None = None,
    ) -> None:
        """Overwrite the table or, given `partition_values`, only those partitions and any in `df`.

        Each task writes a file for every bucket it holds, so `df` should be partitioned by the key.
        For a partial overwrite, `num_buckets` must match the table's current bucket count. As in
        `write_table`, tasks use concurrent file writers instead of sorting their rows.
        """
        annotated_df = df.withMetadata(self.key, {"buckets": num_buckets})
        writer = annotated_df.write.partitionBy(self.partition_by).bucketBy(
            num_buckets, self.key
        )
        partitions = (
            None
            if partition_values is None
            else partition_names(self.partition_by, partition_values)
        )
        with (
            staged_swap(self.spark, self.path, partitions) as staging_path,
            self._catalog_entry() as table_name,
            use_default_settings(
                self.spark, CONCURRENT_WRITERS_CONF | _BUCKETED_SCAN_CONF
            ),
        ):
            writer.saveAsTable(
                table_name, "parquet", path=staging_path, compression="zstd"
            )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit, keeping its files."""
        table_name = f"quarterbook_{uuid.uuid4().hex}"
        try:
            with changed_settings(self.spark, _PARTITION_DISCOVERY_CONF):
                yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
