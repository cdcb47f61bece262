"""Build the silver table (the cleaned ledger) from the raw folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quarterbook.notices import log
from quarterbook.operators.cleaning import to_silver
from quarterbook.operators.compare import differing_years
from quarterbook.operators.lookup import LookupTable
from quarterbook.quality.profile import empty_columns, profile_columns
from quarterbook.schema import DROPPED_COLUMNS, LEDGER_COLUMNS, SILVER_SCHEMA, columns
from quarterbook.session import (
    use_default_settings,
    materialize,
    scratch_scope,
    cap_size_settings,
)
from quarterbook.sinks.exports import write_manifest
from quarterbook.sinks.snapshots import SnapshotStore
from quarterbook.sinks.tables import (
    partition_filter,
    get_partition_values,
    read_for_update,
    read_table,
    replace_partitions,
    replace_table,
)
from quarterbook.sources.ledger_csv import (
    read_ledger_csv,
    read_ledger_files,
    read_typed_csv,
)
from quarterbook.sources.listing import list_visible_files
from quarterbook.storage import Location, check_paths_disjoint, is_hidden

# Shuffle data shrinks 4-8x when written as Parquet.
_LARGE_FILES_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "768m"}
# A task that writes many outlier year partitions sorts its input split, which grows 25x in memory.
_SORT_SPLIT_SIZE_CONF = {"spark.sql.files.maxPartitionBytes": 32 << 20}


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    """Read silver with its stored schema, or with `SILVER_SCHEMA` if the table is empty."""
    if not _has_partitions(spark, silver):
        return read_table(spark, silver, SILVER_SCHEMA)
    stored_schema = spark.read.parquet(silver).drop("fiscal_year").schema
    return read_table(spark, silver, columns(stored_schema, fiscal_year="integer"))


def open_for_update(spark: SparkSession, silver: str, schema: StructType) -> DataFrame:
    """Call `read_for_update` and raise on a schema mismatch, since mixed schemas break reads."""
    existing = read_for_update(spark, silver, schema)
    if _has_partitions(spark, silver):
        if schema_diff := set(existing.dtypes) ^ set(read_silver(spark, silver).dtypes):
            raise ValueError(
                f"{silver} was built with other columns: {sorted(schema_diff)}"
            )
    return existing


def raw_to_silver(
    spark: SparkSession, raw: str, silver: str, manifest: str
) -> DataFrame:
    """Clean all raw files and write them to silver, overwriting only the years they contain.

    Files are quarterly but partitions are yearly, so all files are read: writing only a changed one
    would delete the other quarters of its year. No rows are shuffled. Returns the stored table.
    """
    _check_locations(spark, silver, manifest, raw=raw)
    open_for_update(spark, silver, SILVER_SCHEMA)
    table = replace_partitions(
        to_silver(read_ledger_csv(spark, raw)), silver, "fiscal_year"
    )
    write_manifest(spark, manifest, DROPPED_COLUMNS)
    return table


@scratch_scope()
def update_changed_files(
    spark: SparkSession, raw: str, silver: str, manifest: str
) -> DataFrame:
    """Update silver incrementally from the files added or changed since the last call.

    A changed file's rows replace its existing rows. Unlike `raw_to_silver`, this retains rows from
    files that were removed from the raw folder. Returns the stored table.
    """
    _check_locations(spark, silver, manifest, raw=raw)
    table = open_for_update(spark, silver, SILVER_SCHEMA)
    files = materialize(list_visible_files(spark, raw))
    checkpoint = SnapshotStore(spark, f"{silver}/_loaded_files", files.schema)
    changed_files = materialize(files.join(checkpoint.latest(), files.columns, "anti"))

    if not changed_files.isEmpty():
        file_names = LookupTable(
            changed_files.select(col("file_name").alias("source_file"))
        )
        # Find the affected years with a single-column scan, so no other year is read in full.
        years = get_partition_values(
            file_names.join_to(table, ["source_file"], "semi"), "fiscal_year"
        )
        incoming = to_silver(read_ledger_files(changed_files, raw))
        table = replace_files(table, file_names, incoming, silver, years)
        # Write the checkpoint last, so the same files are reprocessed after a failure.
        checkpoint.write(files)
    write_manifest(spark, manifest, DROPPED_COLUMNS)
    return table


def replace_files(
    existing: DataFrame,
    files: LookupTable,
    incoming: DataFrame,
    silver: str,
    file_years: Collection[int | None],
    changed_years: Collection[int | None] = (),
) -> DataFrame:
    """Replace the existing rows of each `source_file` in `files` with `incoming`.

    `file_years` lists the partitions that contain those existing rows. Only partitions that gain
    or lose rows are rewritten, preserving their rows from other files. Partitions in
    `changed_years` are rewritten without being compared first.
    """
    incoming = materialize(incoming.select(*existing.columns))
    to_compare = existing.filter(
        partition_filter("fiscal_year", set(file_years) - set(changed_years))
    )
    old_rows = files.join_to(to_compare, ["source_file"], "semi")
    is_changed = partition_filter("fiscal_year", changed_years).eqNullSafe(True)
    years_to_rewrite = [
        *changed_years,
        *differing_years(old_rows, incoming.filter(~is_changed)),
    ]
    log.info("rewriting the years %s", years_to_rewrite)
    if not years_to_rewrite:
        return existing
    merged = incoming.unionByName(files.join_to(existing, ["source_file"], "anti"))
    rows_to_write = merged.filter(partition_filter("fiscal_year", years_to_rewrite))
    return replace_partitions(
        rows_to_write, silver, "fiscal_year", also=years_to_rewrite
    )


def rebuild_typed(
    spark: SparkSession, raw: str, silver: str, manifest: str
) -> DataFrame:
    """Fully rebuild silver from the `.csv` files, with integer department and account columns.

    Rows are rebalanced by year: a small year is written as one file, and a large year is split
    across tasks sized to produce large files. Returns the stored table.
    """
    _check_locations(spark, silver, manifest, raw=raw)
    rebalanced = to_silver(read_typed_csv(spark, raw)).hint("rebalance", "fiscal_year")
    with use_default_settings(spark, _LARGE_FILES_CONF):
        table = replace_table(rebalanced, silver, "fiscal_year")
    write_manifest(spark, manifest, DROPPED_COLUMNS)
    return table


def rebuild_without_empty_columns(
    ledger: DataFrame, silver: str, manifest: str
) -> list[str]:
    """Fully rebuild silver, dropping the columns profiled as empty instead of a fixed list.

    Returns the dropped column names in source file order. The partition column is never dropped.
    """
    spark = ledger.sparkSession
    _check_locations(spark, silver, manifest)
    candidates = [name for name in LEDGER_COLUMNS if name != "fiscal_year"]
    dropped_columns = empty_columns(profile_columns(ledger.select(*candidates)))
    with cap_size_settings(spark, _SORT_SPLIT_SIZE_CONF):
        replace_table(to_silver(ledger, dropped_columns), silver, "fiscal_year")
    write_manifest(spark, manifest, dropped_columns)
    return dropped_columns


def _has_partitions(spark: SparkSession, silver: str) -> bool:
    return not all(is_hidden(name) for name in Location(spark, silver).names())


def _check_locations(
    spark: SparkSession, silver: str, manifest: str, **inputs: str
) -> None:
    check_paths_disjoint(spark, silver=silver, manifest=manifest, **inputs)
    for input_name, path in inputs.items():
        if not Location(spark, path).matches_anything():
            raise ValueError(f"{input_name} ({path}) does not exist")
    table_location = Location(spark, silver)
    if table_location.exists() and not table_location.is_folder():
        raise ValueError(f"silver ({table_location}) must be a folder")
    if Location(spark, manifest).is_folder():
        raise ValueError(f"manifest ({manifest}) must be a file")
