"""Named queries that read an archive's catalog responses and raw files."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.session import create_scratch_folder
from quarterbook.sources import catalog, inference, ledger_csv
from quarterbook.sources.archive import load, restore_raw_folder
from quarterbook.sources.listing import list_objects, list_visible_files
from quarterbook.sources.records import decode_folder


def catalog_resources(spark: SparkSession, archive: str) -> DataFrame:
    """Return all entries from the saved catalog responses, with CSV files flagged."""
    responses = load(spark, archive, "catalog_history")
    catalog.warn_about_rejected(responses)
    return catalog.resource_entries(responses.distinct())


def file_inventory(spark: SparkSession, archive: str) -> DataFrame:
    """List the key and size of every file in the store, including empty and hidden files."""
    store = create_scratch_folder(spark, "store")
    restore_raw_folder(spark, archive, store)
    return list_objects(spark, store).select("object_key", "size_bytes")


def read_ledger_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Read all data lines in the raw folder with the production reader, including malformed lines."""
    return ledger_csv.read_ledger_csv(spark, restore_raw_folder(spark, archive))


def read_typed_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw folder's `.csv` files, casting department and account to integers."""
    return ledger_csv.read_typed_csv(spark, restore_raw_folder(spark, archive))


def read_numbered_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw folder with line numbers and ingestion timestamps, for revisions and audits."""
    raw_folder = restore_raw_folder(spark, archive)
    file_metadata = load(spark, archive, "raw_files").drop("body")
    files = (
        list_visible_files(spark, raw_folder)
        .drop("modified_at")
        .join(file_metadata, "file_name")
    )
    return ledger_csv.read_loaded_lines(files, raw_folder)


def read_mixed_encoding(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw folder, detecting each file's charset and preserving multiline records."""
    decoded = decode_folder(spark, restore_raw_folder(spark, archive))
    decoded.warn_about_undecodable()
    return decoded.ledger_rows()


def infer_file_types(spark: SparkSession, archive: str) -> DataFrame:
    """Infer column types for each raw file, to reveal schema drift between files."""
    return inference.infer_types(
        decode_folder(spark, restore_raw_folder(spark, archive)).records
    )


def read_inferred_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw folder into one DataFrame with inferred column names and types."""
    return inference.read_inferred_csv(spark, restore_raw_folder(spark, archive))
