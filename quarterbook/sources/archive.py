"""Read archives: folders of Parquet tables holding a point-in-time snapshot of one deployment.

Every named query takes `(spark, archive)` and treats the archive as read-only. Jobs that modify
files or tables work on a copy restored to scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.schema import (
    LOADED_SCHEMA,
    RESPONSE_SCHEMA,
    SILVER_SCHEMA,
    STATE_SCHEMA,
    columns,
)
from quarterbook.session import create_scratch_folder
from quarterbook.sinks.landing import unpack_files

TABLES = {
    # Rows from every file loaded so far, parsed but not cleaned.
    "ledger_raw": LOADED_SCHEMA,
    # Other delivered versions of entire files.
    "ledger_revisions": LOADED_SCHEMA,
    # The silver table written by previous runs.
    "silver_ledger": SILVER_SCHEMA,
    # The contents of the raw folder.
    "raw_files": columns(
        file_name="string", modified_at="timestamp_ntz", body="binary"
    ),
    # The publisher's HTTP response for each URL.
    "portal_files": columns(url="string", http_status="integer", body="binary"),
    # The latest and historical catalog responses for each dataset.
    "catalog_responses": RESPONSE_SCHEMA,
    "catalog_history": RESPONSE_SCHEMA,
    # Resources ingested by previous runs.
    "ingest_state": STATE_SCHEMA,
    # A listing of the object store.
    "store_objects": columns(
        object_key="string", size_bytes="long", modified_at="timestamp_ntz"
    ),
}


def table_path(archive: str, table_name: str) -> str:
    """Return the path of an archived table, which may be a single Parquet file or a folder."""
    return f"{archive}/{table_name}.parquet"


def load(
    spark: SparkSession, archive: str, table_name: str = "ledger_raw"
) -> DataFrame:
    """Read one of the `TABLES` from the archive."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(archive, table_name)
    )


def restore_raw_folder(
    spark: SparkSession, archive: str, store_path: str | None = None
) -> str:
    """Restore the archived files to `raw` under `store_path`, by default a new scratch folder."""
    folder = f"{store_path or create_scratch_folder(spark, 'store')}/raw"
    unpack_files(load(spark, archive, "raw_files"), folder)
    return folder
