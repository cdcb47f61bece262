"""Restore an archived deployment to scratch space so that jobs can run against it."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.plans.ingest import open_state
from quarterbook.plans.store import Store
from quarterbook.session import create_scratch_folder
from quarterbook.sinks.tables import write_table
from quarterbook.sources.archive import load, restore_raw_folder
from quarterbook.sources.portal import SavedPortal


def restore_store(
    spark: SparkSession,
    archive: str,
    *,
    raw: bool = False,
    state: bool = False,
    silver: bool = False,
) -> Store:
    """Create a store in scratch space containing the selected parts of the archive."""
    store = Store(create_scratch_folder(spark, "store"))
    if raw:
        restore_raw_folder(spark, archive, store.root)
    if state:
        open_state(spark, store.state).write(load(spark, archive, "ingest_state"))
    if silver:
        write_table(load(spark, archive, "silver_ledger"), store.silver, "fiscal_year")
    return store


def load_archived_publisher(
    spark: SparkSession, archive: str
) -> tuple[DataFrame, SavedPortal]:
    """The archived catalog responses, and a portal that gives the archived answers."""
    portal = SavedPortal(load(spark, archive, "portal_files"))
    return load(spark, archive, "catalog_responses"), portal
