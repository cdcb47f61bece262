"""Named queries that run the ingest, silver and serving jobs on a restored archive."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when

from quarterbook.functions.money import total
from quarterbook.functions.rows import row_count
from quarterbook.operators.cleaning import clean_postings
from quarterbook.plans import changes, exploration, ingest, maintenance, serving, silver
from quarterbook.plans.problems import store_problems
from quarterbook.plans.refresh import refresh
from quarterbook.plans.restore import load_archived_publisher, restore_store
from quarterbook.schema import DROPPED_COLUMNS, LEDGER_COLUMNS
from quarterbook.session import create_scratch_folder
from quarterbook.sources.archive import load
from quarterbook.sources.catalog import listed_resources
from quarterbook.sources.listing import list_files

FUND_TOTALS_SQL = """
    SELECT fiscal_year, fund_code, funddescr, count(*) AS row_count,
           CAST(coalesce(sum(try_cast(posted_total_amt AS decimal(17, 2))), 0) AS decimal(38, 2))
               AS total_amount
    FROM IDENTIFIER(:ledger_table)
    GROUP BY fiscal_year, fund_code, funddescr
"""

PROGRAM_TOTALS_SQL = """
    SELECT fiscal_year, agencynbr, program_code, count(*) AS row_count,
           CAST(coalesce(sum(try_cast(posted_total_amt AS decimal(17, 2))), 0) AS decimal(38, 2))
               AS total_amount
    FROM IDENTIFIER(:ledger_table)
    WHERE ledger = :ledger
    GROUP BY fiscal_year, agencynbr, program_code
"""


def classify_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each listed CSV file as new, updated or unchanged without fetching it."""
    resources = listed_resources(load(spark, archive, "catalog_responses"))
    return changes.classify_changes(
        resources, load(spark, archive, "ingest_state")
    ).select(
        "resource_id",
        "dataset_id",
        "resource_name",
        "url",
        "last_modified",
        "change_status",
    )


def change_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Dry-run the ingest, counting new, updated and unchanged files per dataset."""
    return changes.summarize_changes(
        load(spark, archive, "catalog_responses"), load(spark, archive, "ingest_state")
    )


def fetch_resources(spark: SparkSession, archive: str) -> DataFrame:
    """Check links by fetching every listed file and returning its size and checksum, or error."""
    responses, portal = load_archived_publisher(spark, archive)
    download_path = create_scratch_folder(spark, "downloads")
    fetched = ingest.fetch_resources(listed_resources(responses), portal, download_path)
    return fetched.select("resource_id", "url", "size_bytes", "sha256", "error")


def ingest_incremental(spark: SparkSession, archive: str) -> DataFrame:
    """Run the monthly ingest and return the outcome for each listed resource."""
    store = restore_store(spark, archive, raw=True, state=True)
    report = ingest.ingest(
        *load_archived_publisher(spark, archive), store.state, store.raw
    )
    return report.outcomes.withColumnRenamed("resource_name", "file_name").select(
        "resource_id", "file_name", "change_status", "outcome", "size_bytes", "sha256"
    )


def ingest_backfill(spark: SparkSession, archive: str) -> DataFrame:
    """Run an initial load into an empty store and list each raw file with its source resource."""
    store = restore_store(spark, archive)
    report = ingest.ingest(
        *load_archived_publisher(spark, archive), store.state, store.raw
    )
    sources = ingest.get_last_fetched_per_file(report.outcomes).select(
        "file_name", "resource_id", "sha256"
    )
    raw_files = list_files(spark, store.raw)
    return raw_files.join(sources, "file_name", "left").select(
        "file_name", "resource_id", "size_bytes", "sha256"
    )


def ingest_problem_report(spark: SparkSession, archive: str) -> DataFrame:
    """Run the monthly ingest and report every unusable response, resource and file."""
    store = restore_store(spark, archive, raw=True, state=True)
    responses, portal = load_archived_publisher(spark, archive)
    report = ingest.ingest(responses, portal, store.state, store.raw)
    return store_problems(
        responses, report.outcomes, store.raw, f"{store.reports}/problems"
    )


def raw_to_silver(spark: SparkSession, archive: str) -> DataFrame:
    """Clean raw files into silver, overwriting only their year partitions, and return silver."""
    store = restore_store(spark, archive, raw=True, silver=True)
    return silver.raw_to_silver(spark, store.raw, store.silver, store.manifest)


def rebuild_silver_typed(spark: SparkSession, archive: str) -> DataFrame:
    """Fully rebuild and return the silver table with integer department and account codes."""
    store = restore_store(spark, archive, raw=True, silver=True)
    return silver.rebuild_typed(spark, store.raw, store.silver, store.manifest)


def silver_detect_empty_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Build silver without columns detected as empty and compare them with the fixed drop list."""
    store = restore_store(spark, archive)
    ledger = load(spark, archive).select(*LEDGER_COLUMNS, "source_file")
    dropped_cols = silver.rebuild_without_empty_columns(
        ledger, store.silver, store.manifest
    )
    column_name = col("column_name")
    manifest_line = array_position(
        lit(dropped_cols).cast("array<string>"), column_name
    ).cast("int")
    column_names = spark.tvf.explode(lit(list(LEDGER_COLUMNS))).toDF("column_name")
    return column_names.select(
        column_name,
        (manifest_line > 0).alias("dropped"),
        column_name.isin(*DROPPED_COLUMNS).alias("on_fixed_list"),
        when(manifest_line > 0, manifest_line).alias("manifest_line"),
    )


def refresh_ledger(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest, rebuild and publish, then aggregate the serving table by year and source file."""
    store = restore_store(spark, archive, raw=True, state=True, silver=True)
    report = refresh(
        *load_archived_publisher(spark, archive), store, _new_database_name()
    )
    return (
        clean_postings(spark.table(report.table))
        .groupBy("fiscal_year", "source_file", "extracted_quarter")
        .agg(row_count(), total("amount").alias("total_amount"))
    )


def update_changed_files(spark: SparkSession, archive: str) -> DataFrame:
    """Build silver, ingest, then parse only newly landed files and rewrite the affected years."""
    store = restore_store(spark, archive, raw=True, state=True)
    silver.update_changed_files(spark, store.raw, store.silver, store.manifest)
    ingest.ingest(*load_archived_publisher(spark, archive), store.state, store.raw)
    return silver.update_changed_files(spark, store.raw, store.silver, store.manifest)


def load_exploration_table(spark: SparkSession, archive: str) -> DataFrame:
    """Load all listed files using the first file's inferred schema and report each outcome."""
    database = _new_database_name()
    serving.ensure_database(
        spark, database, create_scratch_folder(spark, "exploration")
    )
    responses, portal = load_archived_publisher(spark, archive)
    download_path = create_scratch_folder(spark, "downloads")
    return exploration.load_exploration_table(
        responses, portal, download_path, f"{database}.ledger"
    )


def read_year_range(spark: SparkSession, archive: str) -> DataFrame:
    """Read fiscal years 2019 to 2021 from silver, omitting years excluded from serving."""
    return serving.read_years(
        spark, restore_store(spark, archive, silver=True).silver, 2019, 2021
    )


def serve_ledger_table(spark: SparkSession, archive: str) -> DataFrame:
    """Publish silver, aggregate by year and fund in SQL, and return the exported CSV rows."""
    store = restore_store(spark, archive, silver=True)
    parameters = {
        "ledger_table": serving.publish_table(spark, store.silver, _new_database_name())
    }
    return serving.run_query(
        spark, FUND_TOTALS_SQL, store.results, parameters, scan_limit=None
    ).rows


def adhoc_sql(spark: SparkSession, archive: str) -> DataFrame:
    """Run and export an ad hoc query for actual spending by program, enforcing the scan limit."""
    store = restore_store(spark, archive, silver=True)
    table = serving.publish_table(spark, store.silver, _new_database_name())
    parameters = {"ledger_table": table, "ledger": "ACTUALS"}
    return serving.run_query(spark, PROGRAM_TOTALS_SQL, store.results, parameters).rows


def scan_size_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report silver file counts and bytes per year, flagging years over the scan limit."""
    return maintenance.scan_sizes(
        load(spark, archive, "store_objects"), "silver/FISCAL_YEAR="
    )


def _new_database_name() -> str:
    return f"quarterbook_{uuid.uuid4().hex}"
