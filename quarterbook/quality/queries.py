"""Named data quality queries for an archive's ledger, raw files and catalog."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import cleaning
from quarterbook.quality import (
    codes,
    dependencies,
    distributions,
    duplicates,
    preview,
    profile,
    raw_files,
    reconciliation,
)
from quarterbook.quality.quarantine import quarantine_lines
from quarterbook.quality.repair import repair_files
from quarterbook.quality.report import check_quality
from quarterbook.schema import LEDGER_COLUMNS
from quarterbook.session import create_scratch_folder
from quarterbook.sources.archive import load, restore_raw_folder
from quarterbook.sources.ledger_csv import read_ledger_csv
from quarterbook.sources.catalog import listed_resources


def data_quality_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report missing values, empty columns, conflicting descriptions and non-integer codes."""
    return check_quality(load(spark, archive)).findings


def schema_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Return each ledger column's type and its null, blank and populated counts."""
    return profile.profile_columns(load(spark, archive).select(*LEDGER_COLUMNS))


def blanks_to_null(spark: SparkSession, archive: str) -> DataFrame:
    """Replace empty and whitespace-only strings in the ledger with null."""
    return cleaning.blanks_to_null(load(spark, archive), LEDGER_COLUMNS)


def drop_empty_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Drop ledger columns that contain only null or blank values."""
    return profile.drop_empty_columns(load(spark, archive))


def missing_rate_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Find files where a column's missing rate is far higher or lower than in other files."""
    return profile.missing_rate_drift(load(spark, archive))


def dropped_column_loss(spark: SparkSession, archive: str) -> DataFrame:
    """Report the values lost per file when the silver layer drops its fixed list of columns."""
    return profile.dropped_column_loss(load(spark, archive))


def sample_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Return a random sample of five ledger rows."""
    return preview.random_rows(load(spark, archive), 5)


def preview_by_type(spark: SparkSession, archive: str) -> DataFrame:
    """Preview the first two ledger rows cell by cell, separating text and numeric values."""
    return preview.cells_by_type(preview.first_lines(load(spark, archive), 2))


def distinct_values(spark: SparkSession, archive: str) -> DataFrame:
    """Count each distinct class, department and account code, and flag those that are integers."""
    return codes.distinct_codes(load(spark, archive))


def non_integer_values(spark: SparkSession, archive: str) -> DataFrame:
    """Return five examples each of non-integer class, department and account codes."""
    return codes.non_integer_codes(load(spark, archive))


def year_period_spellings(spark: SparkSession, archive: str) -> DataFrame:
    """List each distinct raw year or period value and the integer it is parsed to."""
    return codes.profile_year_and_period_formats(load(spark, archive))


def dependency_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Check whether every code maps to a single description for each audited column pair."""
    return dependencies.audit_pairs(load(spark, archive))


def dependency_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Find codes that have more than one description."""
    return dependencies.conflicting_codes(load(spark, archive))


def dependency_details(spark: SparkSession, archive: str) -> DataFrame:
    """Count rows per description for codes that have multiple descriptions."""
    return dependencies.conflict_details(load(spark, archive))


def shared_descriptions(spark: SparkSession, archive: str) -> DataFrame:
    """Find descriptions shared by more than one code."""
    return dependencies.shared_descriptions(load(spark, archive))


def discover_dependencies(spark: SparkSession, archive: str) -> DataFrame:
    """Measure the strength of the functional dependency between each pair of code columns."""
    return dependencies.dependency_strengths(load(spark, archive))


def quarantine_malformed_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Split raw lines into clean and quarantine tables, and return the quarantine table."""
    raw_path = restore_raw_folder(spark, archive)
    output_path = create_scratch_folder(spark, "checked")
    return quarantine_lines(
        spark, raw_path, f"{output_path}/clean", f"{output_path}/quarantine"
    ).quarantine


def repair_raw_files(spark: SparkSession, archive: str) -> DataFrame:
    """Repair raw file encodings, columns, malformed records and amounts, then read the output."""
    output_path = create_scratch_folder(spark, "repair")
    repair_files(
        spark,
        restore_raw_folder(spark, archive),
        f"{output_path}/files",
        f"{output_path}/rejects",
    )
    return read_ledger_csv(spark, f"{output_path}/files")


def header_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report differences between raw file headers and the expected schema."""
    return raw_files.header_drift(spark, restore_raw_folder(spark, archive))


def csv_damage_report(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows in each raw file that the production reader corrupts or splits."""
    return raw_files.detect_csv_corruption(spark, restore_raw_folder(spark, archive))


def duplicate_raw_files(spark: SparkSession, archive: str) -> DataFrame:
    """Find raw files that are byte-identical to another file."""
    return raw_files.find_duplicate_files(
        raw_files.hash_file_bodies(load(spark, archive, "raw_files"))
    )


def reconcile_state_and_files(spark: SparkSession, archive: str) -> DataFrame:
    """Find orphans, missing files and stale items across the catalog, state and raw folder."""
    return reconciliation.reconcile_state(
        listed_resources(load(spark, archive, "catalog_responses")),
        load(spark, archive, "ingest_state"),
        load(spark, archive, "raw_files"),
    )


def missing_quarters(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps in each dataset's series of quarterly files."""
    catalog_resources = listed_resources(load(spark, archive, "catalog_responses"))
    return reconciliation.missing_quarters(catalog_resources)


def reconcile_raw_to_served(spark: SparkSession, archive: str) -> DataFrame:
    """Return per-file row counts and amounts included in and excluded from the served table."""
    return reconciliation.control_totals(load(spark, archive))


def late_postings(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize postings that were published in a different quarter's file."""
    return reconciliation.late_postings(load(spark, archive))


def duplicate_rowids(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate rowids, distinguishing exact duplicates from conflicting rows."""
    return duplicates.find_duplicate_rowids(load(spark, archive))


def overlapping_files(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of loaded files that share many rows, such as renamed copies and extracts."""
    return duplicates.overlapping_files(load(spark, archive))


def approx_column_cardinality(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the distinct count of each string column, per year and overall."""
    return distributions.column_cardinality(load(spark, archive))


def approx_amount_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per year and agency."""
    return distributions.amount_quantiles(load(spark, archive))


def frequent_account_strings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the most frequent agency, fund and account combinations."""
    return distributions.frequent_combinations(load(spark, archive))
