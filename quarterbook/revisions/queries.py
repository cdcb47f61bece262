"""Named queries that apply an archive's revised files to its ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.revisions import differences, rows
from quarterbook.session import create_scratch_folder, scratch_scope
from quarterbook.sources.archive import load

# Start dates of fiscal years 2023 through 2027.
YEAR_STARTS = tuple(date(year, 7, 1) for year in range(2022, 2027))


def dedupe_ledger(spark: SparkSession, archive: str) -> DataFrame:
    """Write the ledger after removing duplicates caused by reloads, renamed files and extracts."""
    output_path = create_scratch_folder(spark, "deduplicated")
    with scratch_scope():
        return rows.write_deduplicated_ledger(load(spark, archive), output_path)


def upsert_ledger_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert revisions into a ledger keyed by rowid, and return each row with its merge action."""
    table = rows.KeyedLedger(spark, create_scratch_folder(spark, "keyed"))
    table.start(load(spark, archive))
    merge_actions = table.merge(load(spark, archive, "ledger_revisions"))
    merged = table.rows()
    changed = merge_actions.filter("merge_action != 'unchanged'").hint("shuffle_hash")
    return (
        merged.join(changed, "rowid", "left")
        .select(*merged.columns, "merge_action")
        .fillna({"merge_action": "unchanged"})
    )


def revision_diff(spark: SparkSession, archive: str) -> DataFrame:
    """Return the rows added, removed or changed by each republished file."""
    return differences.diff_deliveries(
        load(spark, archive), load(spark, archive, "ledger_revisions")
    )
