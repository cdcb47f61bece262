"""Monthly ingest: land the catalog's new and changed CSV files, then update the state.

An initial load is the same job with empty state. Files are landed before the state is written, so
an interrupted run may cause files to be fetched again but never to be missed.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from quarterbook.notices import log, report_problems
from quarterbook.operators.picking import last_per_key
from quarterbook.plans.changes import change_counts, classify_changes
from quarterbook.schema import STATE_SCHEMA
from quarterbook.session import materialize
from quarterbook.sinks.landing import new_staging_folder, is_valid_file_name, land_files
from quarterbook.sinks.snapshots import SnapshotStore
from quarterbook.sources.catalog import listed_resources, warn_about_rejected
from quarterbook.sources.portal import Portal
from quarterbook.storage import check_paths_disjoint


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingest run. `outcomes` is the result of `land_changes`."""

    outcomes: DataFrame
    new_count: int
    updated_count: int
    unchanged_count: int
    total_count: int
    failed_count: int
    rejected_responses: int

    def __str__(self) -> str:
        return (
            f"{self.total_count} resources listed: {self.new_count} new, "
            f"{self.updated_count} updated, {self.unchanged_count} unchanged; "
            f"{self.failed_count} failed; {self.rejected_responses} catalog responses rejected"
        )


def ingest(
    responses: DataFrame,
    portal: Portal,
    state_path: str,
    raw_path: str,
    retrieved_at: str | None = None,
) -> IngestReport:
    """Sync the raw folder and the state with the catalog `responses`.

    Failed resources are reported and left unchanged, so the next run retries them.
    """
    spark = responses.sparkSession
    check_paths_disjoint(spark, raw=raw_path, state=state_path)
    retrieved_at = retrieved_at or datetime.now(UTC).isoformat()
    rejected_count = warn_about_rejected(responses)

    state_store = open_state(spark, state_path)
    state = state_store.latest()
    outcomes = land_changes(responses, portal, state, raw_path)
    state_store.write(
        upsert_state(state, outcomes.filter("outcome = 'landed'"), retrieved_at)
    )

    counts = outcomes.agg(*change_counts()).first().asDict()
    failed_count = warn_about_failures(outcomes)
    report = IngestReport(
        outcomes, **counts, failed_count=failed_count, rejected_responses=rejected_count
    )
    log.info("ingest finished, %s", report)
    return report


def open_state(spark: SparkSession, path: str) -> SnapshotStore:
    """Open the state store: one snapshot per run, each with one record per landed resource."""
    return SnapshotStore(spark, path, STATE_SCHEMA)


def land_changes(
    responses: DataFrame, portal: Portal, state: DataFrame, raw_path: str
) -> DataFrame:
    """Fetch new and updated resources into the raw folder without updating the state.

    Returns the listed resources with `change_status`, an `outcome` of `landed`, `failed` or
    `skipped`, and the columns that `fetch_resources` adds.
    """
    staging_path = new_staging_folder(responses.sparkSession, raw_path)
    changes = materialize(classify_changes(listed_resources(responses), state))
    is_unchanged = col("change_status") == "unchanged"
    fetched = fetch_resources(changes.filter(~is_unchanged), portal, staging_path)
    land_files(get_last_fetched_per_file(fetched), staging_path, raw_path)

    outcome = when(col("error").isNull(), "landed").otherwise("failed")
    skipped = changes.filter(is_unchanged).withColumn("outcome", lit("skipped"))
    return fetched.withColumn("outcome", outcome).unionByName(
        skipped, allowMissingColumns=True
    )


def fetch_resources(
    resources: DataFrame, portal: Portal, download_path: str
) -> DataFrame:
    """Eagerly download to `download_path` and add `copy_name`, `size_bytes` and `sha256`.

    Failed resources get an `error` message and a `failure` category instead.
    """
    has_valid_name = is_valid_file_name(col("resource_name"))
    # Hint a sort-merge join so the downloads are not subject to the broadcast timeout.
    downloads = portal.download(resources.filter(has_valid_name), download_path).hint(
        "merge"
    )
    error = when(~has_valid_name, "its name is not a plain file name").when(
        col("copy_name").isNull(), coalesce("error", lit("no answer"))
    )
    failure = when(~has_valid_name, "bad_name").when(
        col("copy_name").isNull(), coalesce("failure", lit("no_answer"))
    )
    fetched = resources.join(downloads, "resource_id", "left")
    return materialize(fetched.withColumns({"error": error, "failure": failure}))


def warn_about_failures(fetched: DataFrame) -> int:
    """Report the resources that could not be fetched and return their count."""
    failures = fetched.filter("error IS NOT NULL").select(
        "resource_id", "resource_name", "error"
    )
    return report_problems(failures, "failed resources")


def get_last_fetched_per_file(fetched: DataFrame) -> DataFrame:
    """Deduplicate successful fetches by `file_name`, keeping the last in catalog order."""
    successes = fetched.filter("copy_name IS NOT NULL")
    files = successes.withColumnRenamed("resource_name", "file_name")
    return last_per_key(files, ["file_name"], ["dataset_id", "entry_no"])


def upsert_state(state: DataFrame, landed: DataFrame, retrieved_at: str) -> DataFrame:
    """Upsert landed resources into the state by `resource_id`, fully replacing matched records."""
    updates = landed.withColumn("retrieved_at", lit(retrieved_at)).select(
        *state.columns
    )
    return state.join(updates, "resource_id", "anti").unionByName(updates)
