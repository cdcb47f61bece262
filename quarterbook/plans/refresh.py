"""Run the end-to-end monthly pipeline in a single Spark application."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quarterbook.notices import REPORTS_SETTING, log
from quarterbook.plans.ingest import IngestReport, ingest
from quarterbook.plans.serving import publish_table
from quarterbook.plans.silver import raw_to_silver, update_changed_files
from quarterbook.plans.store import Store
from quarterbook.session import use_default_settings
from quarterbook.sources.portal import Portal


@dataclass(frozen=True)
class RefreshReport:
    """The ingest report and the name of the published table."""

    ingest: IngestReport
    table: str


def refresh(
    responses: DataFrame,
    portal: Portal,
    store: Store,
    database: str,
    changed_only: bool = False,
) -> RefreshReport:
    """Ingest raw files, build silver (incrementally if `changed_only`), and publish it.

    The transform runs even if no files were ingested, because a previous run may have failed after
    its ingest step. This makes any failure recoverable by rerunning the job.
    """
    spark = responses.sparkSession
    with use_default_settings(spark, {REPORTS_SETTING: store.reports}):
        report = ingest(responses, portal, store.state, store.raw)
    transform = update_changed_files if changed_only else raw_to_silver
    transform(spark, store.raw, store.silver, store.manifest)
    table = publish_table(spark, store.silver, database)
    log.info("published %s", table)
    return RefreshReport(report, table)
