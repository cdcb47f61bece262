"""Command-line interface. Paths may be on any file system that Spark is configured for."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.named_queries import all_queries
from quarterbook.notices import REPORTS_SETTING, log
from quarterbook.plans import maintenance, serving, silver
from quarterbook.plans.changes import summarize_changes
from quarterbook.plans.exploration import load_exploration_table
from quarterbook.plans.ingest import IngestReport, ingest, open_state
from quarterbook.plans.problems import store_problems
from quarterbook.plans.refresh import refresh
from quarterbook.plans.store import Store
from quarterbook.quality import raw_files
from quarterbook.quality.quarantine import quarantine_lines
from quarterbook.quality.repair import repair_files
from quarterbook.quality.report import check_quality
from quarterbook.session import build_session, use_default_settings
from quarterbook.sinks.tables import replace_table
from quarterbook.sources.archive import table_path
from quarterbook.sources.ledger_csv import read_loaded_lines, stream_ledger_csv
from quarterbook.sources.listing import list_visible_files
from quarterbook.sources.portal import Portal, SavedPortal, WebClient, WebPortal
from quarterbook.storage import Location
from quarterbook.streaming.silver import SilverAppender

# Exit code for a run that finished but skipped or rejected some input.
EXIT_INCOMPLETE = 3

PREVIEW_ROWS = 100

_CHANGED_ONLY_HELP = "parse only the raw files that changed since the last such run"
_OUTPUT_ARG_KWARGS = {
    "metavar": "PATH",
    "help": "store the whole result instead of showing its start",
}
_PATH_ARG_HELP = {
    "archive": "folder of archived Parquet tables",
    "downloads": "folder to download into",
    "manifest": "text file that lists the dropped columns",
    "raw": "folder of published CSV files",
    "rejects": "table of the files and records that could not be mended",
    "repaired": "folder that gets the mended copies",
    "reports": "folder that gets one table per check",
    "results": "folder under which query results are exported",
    "silver": "the cleaned Parquet table",
    "state": "folder of the ingest state",
    "store": "root folder that holds raw, state, silver and metadata",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    return args.run(build_session(), args) or 0


def _ingest(spark: SparkSession, args: Namespace) -> int | None:
    """Download the catalog's new and changed CSV files and update the ingest state."""
    responses, portal = _load_catalog_and_portal(spark, args)
    if args.dry_run:
        state = open_state(spark, args.state).latest()
        return _write_or_show(summarize_changes(responses, state), args.output)
    reports_dir = Location(spark, args.state).parent / "reports"
    with use_default_settings(spark, {REPORTS_SETTING: reports_dir.uri}):
        report = ingest(responses, portal, args.state, args.raw)
    if args.output:
        store_problems(responses, report.outcomes, args.raw, args.output)
    return _get_exit_code(report)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw files and write them to the silver table."""
    args.build(spark, args.raw, args.silver, args.manifest)


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Run the full monthly pipeline: ingest, transform and publish."""
    report = refresh(
        *_load_catalog_and_portal(spark, args),
        Store(args.store),
        args.database,
        args.changed_only,
    )
    return _get_exit_code(report.ingest)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the raw files, with line numbers, into an archive's ledger for the named queries."""
    lines = read_loaded_lines(list_visible_files(spark, args.raw), args.raw)
    _write_or_show(lines, table_path(args.archive, "ledger_raw"))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Append unprocessed raw files to a streaming silver table."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job = SilverAppender(spark, args.silver)
    job.start(stream_ledger_csv(spark, args.raw), **trigger).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the silver table's small files."""
    _write_or_show(maintenance.compact(spark, args.silver), args.output)


def _storage(spark: SparkSession, args: Namespace) -> None:
    """Show silver storage usage per year, including superseded and orphaned files."""
    _write_or_show(maintenance.summarize_storage_usage(spark, args.silver), args.output)


def _sql(spark: SparkSession, args: Namespace) -> int | None:
    """Run a query against the general_ledger table and export the result as CSV."""
    serving.publish_table(spark, args.silver, args.database)
    spark.catalog.setCurrentDatabase(args.database)
    try:
        result = serving.run_query(
            spark, args.text, args.results, dict(args.set), args.scan_limit
        )
    except serving.QueryRejectedError as exc:
        log.error("refused: %s", exc)
        return 1
    log.info("exported to %s", result.path)
    return _write_or_show(result.rows)


def _quality(spark: SparkSession, args: Namespace) -> None:
    """Check a stored ledger for missing values, conflicting descriptions and anomalous codes."""
    ledger = spark.table(args.table) if args.table else spark.read.parquet(args.path)
    report = check_quality(ledger, args.pair)
    _write_or_show(report.findings, args.output)
    if args.cleaned:
        replace_table(report.cleaned, args.cleaned)


def _check_raw(spark: SparkSession, args: Namespace) -> None:
    """Check the raw folder for header drift, corrupt text, duplicate files and malformed lines."""
    reports = {
        "header_drift": raw_files.header_drift(spark, args.raw),
        "damage": raw_files.detect_csv_corruption(spark, args.raw),
        "duplicates": raw_files.find_duplicate_files(
            raw_files.hash_folder_files(spark, args.raw)
        ),
    }
    for name, report in reports.items():
        _write_or_show(report, f"{args.reports}/{name}")
    quarantine_lines(
        spark, args.raw, f"{args.reports}/clean", f"{args.reports}/quarantine"
    )


def _repair(spark: SparkSession, args: Namespace) -> int:
    """Copy the raw files, repairing encodings, columns, malformed records and amounts."""
    return (
        0
        if repair_files(spark, args.raw, args.repaired, args.rejects).isEmpty()
        else EXIT_INCOMPLETE
    )


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Load every listed file into a new table with an inferred schema."""
    outcomes = load_exploration_table(
        *_load_catalog_and_portal(spark, args), args.downloads, args.table
    )
    _write_or_show(outcomes, args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on an archive."""
    _write_or_show(all_queries()[args.name](spark, args.archive), args.output)


def _load_catalog_and_portal(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Portal]:
    web_portal = WebPortal(WebClient(args.timeout))
    portal = (
        SavedPortal(spark.read.parquet(args.saved_portal))
        if args.saved_portal
        else web_portal
    )
    if args.saved_catalog:
        return spark.read.parquet(args.saved_catalog), portal
    return web_portal.catalog(spark, args.catalog), portal


def _get_exit_code(report: IngestReport) -> int:
    return EXIT_INCOMPLETE if report.failed_count or report.rejected_responses else 0


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        replace_table(df, output_path)
        log.info("wrote %s", output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quarterbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, publisher: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg in path_args:
            subparser.add_argument(
                f"--{arg}", required=True, metavar="PATH", help=_PATH_ARG_HELP[arg]
            )
        if publisher:
            _add_publisher_options(subparser)
        return subparser

    add_arg = add_command(
        "ingest", _ingest, "state", "raw", publisher=True
    ).add_argument
    add_arg("--dry-run", action="store_true", help="only count the changes per dataset")
    add_arg(
        "--output",
        metavar="PATH",
        help="store those counts, or else all problems of the run",
    )

    transform_parser = add_command("transform", _transform, "raw", "silver", "manifest")
    transform_parser.set_defaults(build=silver.raw_to_silver)
    add_arg = partial(
        transform_parser.add_mutually_exclusive_group().add_argument,
        dest="build",
        action="store_const",
    )
    add_arg(
        "--changed-only", const=silver.update_changed_files, help=_CHANGED_ONLY_HELP
    )
    add_arg(
        "--typed",
        const=silver.rebuild_typed,
        help="replace all years, with integer codes",
    )

    add_arg = add_command("refresh", _refresh, "store", publisher=True).add_argument
    add_arg(
        "--database", default="quarterbook", help="database to publish the table in"
    )
    add_arg("--changed-only", action="store_true", help=_CHANGED_ONLY_HELP)

    add_command("load", _load, "raw", "archive")

    add_arg = add_command("stream", _stream, "raw", "silver").add_argument
    add_arg(
        "--every", metavar="INTERVAL", help="keep running, such as every '10 minutes'"
    )

    add_command("compact", _compact, "silver").add_argument(
        "--output", **_OUTPUT_ARG_KWARGS
    )
    add_command("storage", _storage, "silver").add_argument(
        "--output", **_OUTPUT_ARG_KWARGS
    )

    add_arg = add_command("sql", _sql, "silver", "results").add_argument
    add_arg("text", help="the query, with parameters written as :name")
    add_arg("--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))
    add_arg(
        "--database", default="quarterbook", help="database to publish the table in"
    )
    add_arg("--scan-limit", type=int, default=serving.SCAN_LIMIT_BYTES, metavar="BYTES")

    quality_parser = add_command("quality", _quality)
    source_group = quality_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--path", help="a Parquet table")
    source_group.add_argument("--table", help="a catalog table")
    add_arg = quality_parser.add_argument
    add_arg("--pair", nargs=2, action="append", metavar=("CODE", "DESCRIPTION"))
    add_arg(
        "--output", metavar="PATH", help="store the findings instead of showing them"
    )
    add_arg(
        "--cleaned",
        metavar="PATH",
        help="store the table without blanks and empty columns",
    )

    add_command("check-raw", _check_raw, "raw", "reports")
    add_command("repair", _repair, "raw", "repaired", "rejects")

    add_arg = add_command("explore", _explore, "downloads", publisher=True).add_argument
    add_arg("--table", required=True, help="name of the table to create")
    add_arg("--output", **_OUTPUT_ARG_KWARGS)

    add_arg = add_command("query", _query, "archive").add_argument
    add_arg("name", choices=all_queries(), metavar="NAME", help="see the list command")
    add_arg("--output", **_OUTPUT_ARG_KWARGS)

    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser


def _add_publisher_options(parser: ArgumentParser) -> None:
    catalog_group = parser.add_mutually_exclusive_group(required=True)
    catalog_group.add_argument(
        "--catalog", nargs="+", metavar="URL", help="each dataset's listing"
    )
    catalog_group.add_argument(
        "--saved-catalog", metavar="PATH", help="table of catalog responses"
    )
    parser.add_argument(
        "--saved-portal", metavar="PATH", help="table to fetch from, offline"
    )
    parser.add_argument("--timeout", type=float, default=60, metavar="SECONDS")
