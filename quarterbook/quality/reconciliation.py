"""Reconciliation checks across the catalog, ingest state, raw folder and served table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    sequence,
    struct,
    when,
)

from quarterbook.functions.fiscal import (
    is_calendar_month,
    is_queryable_year,
    is_excluded_year,
    parse_quarter_index,
    quarter_index,
    quarter_of_period,
)
from quarterbook.functions.money import total
from quarterbook.functions.rows import row_count
from quarterbook.operators.cleaning import clean_postings, get_served_postings
from quarterbook.operators.lookup import LookupTable


def reconcile_state(
    catalog_resources: DataFrame, state: DataFrame, files: DataFrame
) -> DataFrame:
    """Reconcile the ingest state with the catalog and the raw files.

    Returns one row per `finding` and `subject` (a resource ID, or a file name for orphan files):

    - `unrecorded`: in the catalog but not in the state.
    - `unlisted`: in the state but no longer in the catalog.
    - `stale_item`: the name or URL changed without a new `last_modified`, so ingestion skips it.
    - `file_missing`: the item's file is not in `files`.
    - `shared_name`: another item has the same file name, so one overwrote the other.
    - `orphan_file`: a file that no state item references.
    """
    return _reconcile_with_listing(catalog_resources, state).union(
        _reconcile_with_files(files, state)
    )


def _reconcile_with_listing(
    catalog_resources: DataFrame, state: DataFrame
) -> DataFrame:
    entry = struct("resource_name", "url", "last_modified")
    current, stored = col("now"), col("then")
    finding = (
        when(stored.isNull(), "unrecorded")
        .when(current.isNull(), "unlisted")
        .when(
            current.last_modified.eqNullSafe(stored.last_modified)
            & (current != stored),
            "stale_item",
        )
    )
    joined = catalog_resources.select("resource_id", entry.alias("now")).join(
        state.select("resource_id", entry.alias("then")), "resource_id", "full"
    )
    return _build_findings(
        joined, finding, "resource_id", coalesce(stored, current).resource_name
    )


def _reconcile_with_files(files: DataFrame, state: DataFrame) -> DataFrame:
    state_items = state.select("resource_id", col("resource_name").alias("file_name"))
    mismatched_names = LookupTable(
        state_items.unionByName(files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("resource_id").alias("items"),
            bool_or(isnull("resource_id")).alias("found"),
        )
        .filter("items != 1 OR NOT found")
    )
    joined = mismatched_names.join_to(state_items, ["file_name"], "left")
    item_findings = array(
        when(col("file_name").isNull() | ~col("found"), "file_missing"),
        when(col("items") > 1, "shared_name"),
    )
    orphan_finding = when(col("items") == 0, "orphan_file")
    return _build_findings(
        joined, explode(item_findings), "resource_id", "file_name"
    ).union(
        _build_findings(mismatched_names.rows, orphan_finding, "file_name", "file_name")
    )


def _build_findings(
    df: DataFrame, finding: Column, subject_col: str, file_name_col: Column | str
) -> DataFrame:
    findings = df.select(finding, subject_col, file_name_col).toDF(
        "finding", "subject", "file_name"
    )
    return findings.filter("finding IS NOT NULL")


def missing_quarters(catalog_resources: DataFrame) -> DataFrame:
    """Find gaps between each dataset's first and last quarter, based on its file names."""
    quarter = col("quarter")
    # File names use two-digit years, so a dataset has at most 400 distinct quarters.
    covered_quarters = collect_set(
        parse_quarter_index(col("resource_name"), separators="_ ")
    )
    gaps = array_except(
        sequence(array_min(covered_quarters), array_max(covered_quarters)),
        covered_quarters,
    )
    return (
        catalog_resources.groupBy("dataset_id")
        .agg(explode(gaps).alias("quarter"))
        .select(
            "dataset_id",
            floor(quarter / 4).cast("int").alias("fiscal_year"),
            (quarter % 4 + 1).alias("fiscal_quarter"),
        )
    )


def control_totals(ledger: DataFrame) -> DataFrame:
    """Return per-file row counts and amounts included in and excluded from the served table."""
    year = col("fiscal_year")
    return (
        clean_postings(ledger)
        .groupBy("source_file")
        .agg(
            row_count("raw_rows"),
            count_if(is_queryable_year(year)).alias("served_rows"),
            count_if(year.isNull()).alias("null_year_rows"),
            count_if(~is_queryable_year(year)).alias("out_of_range_rows"),
            count_if(isnull("amount")).alias("no_amount_rows"),
            total("amount").alias("raw_amount"),
            total("amount", where=is_queryable_year(year)).alias("served_amount"),
            total("amount", where=is_excluded_year(year)).alias("hidden_amount"),
        )
    )


def late_postings(ledger: DataFrame) -> DataFrame:
    """Aggregate postings whose fiscal quarter differs from the quarter in their file name.

    `lag_quarters` is the file quarter minus the posting quarter; it is negative for early postings.
    """
    period = col("accounting_period")
    posting_quarter = quarter_index(col("fiscal_year"), col("fiscal_quarter"))
    lag = parse_quarter_index(col("source_file")) - posting_quarter
    return (
        get_served_postings(ledger)
        .filter(is_calendar_month(period))
        .groupBy(
            "source_file",
            "fiscal_year",
            quarter_of_period(period).alias("fiscal_quarter"),
        )
        .agg(row_count(), total("amount").alias("total_amount"))
        # The explode blocks predicate pushdown, so the lag is computed per group, not per row.
        .withColumn("lag_quarters", explode(array(lag)))
        .filter("lag_quarters != 0")
        .select(
            "source_file",
            "fiscal_year",
            "fiscal_quarter",
            "lag_quarters",
            "row_count",
            "total_amount",
        )
    )
