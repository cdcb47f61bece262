"""Quarantine malformed CSV lines, with a failure reason, to keep them out of silver."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    lit,
    octet_length,
    replace,
    size,
    when,
)

from quarterbook.functions.csv import is_decimal, split_fields
from quarterbook.functions.fiscal import clean_integer
from quarterbook.schema import LEDGER_COLUMNS, POSTED_AMOUNT
from quarterbook.session import scratch_scope
from quarterbook.sinks.tables import replace_table
from quarterbook.sources.ledger_csv import parse_lines
from quarterbook.sources.lines import numbered_lines
from quarterbook.sources.listing import list_visible_files
from quarterbook.storage import check_paths_disjoint


@dataclass(frozen=True)
class QuarantineResult:
    """The clean and quarantine tables. Together they have one row per `read_ledger_csv` row."""

    clean: DataFrame
    quarantine: DataFrame


@scratch_scope()
def quarantine_lines(
    spark: SparkSession, raw: str, clean: str, quarantine: str
) -> QuarantineResult:
    """Write valid raw lines to `clean` as ledger rows, and invalid lines to `quarantine`.

    Each quarantined line has its `file_name`, `line_no`, `line_text` and first matching `reason`:
    `odd_quotes`, `repeated_header`, `too_few_fields`, `too_many_fields`, `bad_amount`, `bad_year`.
    """
    check_paths_disjoint(spark, raw=raw, clean=clean, quarantine=quarantine)
    lines = _with_quarantine_reason(numbered_lines(list_visible_files(spark, raw), raw))
    invalid = lines.filter("reason IS NOT NULL").withColumnRenamed("text", "line_text")
    return QuarantineResult(
        replace_table(parse_lines(lines.filter("reason IS NULL")), clean),
        replace_table(
            invalid.select("file_name", "line_no", "reason", "line_text"), quarantine
        ),
    )


def _with_quarantine_reason(lines: DataFrame) -> DataFrame:
    text = col("text")
    field_count = size("fields")
    year, amount = (
        get("fields", LEDGER_COLUMNS.index(name))
        for name in ("fiscal_year", POSTED_AMOUNT)
    )
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    reason = (
        when(quote_count % 2 == 1, "odd_quotes")
        .when(col("repeats_header"), "repeated_header")
        .when(field_count < len(LEDGER_COLUMNS), "too_few_fields")
        .when(field_count > len(LEDGER_COLUMNS), "too_many_fields")
        .when((amount != "") & ~is_decimal(amount), "bad_amount")
        .when(clean_integer(year).isNull(), "bad_year")
    )
    # Wrap the split in a generator so it is evaluated once, not once per reference in a filter.
    split_lines = lines.withColumn("fields", explode_outer(array(split_fields(text))))
    return split_lines.withColumn("reason", reason)
