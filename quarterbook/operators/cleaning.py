"""Row-level cleaning of ledger tables. None of these transformations trigger a shuffle."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.functions.fiscal import (
    clean_integer,
    is_calendar_month,
    is_queryable_year,
    month_index,
    quarter_from_path,
)
from quarterbook.functions.money import to_cents
from quarterbook.functions.text import blank_to_null, quoted_col
from quarterbook.schema import DROPPED_COLUMNS, LEDGER_COLUMNS, POSTED_AMOUNT


def clean_year_and_period(df: DataFrame) -> DataFrame:
    """Convert `fiscal_year` and `accounting_period` to integers.

    Integer columns are left unchanged so that year filters on silver still prune partitions.
    """
    return df.withColumns(
        {
            name: clean_integer(col(name).cast("string"))
            for name, data_type in df.dtypes
            if name in ("fiscal_year", "accounting_period") and data_type != "int"
        }
    )


def to_silver(df: DataFrame, drop_cols: Iterable[str] = DROPPED_COLUMNS) -> DataFrame:
    """Conform raw rows to the silver schema.

    Converts year and period to integers, adds the source file's quarter and removes `drop_cols`.
    Other values stay exactly as published. Non-ledger columns are placed last.
    """
    excluded_cols = {*drop_cols, "fiscal_year"}
    ledger_cols = [name for name in LEDGER_COLUMNS if name not in excluded_cols]
    extra_cols = [
        name for name in df.columns if name not in (*LEDGER_COLUMNS, "source_file")
    ]
    quarter = quarter_from_path(col("source_file")).alias("extracted_quarter")
    return clean_year_and_period(df).select(
        *ledger_cols, "source_file", quarter, "fiscal_year", *extra_cols
    )


def blanks_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty and whitespace-only strings with null in `columns` (default: all)."""
    target_cols = set(df.columns if columns is None else columns)
    return df.withColumns(
        {
            name: blank_to_null(quoted_col(name))
            for name, data_type in df.dtypes
            if name in target_cols and data_type == "string"
        }
    )


def clean_postings(ledger_df: DataFrame) -> DataFrame:
    """Convert year and period to integers and add an exact `amount` to raw or silver rows."""
    return clean_year_and_period(ledger_df).withColumn(
        "amount", to_cents(col(POSTED_AMOUNT))
    )


def get_served_postings(ledger_df: DataFrame) -> DataFrame:
    """Return cleaned postings for the queryable fiscal years."""
    return clean_postings(ledger_df).filter(is_queryable_year(col("fiscal_year")))


def filter_actuals(ledger_df: DataFrame) -> DataFrame:
    """Filter to actual spending, excluding budget and encumbrance rows."""
    return ledger_df.filter(col("ledger") == "ACTUALS")


def get_served_actuals(ledger_df: DataFrame) -> DataFrame:
    """Return cleaned actuals for the queryable fiscal years."""
    return get_served_postings(filter_actuals(ledger_df))


def filter_monthly_postings(df: DataFrame) -> DataFrame:
    """Filter served postings to periods 1 to 12 and add their `month_index` as `month`."""
    year = col("fiscal_year")
    period = col("accounting_period")
    return df.filter(is_calendar_month(period)).withColumn(
        "month", month_index(year, period)
    )
