"""Profile the values in the code, year and period columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.functions.fiscal import clean_integer
from quarterbook.functions.rows import row_count
from quarterbook.functions.text import blank_to_null, is_integer_text
from quarterbook.operators.picking import top_n_per_key
from quarterbook.operators.reshape import stack_codes
from quarterbook.schema import NUMERIC_CODE_COLUMNS


def distinct_codes(
    ledger: DataFrame, columns: Sequence[str] = NUMERIC_CODE_COLUMNS
) -> DataFrame:
    """Return distinct codes per column with `row_count` and `is_integer`. Blanks count as null."""
    return (
        stack_codes(ledger, columns, "column_name")
        .groupBy("column_name", blank_to_null(col("code")).alias("code"))
        .agg(row_count())
        .withColumn("is_integer", is_integer_text(col("code")))
    )


def non_integer_codes(
    ledger: DataFrame,
    columns: Sequence[str] = NUMERIC_CODE_COLUMNS,
    max_examples: int = 5,
) -> DataFrame:
    """Return the first `max_examples` non-integer codes per column, in string order, null first."""
    non_integers = distinct_codes(ledger, columns).filter("NOT is_integer")
    examples = top_n_per_key(
        non_integers, ["column_name"], ["code"], max_examples, "example_no"
    )
    return examples.select("column_name", "example_no", "code", "row_count")


def profile_year_and_period_formats(ledger: DataFrame) -> DataFrame:
    """Count each raw year or period value (`written`) and add its `cleaned` value in silver."""
    return (
        stack_codes(ledger, ("fiscal_year", "accounting_period"), "column_name")
        .groupBy("column_name", col("code").alias("written"))
        .agg(row_count())
        .withColumn("cleaned", clean_integer(col("written")))
    )
