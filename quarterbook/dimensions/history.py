"""Slowly changing dimension (SCD Type 2) history of code descriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number

from quarterbook.functions.fiscal import month_label
from quarterbook.functions.text import is_not_blank
from quarterbook.operators.cleaning import filter_monthly_postings, get_served_postings
from quarterbook.operators.picking import most_frequent
from quarterbook.operators.reshape import stack_pairs
from quarterbook.schema import DIMENSION_PAIRS


def build_description_history(ledger: DataFrame) -> DataFrame:
    """Return each code's description versions, valid from `valid_from` to `valid_to` (exclusive).

    Uses the most frequent description per month, so occasional typos don't create a version. Months
    are encoded as year * 100 + period, and the current version has a null `valid_to`.
    """
    code_keys = ("code_column", "code")
    # The window runs after aggregation, on at most one row per code and served month.
    code_window = Window.partitionBy(*code_keys).orderBy("month")
    valid_from = month_label(col("month"))
    return (
        stack_pairs(
            filter_monthly_postings(get_served_postings(ledger)),
            DIMENSION_PAIRS,
            keep=["month"],
        )
        .filter(is_not_blank(col("code")) & is_not_blank(col("description")))
        .groupBy(*code_keys, "month", "description")
        .count()
        .groupBy(*code_keys, "month")
        .agg(most_frequent("description", "count").alias("description"))
        .withColumn("previous", lag("description").over(code_window))
        .filter("description IS DISTINCT FROM previous")
        .select(
            *code_keys,
            row_number().over(code_window).alias("version_no"),
            "description",
            valid_from.alias("valid_from"),
            lead(valid_from).over(code_window).alias("valid_to"),
        )
    )
