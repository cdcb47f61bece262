"""Standardize names per code and find near-duplicate spellings that are candidates for merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from quarterbook.functions.text import is_not_blank, normalize_text
from quarterbook.operators.lookup import lookup
from quarterbook.operators.near_matches import find_near_matches
from quarterbook.operators.picking import most_frequent
from quarterbook.operators.reshape import stack_codes
from quarterbook.schema import DIMENSION_PAIRS

DESCRIPTION_COLUMNS = tuple(description for _, description in DIMENSION_PAIRS)


def with_standard_name(
    ledger: DataFrame, code_col: str = "agencynbr", name_col: str = "agencyname"
) -> DataFrame:
    """Add each code's most frequent name as `standard_name`, and flag differing rows as `changed`.

    Falls back to the row's own name if its code is blank or has no non-blank name.
    """
    standard_names = (
        ledger.filter(is_not_blank(col(code_col)) & is_not_blank(col(name_col)))
        .groupBy(code_col, name_col)
        .count()
        .groupBy(code_col)
        .agg(most_frequent(name_col, "count").alias("standard_name"))
    )
    resolved_name = coalesce("standard_name", name_col)
    return lookup(ledger, standard_names, [code_col], "left").select(
        *ledger.columns,
        resolved_name.alias("standard_name"),
        (~resolved_name.eqNullSafe(col(name_col))).alias("changed"),
    )


def find_similar_spellings(
    ledger: DataFrame, columns: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Return all value pairs within a column at edit distance 1 or 2, ignoring case and spacing."""
    text_counts = (
        stack_codes(ledger, columns, "column_name")
        .groupBy("column_name", "code")
        .count()
        .groupBy("column_name", normalize_text(col("code")).alias("text"))
        .agg(F.sum("count").alias("rows"))
    )
    pairs = find_near_matches(text_counts, "column_name").filter("a.text != ''")
    return pairs.select(
        "a.column_name",
        col("a.text").alias("text_a"),
        col("b.text").alias("text_b"),
        "edit_distance",
        col("a.rows").alias("rows_a"),
        col("b.rows").alias("rows_b"),
    )
