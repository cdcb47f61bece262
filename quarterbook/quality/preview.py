"""Sample and preview rows for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    rand,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType, StringType

from quarterbook.functions.text import quoted_col
from quarterbook.schema import LEDGER_COLUMNS

TYPE_GROUPS = {"text": StringType, "numeric": NumericType}


def random_rows(df: DataFrame, count: int = 5, seed: int | None = None) -> DataFrame:
    """Sample exactly `count` rows uniformly without replacement, or all rows if there are fewer."""
    return df.orderBy(rand(seed)).limit(count)


def first_lines(ledger: DataFrame, count: int = 2) -> DataFrame:
    """Return the first `count` distinct rows by file and line number, numbered in `row_no`."""
    # Find the keys with column-pruned scans first, so the full-width scan can skip most data.
    files = ledger.select("source_file").distinct().orderBy("source_file").take(count)
    ledger = ledger.filter(col("source_file").isin([row.source_file for row in files]))
    keys = ("source_file", "line_no")
    lines = ledger.select(*keys).distinct().orderBy(*keys).take(count)
    ledger = ledger.filter(col("line_no").isin([row.line_no for row in lines]))

    row = struct(*keys, struct("*").alias("row"))
    top_rows = (
        ledger.distinct()
        .orderBy(*keys)
        .limit(count)
        .agg(collect_list(row).alias("rows"))
    )
    return top_rows.select(posexplode(sort_array("rows"))).select(
        (col("pos") + 1).alias("row_no"), "col.row.*"
    )


def select_by_type(df: DataFrame, type_group: str) -> DataFrame:
    """Select either the `text` or the `numeric` columns, based on their data type."""
    dtype = TYPE_GROUPS[type_group]
    return df.select(
        *(quoted_col(f.name) for f in df.schema if isinstance(f.dataType, dtype))
    )


def cells_by_type(
    lines: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS
) -> DataFrame:
    """Unpivot `first_lines` output to one row per cell, with separate text and numeric columns."""

    def build_cell_struct(name: str, type_group: str) -> Column:
        text, number = (name, lit(None)) if type_group == "text" else (lit(None), name)
        return struct(lit(name), lit(type_group), text, number).cast(
            "struct<column_name: string, type_group: string, "
            "text_value: string, number_value: double>"
        )

    cells = [
        build_cell_struct(name, type_group)
        for type_group in TYPE_GROUPS
        for name in select_by_type(lines.select(*columns), type_group).columns
    ]
    return lines.select("row_no", inline(array(*cells)))
