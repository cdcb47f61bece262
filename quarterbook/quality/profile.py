"""Profile missing values: nulls, NaNs, and empty or whitespace-only strings."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    isnan,
    lit,
    posexplode,
    sort_array,
    struct,
)

from quarterbook.functions.text import blank_to_null, is_not_blank, quoted_col
from quarterbook.schema import DROPPED_COLUMNS, LEDGER_COLUMNS
from quarterbook.session import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its null, blank and filled counts, using a single scan.

    `missing_rank` ranks the columns by descending missing count, with ties broken by name.
    """
    column_stats = []
    for position, (name, data_type) in enumerate(df.dtypes, 1):
        filled_count = count_if(_has_value(name, data_type))
        non_null_count = (
            count(quoted_col(name)) if data_type == "string" else filled_count
        )
        column_stats.append(
            struct(
                filled_count.alias("filled_count"),
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(data_type).alias("data_type"),
                (count("*") - non_null_count).alias("null_count"),
                (non_null_count - filled_count).alias("blank_count"),
            )
        )
    counts = df.agg(
        count("*").alias("row_count"), array(*column_stats).alias("entries")
    )
    return counts.select("row_count", posexplode(sort_array("entries"))).select(
        "col.column_name",
        "col.column_no",
        "col.data_type",
        "row_count",
        "col.null_count",
        "col.blank_count",
        "col.filled_count",
        (col("pos") + 1).alias("missing_rank"),
    )


def missing_counts(profile: DataFrame) -> DataFrame:
    """Return each column's `missing_count`, in descending order."""
    missing_count = (col("null_count") + col("blank_count")).alias("missing_count")
    return profile.orderBy("missing_rank").select("column_name", missing_count)


def is_empty_column() -> Column:
    """Return a profile filter for columns with only missing values. False for an empty table."""
    return (col("filled_count") == 0) & (col("row_count") > 0)


def empty_columns(profile: DataFrame) -> list[str]:
    """Return the names of the columns with only missing values, in schema order."""
    empty = (
        profile.filter(is_empty_column()).select("column_no", "column_name").collect()
    )
    return [column.column_name for column in sorted(empty)]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that contain only missing values."""
    return df.drop(*empty_columns(profile_columns(df)))


def missing_rate_drift(
    ledger: DataFrame,
    columns: Sequence[str] = LEDGER_COLUMNS,
    tolerance: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Find files where a column's missing rate is more than `tolerance` from its rate elsewhere."""
    dtypes = dict(ledger.dtypes)
    counts = [
        (count("*") - count_if(_has_value(name, dtypes[name]))).alias(name)
        for name in columns
    ]
    file_stats = materialize(
        ledger.groupBy("source_file").agg(count("*").alias("file_rows"), *counts)
    ).unpivot(["source_file", "file_rows"], None, "column_name", "file_missing")
    # One row per column, so it is safe to broadcast.
    column_totals = file_stats.groupBy("column_name").agg(
        F.sum("file_rows").alias("all_rows"), F.sum("file_missing").alias("all_missing")
    )

    rows = col("file_rows")
    missing = col("file_missing")
    other_rows = col("all_rows") - rows
    other_missing = col("all_missing") - missing
    # Cross-multiply as decimals so rounding error never flags a difference equal to the tolerance.
    decimal = "decimal(38,0)"
    diff = F.abs(
        missing.cast(decimal) * other_rows - other_missing.cast(decimal) * rows
    )
    return (
        file_stats.join(broadcast(column_totals), "column_name")
        .filter(
            diff * tolerance.denominator
            > rows.cast(decimal) * other_rows * tolerance.numerator
        )
        .select(
            "source_file",
            "column_name",
            "file_rows",
            (missing / rows).alias("file_rate"),
            (other_missing / other_rows).alias("other_rate"),
        )
    )


def dropped_column_loss(
    ledger: DataFrame, columns: Sequence[str] = DROPPED_COLUMNS
) -> DataFrame:
    """Report data loss in silver per file and dropped column. An empty result means no loss."""
    # Also unpivot `source_file`, which is never null, so the same scan counts each file's rows.
    values = [blank_to_null(col(name)).alias(name) for name in columns]
    counts = materialize(
        ledger.unpivot("source_file", [*values, "source_file"], "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("source_file", "column_name", "value")
        .count()
        .groupBy("source_file", "column_name")
        .agg(
            F.sum("count").alias("lost_values"),
            count("*").alias("distinct_count"),
            F.min("value").alias("example"),
        )
    )
    is_row_count = col("column_name") == "source_file"
    file_row_counts = counts.filter(is_row_count).select(
        "source_file", col("lost_values").alias("file_rows")
    )
    return counts.filter(~is_row_count).join(file_row_counts, "source_file")


def _has_value(name: str, data_type: str) -> Column:
    value = quoted_col(name)
    if data_type in ("float", "double"):
        return value.isNotNull() & ~isnan(value)
    return is_not_blank(value) if data_type == "string" else value.isNotNull()
