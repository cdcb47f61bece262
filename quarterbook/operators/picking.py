"""Select top rows or values per key, reducing on the map side to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, min_by, negative, struct, when


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the
    limit on the map side, so each map task shuffles at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def most_frequent(value: Column | str, count: Column | str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = struct(negative(count).alias("rarity"), value)
    return min_by(value, when(isnotnull(value), sort_key))
