"""Pair consecutive versions of an entity, such as a file's deliveries, for comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lit,
    struct,
    to_date,
)


def with_previous_time(versions: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Add the key's previous `time_col` value as `previous_at`, or null for its first version.

    Windows run within each day and then across days, so no task sorts all versions of a key.
    """
    day = to_date(time_col).alias("_day")
    previous_day_latest = (
        versions.groupBy(key_col, day)
        .agg(F.max(time_col).alias("_latest"))
        .withColumn(
            "_latest", lag("_latest").over(Window.partitionBy(key_col).orderBy("_day"))
        )
    )
    intraday_lag = lag(time_col).over(
        Window.partitionBy(key_col, "_day").orderBy(time_col)
    )
    return (
        versions.select("*", day)
        .join(previous_day_latest, [key_col, "_day"])
        .select(
            *versions.columns, coalesce(intraday_lag, "_latest").alias("previous_at")
        )
    )


def explode_version_pairs(pairs: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Explode each row of `with_previous_time` into its current and previous versions.

    Both get the later timestamp as `compared_at`, and `is_later` distinguishes them. Joining the
    content on `key_col` and `time_col` then puts each item's old and new values in one group.
    """
    versions = array(
        struct(col(time_col), lit(True).alias("is_later")),
        struct(col("previous_at").alias(time_col), lit(False).alias("is_later")),
    )
    return pairs.select(
        key_col, col(time_col).alias("compared_at"), inline(versions)
    ).dropna(subset=time_col)
