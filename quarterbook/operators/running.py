"""Running sums and ranks for groups that are too large for one task.

A window partitioned by group sorts the whole group in one task. To avoid this, the caller provides
*block* columns that split the group's sort order into small ranges. Windows then run within each
block, and across blocks using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct

LINES_PER_BLOCK_LOG2 = 18


def line_block() -> Column:
    """Return a block column that buckets a file's `line_no` into ranges of 262,144 lines."""
    return shiftright("line_no", LINES_PER_BLOCK_LOG2)


def compute_block_sums(
    df: DataFrame, group: Sequence[str], block: Sequence[str], weight: Column
) -> DataFrame:
    """Return one row per block with the `weight` sums `before_block`, `in_block` and `in_group`."""
    group_window = Window.partitionBy(*group).orderBy(*block)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*group, *block)
        .agg(F.sum(weight).alias("in_block"))
        .withColumns(
            {
                "before_block": F.sum("in_block").over(running_window)
                - col("in_block"),
                "in_group": F.sum("in_block").over(full_window),
            }
        )
    )


def join_block_sums(
    df: DataFrame,
    block_sums: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's block sums using a null-safe inner join on `keys`.

    Rows are repartitioned by block into `num_partitions` if given; otherwise the session decides.
    """
    join_key = struct(*keys)
    keyed_sums = block_sums.withColumn("_block", join_key).drop(*keys)
    df = df.withColumn("_block", join_key)
    return (df.repartition(num_partitions, "_block") if num_partitions else df).join(
        keyed_sums, "_block"
    )


def running_sum(weight: Column, order: Sequence[str]) -> Column:
    """Return the inclusive running sum of `weight` per group, over `join_block_sums` output."""
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return col("before_block") + F.sum(weight).over(block_window)


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `row_number()` per group, ordered by the block columns and then by `order`."""
    block_sums = compute_block_sums(df, group, block, lit(1))
    return join_block_sums(df, block_sums, [*group, *block], num_partitions).select(
        *df.columns, running_sum(lit(1), order).alias(name)
    )
