"""Split buckets of any size into tiles for exhaustive probe-to-member comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from quarterbook.operators.lookup import lookup
from quarterbook.session import materialize


def assign_tiles(
    df: DataFrame, tile_size: int, weight: Column | None = None
) -> DataFrame:
    """Replicate rows with a `tile` ID so each probe-member pair in a bucket is in exactly one tile.

    `df` must have `bucket`, `node`, `is_probe` and `is_member`. A bucket's probes and members are
    each hash-partitioned into blocks of about `tile_size`, measured by `weight` or else row count.
    A tile pairs a probe block with a member block; most buckets fit in one tile. In the result,
    `is_probe` and `is_member` give the row's roles within that tile.
    """
    df = materialize(df)
    weight = lit(1) if weight is None else least(weight, lit(tile_size))
    counts = [
        ceil(F.sum(when(col(f"is_{role}"), weight)) / tile_size).alias(f"{role}_blocks")
        for role in ("probe", "member")
    ]
    oversized_df = (
        df.groupBy("bucket")
        .agg(*counts)
        .filter("probe_blocks > 1 OR member_blocks > 1")
    )
    n_rows = coalesce("probe_blocks", lit(1))
    n_cols = coalesce("member_blocks", lit(1))
    row = pmod(xxhash64("node", lit(1)), n_rows)
    column = pmod(xxhash64("node"), n_cols)
    row_cells = transform(sequence(lit(0), n_cols - 1), lambda i: row * n_cols + i)
    column_cells = transform(
        sequence(lit(0), n_rows - 1), lambda i: i * n_cols + column
    )
    cells = when(~col("is_member"), row_cells).when(~col("is_probe"), column_cells)
    return (
        lookup(df, oversized_df, ["bucket"], "left")
        .withColumn(
            "cell", explode(cells.otherwise(array_union(row_cells, column_cells)))
        )
        .withColumns(
            {
                "tile": xxhash64("bucket", "cell"),
                "is_probe": col("is_probe") & (floor(col("cell") / n_cols) == row),
                "is_member": col("is_member") & (col("cell") % n_cols == column),
            }
        )
        .drop("bucket", "cell", "probe_blocks", "member_blocks")
    )
