"""Find all pairs of sets that meet a minimum overlap coefficient without a cross join.

Two optimizations keep the cost close to the output size. Elements that belong to exactly the same
sets are merged into one weighted element, so duplicates of a large set join once instead of once
per element. Prefix filtering skips a set's most frequent elements during candidate generation, as
long as they cannot meet the threshold alone, so an element in every set does not blow up the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quarterbook.operators.lookup import LookupTable, lookup
from quarterbook.session import materialize

# Joins are salted so that sets sharing an element are processed in tiles of about this size.
SETS_PER_TILE = 256


def find_overlapping_sets(members: DataFrame, min_share: Fraction) -> DataFrame:
    """Find overlapping sets from (`name`, `element`) rows, ignoring duplicates.

    The result contains the smaller set's `name` and `size`, the `other_name` and `other_size`, and
    the intersection size `shared`, which is at least `min_share` of `size`.
    """
    members = materialize(members.select("name", "element").distinct())
    merged = materialize(
        lookup(members, _merge_equivalent_elements(members), ["element"])
    )
    with_stats = lookup(
        merged, _compute_set_stats(members, merged, min_share), ["name"]
    )
    is_rare = col("holders") <= col("rare_up_to")

    pair_cols = ["name", "size", "other_name", "other_size"]
    candidates = materialize(
        _partners(with_stats.filter(is_rare), with_stats)
        .groupBy(*pair_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    frequent = with_stats.filter(~is_rare).select("name", "element", "weight")
    others = merged.select(col("name").alias("other_name"), "element")
    frequent_matches = _join_candidate_elements(
        candidates.drop("weight"), frequent
    ).join(others, others.columns, "semi")
    return (
        candidates.unionByName(frequent_matches.drop("element"))
        .groupBy(*pair_cols)
        .agg(F.sum("weight").alias("shared"))
        .filter(_meets_min_share(col("shared"), min_share))
    )


def _merge_equivalent_elements(members: DataFrame) -> DataFrame:
    """Merge elements that belong to the same two or more sets into one representative `element`.

    `holders` is the number of sets, and `weight` is the number of elements merged.
    """
    # The two hashes form an order-independent 128-bit fingerprint of the containing sets.
    hashes = [
        bit_xor(xxhash64(lit(seed), "name")).alias(seed) for seed in ("low", "high")
    ]
    return (
        members.groupBy("element")
        .agg(F.count("*").alias("holders"), *hashes)
        .filter("holders > 1")
        .groupBy("holders", "low", "high")
        .agg(F.min("element").alias("element"), F.count("*").alias("weight"))
        .drop("low", "high")
    )


def _compute_set_stats(
    members: DataFrame, merged: DataFrame, min_share: Fraction
) -> DataFrame:
    """Compute each set's `size` and its prefix filter's maximum element frequency, `rare_up_to`."""
    sizes = members.groupBy("name").agg(F.count("*").alias("size"))
    frequency_window = Window.partitionBy("name").orderBy(desc("holders"))
    cumulative_weights = (
        merged.groupBy("name", "holders")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("so_far", F.sum("weight").over(frequency_window))
    )
    prefix_frequency = when(
        _meets_min_share(col("so_far"), min_share), col("holders")
    ).otherwise(0)
    return (
        cumulative_weights.join(sizes, "name")
        .groupBy("name", "size")
        .agg(F.max(prefix_frequency).alias("rare_up_to"))
    )


def _partners(prefix_members: DataFrame, members: DataFrame) -> DataFrame:
    """Join each prefix element to the larger sets that contain it, breaking size ties by name."""
    num_tiles = ceil(col("holders") / SETS_PER_TILE)
    replicated = members.select(
        "element",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        col("name").alias("other_name"),
        col("size").alias("other_size"),
    )
    return (
        prefix_members.withColumn("tile", pmod(xxhash64("name"), num_tiles))
        .join(replicated, ["element", "tile"])
        .filter("size < other_size OR (size = other_size AND name < other_name)")
    )


def _join_candidate_elements(candidates: DataFrame, elements: DataFrame) -> DataFrame:
    """Join each candidate to its set's `elements`, salting the join key to limit skew."""
    tile_counts = LookupTable(
        candidates.groupBy("name").agg(
            ceil(F.count("*") / SETS_PER_TILE).alias("tiles")
        )
    )
    salt = pmod(xxhash64("other_name"), "tiles")
    all_salts = sequence(lit(0), col("tiles") - 1)
    salted = (
        tile_counts.join_to(candidates, ["name"]).withColumn("tile", salt).drop("tiles")
    )
    replicated = (
        tile_counts.join_to(elements, ["name"])
        .withColumn("tile", explode(all_salts))
        .drop("tiles")
    )
    return salted.join(replicated, ["name", "tile"]).drop("tile")


def _meets_min_share(count: Column, min_share: Fraction) -> Column:
    return count * min_share.denominator >= col("size") * min_share.numerator
