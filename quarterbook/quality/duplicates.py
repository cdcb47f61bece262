"""Detect duplicate rows within and across files."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    xxhash64,
)

from quarterbook.functions.text import is_not_blank
from quarterbook.operators.lookup import lookup
from quarterbook.operators.overlaps import find_overlapping_sets
from quarterbook.schema import POSTED_AMOUNT, TEXT_COLUMNS


def find_duplicate_rowids(ledger: DataFrame) -> DataFrame:
    """Return rowids that occur more than once. A `version_count` of 1 means exact duplicates."""
    rows_with_id = ledger.filter(is_not_blank(col("rowid")))
    duplicate_ids = (
        rows_with_id.groupBy("rowid").count().filter("count > 1").drop("count")
    )
    # Shuffle a 128-bit fingerprint (two 64-bit hashes) instead of all 36 columns.
    hashes = [_content_hash(seed).alias(f"half_{seed}") for seed in (0, 1)]
    fingerprints = rows_with_id.select("rowid", "source_file", *hashes)
    return (
        lookup(fingerprints, duplicate_ids, ["rowid"], "semi")
        .groupBy(*fingerprints.columns)
        .count()
        .groupBy("rowid")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            count_distinct("half_0", "half_1").alias("version_count"),
            F.min("source_file").alias("first_file"),
        )
    )


def _content_hash(seed: int) -> Column:
    # Arrays are hashed in a loop; the code generated for separate columns is several times slower.
    null_mask = array(*map(isnull, TEXT_COLUMNS))
    return xxhash64(lit(seed), array(*TEXT_COLUMNS), null_mask, POSTED_AMOUNT)


def overlapping_files(
    ledger: DataFrame, min_containment: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return file pairs that share at least `min_containment` of the smaller file's rowids.

    A `containment` near 1 with a low `jaccard` indicates an extract; both near 1, a renamed copy.
    """
    file_rowids = ledger.filter(is_not_blank(col("rowid"))).select(
        col("source_file").alias("name"), col("rowid").alias("element")
    )
    shared_count = col("shared")
    return find_overlapping_sets(file_rowids, min_containment).select(
        least("name", "other_name").alias("file_a"),
        greatest("name", "other_name").alias("file_b"),
        shared_count.alias("shared_rowids"),
        (shared_count / col("size")).alias("containment"),
        (shared_count / (col("size") + col("other_size") - shared_count)).alias(
            "jaccard"
        ),
    )
