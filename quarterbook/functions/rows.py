"""Column expressions for hashing and counting rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, count, isnull, lit, xxhash64


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike a plain hash, encodes which are null."""
    hash_inputs = [expr for name in columns for expr in (col(name), isnull(name))]
    return xxhash64(lit(seed), *hash_inputs)


def row_count(alias: str = "row_count") -> Column:
    """Count the rows in a group."""
    return count("*").alias(alias)
