"""Skew-resistant joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Mapping, Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from quarterbook.session import (
    materialize,
    create_scratch_folder,
    get_shuffle_partitions,
    get_conf_bytes,
)
from quarterbook.storage import Location

_JOIN_TYPES = ("inner", "left", "semi", "anti")


class LookupTable:
    """A table with few rows per key, materialized once to scratch storage to measure its size."""

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        folder = create_scratch_folder(spark, "lookup")
        # Disable compression and dictionary encoding so size on disk approximates size in memory.
        write_options = {"compression": "none", "parquet.enable.dictionary": "false"}
        table.write.mode("append").options(**write_options).parquet(folder)
        self.rows = spark.read.schema(table.schema).parquet(folder)
        broadcast_threshold = get_conf_bytes(
            spark, "spark.sql.autoBroadcastJoinThreshold"
        )
        self.is_small = Location(spark, folder).size_bytes() <= broadcast_threshold

    def select(self, *columns: Column) -> Self:
        """Return a projection of the table, assumed to be no larger than the original."""
        selected = copy(self)
        selected.rows = self.rows.select(*columns)
        return selected

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return the equivalent of `df.join(table, on, how)`, handling skewed join keys in `df`.

        If the table is within the session's broadcast threshold, it is broadcast and `df` is not
        shuffled. Otherwise, skewed keys are salted across several tasks.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
        if self.is_small:
            return df.join(broadcast(self.rows), list(on), how)
        return _salted_join(df, self.rows, list(on), how)

    def join_each(
        self, df: DataFrame, key: str, key_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add a struct column per `key_exprs` entry with the row matching on `key`, or null."""
        for name, key_expr in key_exprs.items():
            table = self.select(col(key).alias("_key"), struct("*").alias(name))
            df = table.join_to(df.withColumn("_key", key_expr), ["_key"], "left").drop(
                "_key"
            )
            if not self.is_small:
                df = materialize(df)
        return df


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a single-use lookup table. See `LookupTable.join_to`."""
    return LookupTable(table).join_to(df, on, how)


def _salted_join(df: DataFrame, table: DataFrame, on: list[str], how: str) -> DataFrame:
    skew_df = broadcast(materialize(_find_skewed_keys(df, on)))
    num_salts = coalesce("_salts", lit(1))
    # Salting by input partition ID also spreads identical rows and is stable across task retries.
    salted_df = df.join(skew_df, on, "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated_df = table.join(skew_df, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark underestimates data expanded from a short list (e.g. of files)
    # and would broadcast it.
    replicated_df = replicated_df.drop("_salts").hint("merge")
    return (
        salted_df.drop("_salts").join(replicated_df, [*on, "_salt"], how).drop("_salt")
    )


def _find_skewed_keys(df: DataFrame, on: list[str]) -> DataFrame:
    """Return keys with more rows than an average shuffle partition, and the salt count for each.

    There are always fewer such keys than partitions, so the result is safe to broadcast. The total
    reuses the shuffle for the per-key counts, so `df` is computed only once.
    """
    counts_df = df.groupBy(*on).agg(count("*").alias("_rows"))
    avg_rows = counts_df.select(
        F.sum("_rows") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    num_salts = ceil(col("_rows") / avg_rows).cast("int").alias("_salts")
    return counts_df.select(*on, num_salts).filter(col("_salts") > 1)
