"""Build a star schema of dimension tables and a fact table from the flat ledger.

A dimension member's surrogate key is a hash of its code. Facts derive their foreign keys from their
own codes, so the fact table is written without a join or shuffle, and keys are stable across builds.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from quarterbook.functions.money import to_cents, total
from quarterbook.functions.rows import row_count
from quarterbook.functions.text import blank_to_null
from quarterbook.operators.picking import most_frequent
from quarterbook.operators.reshape import stack_pairs
from quarterbook.schema import DIMENSION_PAIRS, POSTED_AMOUNT
from quarterbook.session import materialize
from quarterbook.sinks.swaps import staged_swap
from quarterbook.sinks.tables import read_table

# Dimension name per code column. The table is `dim_<name>`, and its foreign key is `<name>_key`.
DIMENSION_NAMES = {
    "agencynbr": "agency",
    "fund_code": "fund",
    "class_fld": "class",
    "deptid": "department",
    "account": "account",
}

_MEMBER_KEY_COLUMNS = ["code_column", "member_key"]


def build_star(ledger: DataFrame, path: str) -> DataFrame:
    """Write `fact_ledger` and the five dimension tables under `path` in a single staged swap.

    Blank codes map to one null member. Nothing is published unless every staged fact matches exactly
    one staged member of each dimension. Returns the members with `fact_rows` and `total_amount`.
    """
    members = materialize(_members(ledger))
    seed = next(seed for seed in count() if _keys_are_unique(members, seed))
    members = members.withColumn("member_key", _key(col("code"), seed))
    facts = ledger.withColumns(
        {f"{name}_key": _key(col(code), seed) for code, name in DIMENSION_NAMES.items()}
    ).drop(*(name for pair in DIMENSION_PAIRS for name in pair))

    with staged_swap(ledger.sparkSession, path) as staging_dir:
        dimensions = [
            _store(
                members.filter(col("code_column") == code).drop("code_column"),
                f"{staging_dir}/dim_{name}",
            ).withColumn("code_column", lit(code))
            for code, name in DIMENSION_NAMES.items()
        ]
        fact_totals = _aggregate_facts_by_member(
            _store(facts, f"{staging_dir}/fact_ledger")
        )
        staged_members = reduce(DataFrame.union, dimensions).withColumn(
            "is_member", lit(True)
        )
        summary = materialize(
            staged_members.join(fact_totals, _MEMBER_KEY_COLUMNS, "full")
        )
        _check_referential_integrity(summary)
    return summary.select(
        "code_column", "code", "member_key", "description", "fact_rows", "total_amount"
    )


def _members(ledger: DataFrame) -> DataFrame:
    """Return each code with its most frequent non-blank description (null for the null member)."""
    code = blank_to_null(col("code"))
    description = when(code.isNotNull(), blank_to_null(col("description")))
    return (
        stack_pairs(ledger, DIMENSION_PAIRS)
        .groupBy("code_column", "code", "description")
        .count()
        .withColumns({"code": code, "description": description})
        .groupBy("code_column", "code")
        .agg(most_frequent("description", "count").alias("description"))
    )


def _key(code: Column, seed: int) -> Column:
    return xxhash64(lit(seed), blank_to_null(code.cast("string")))


def _keys_are_unique(members: DataFrame, seed: int) -> bool:
    """Return whether `seed` avoids hash collisions, which are rare and resolved by reseeding."""
    key_counts = members.groupBy("code_column", _key(col("code"), seed)).count()
    return key_counts.filter("count > 1").isEmpty()


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def _aggregate_facts_by_member(facts: DataFrame) -> DataFrame:
    foreign_keys = [
        col(f"{name}_key").alias(code) for code, name in DIMENSION_NAMES.items()
    ]
    return (
        facts.withColumn("amount", to_cents(col(POSTED_AMOUNT)))
        .unpivot("amount", foreign_keys, *_MEMBER_KEY_COLUMNS)
        .groupBy(*_MEMBER_KEY_COLUMNS)
        .agg(row_count("fact_rows"), total("amount").alias("total_amount"))
    )


def _check_referential_integrity(summary: DataFrame) -> None:
    match_counts = summary.groupBy(*_MEMBER_KEY_COLUMNS).agg(
        F.count("is_member").alias("members")
    )
    if violations := match_counts.filter("members != 1").take(1):
        raise RuntimeError(f"a fact does not find exactly one member: {violations[0]}")
