"""Check functional dependencies between codes and descriptions, and between code columns.

All column pairs are counted in a single scan, and later steps operate on the aggregated counts.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    stack,
    struct,
)

from quarterbook.functions.money import safe_divide
from quarterbook.functions.rows import row_count
from quarterbook.functions.text import is_not_blank
from quarterbook.operators.cleaning import blanks_to_null
from quarterbook.operators.lookup import lookup
from quarterbook.operators.picking import most_frequent
from quarterbook.operators.reshape import validate_pairs, stack_pairs
from quarterbook.schema import AUDITED_PAIRS
from quarterbook.session import materialize

ColumnPairs = Iterable[Sequence[str]]

# The code columns that are candidates for dimension tables.
CANDIDATE_COLUMNS = (
    "agencynbr",
    "fund_code",
    "class_fld",
    "deptid",
    "account",
    "operating_unit",
    "program_code",
    "project_id",
)

_CODE_KEYS = ["code_column", "code"]


def description_counts(
    ledger: DataFrame, pairs: ColumnPairs = AUDITED_PAIRS
) -> DataFrame:
    """Count rows per column pair, code and non-null description, without normalizing values."""
    descriptions = stack_pairs(ledger, pairs).filter("description IS NOT NULL")
    return descriptions.groupBy(*_CODE_KEYS, "description").agg(row_count())


def conflicting_codes(
    ledger: DataFrame, pairs: ColumnPairs = AUDITED_PAIRS
) -> DataFrame:
    """Return codes (including null) with multiple descriptions, and their `description_count`."""
    return _find_conflicts(description_counts(ledger, pairs))


def conflict_details(
    ledger: DataFrame, pairs: ColumnPairs = AUDITED_PAIRS
) -> DataFrame:
    """Count rows per description for each non-null conflicting code, ordered by pair and code."""
    counts = materialize(description_counts(ledger, pairs).filter("code IS NOT NULL"))
    return lookup(counts, _find_conflicts(counts), _CODE_KEYS, "semi").orderBy(
        *_CODE_KEYS, "description"
    )


def audit_pairs(ledger: DataFrame, pairs: ColumnPairs = AUDITED_PAIRS) -> DataFrame:
    """Return `described_codes`, `conflicting_codes` and a `passes` flag for each column pair."""
    pairs = validate_pairs(pairs)
    pair_stats = (
        description_counts(ledger, pairs)
        .groupBy(*_CODE_KEYS)
        .count()
        .groupBy("code_column")
        .agg(
            count("*").alias("described_codes"),
            count_if(col("count") > 1).alias("conflicting_codes"),
        )
    )
    return (
        _create_pairs_df(ledger, pairs, "code_column", "description_column")
        .join(pair_stats, "code_column", "left")
        .fillna(0)
        .withColumn("passes", col("conflicting_codes") == 0)
    )


def shared_descriptions(
    ledger: DataFrame, pairs: ColumnPairs = AUDITED_PAIRS
) -> DataFrame:
    """Return descriptions shared by multiple codes, with the most frequent code as `main_code`."""
    return (
        description_counts(ledger, pairs)
        .filter(is_not_blank(col("code")) & is_not_blank(col("description")))
        .groupBy("code_column", "description")
        .agg(
            count("*").alias("code_count"),
            F.sum("row_count").alias("row_count"),
            most_frequent("code", "row_count").alias("main_code"),
        )
        .filter("code_count > 1")
    )


def dependency_strengths(
    ledger: DataFrame, columns: Sequence[str] = CANDIDATE_COLUMNS
) -> DataFrame:
    """Measure the strength of the functional dependency for each ordered pair of columns.

    `violating_rows` is the minimum number of rows to remove for the dependency to hold exactly, and
    `strength` is the fraction that would remain. Rows where either value is blank are excluded.
    """
    pair_keys = ["from_column", "to_column"]
    pairs = list(combinations(columns, 2))
    values = array(*(struct(col(a).alias("a"), col(b).alias("b")) for a, b in pairs))
    # Code combinations repeat, so pre-aggregate them before exploding into pairs. Each unordered
    # pair is counted once, and the counts are reused for both directions.
    counts = (
        blanks_to_null(
            ledger.groupBy(*(col(c).cast("string") for c in columns)).count()
        )
        .select(posexplode(values).alias("pair_no", "values"), "count")
        .filter("values.a IS NOT NULL AND values.b IS NOT NULL")
        .groupBy("pair_no", "values.a", "values.b")
        .agg(F.sum("count").alias("count"))
    )
    name_a, name_b = (get(lit(list(names)), "pair_no") for names in zip(*pairs))
    directed_pairs = stack(lit(2), name_a, name_b, "a", name_b, name_a, "b")
    pair_stats = (
        counts.select(directed_pairs.alias(*pair_keys, "from_value"), "count")
        .groupBy(*pair_keys, "from_value")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("agreeing"))
        .groupBy(*pair_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("value_count"),
            count_if(col("agreeing") < col("rows")).alias("conflicting_values"),
            F.sum(col("rows") - col("agreeing")).alias("violating_rows"),
        )
    )
    return (
        _create_pairs_df(ledger, permutations(columns, 2), *pair_keys)
        .join(pair_stats, pair_keys, "left")
        .fillna(0)
        .withColumn(
            "strength", 1 - safe_divide(col("violating_rows"), col("row_count"))
        )
    )


def _find_conflicts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy(*_CODE_KEYS)
        .agg(row_count("description_count"))
        .filter("description_count > 1")
    )


def _create_pairs_df(
    ledger: DataFrame, pairs: ColumnPairs, name_a: str, name_b: str
) -> DataFrame:
    """Create one row per column pair, so that pairs with no data still appear in the output."""
    structs = [struct(lit(a).alias(name_a), lit(b).alias(name_b)) for a, b in pairs]
    return ledger.sparkSession.tvf.inline(array(*structs))
