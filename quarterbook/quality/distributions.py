"""Profile column cardinality, amount quantiles and frequent code combinations."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from quarterbook.functions.fiscal import clean_integer, is_queryable_year
from quarterbook.functions.money import is_valid_amount, to_cents
from quarterbook.functions.rows import row_count
from quarterbook.operators.cleaning import get_served_actuals
from quarterbook.schema import POSTED_AMOUNT, TEXT_COLUMNS

# 2^14 registers give a standard error of 0.8%.
_SKETCH_REGISTERS_LOG2 = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def column_cardinality(
    ledger: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Estimate distinct counts per column and served year; a null year marks the overall rollup.

    A single scan builds a HyperLogLog sketch per year and column. The rollup merges these sketches.
    """
    summaries = [
        struct(
            count(name).alias("values"),
            # Hash the values first, because the sketch ignores empty strings.
            hll_sketch_agg(
                when(isnotnull(name), xxhash64(name)), _SKETCH_REGISTERS_LOG2
            ).alias("sketch"),
        ).alias(name)
        for name in columns
    ]
    year = col("_year")
    return (
        ledger.withColumn("_year", clean_integer(col("fiscal_year").cast("string")))
        .filter(is_queryable_year(year))
        .groupBy(year)
        .agg(*summaries)
        .unpivot(year, None, "column_name", "summary")
        .withColumn("fiscal_year", explode(array(year, lit(None))))
        .groupBy("fiscal_year", "column_name")
        .agg(
            F.sum("summary.values").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )


def amount_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of actuals per year and agency. Each is an observed amount."""
    amount = col(POSTED_AMOUNT)
    # Rounding preserves order, so only the resulting quantiles need to be rounded.
    quantiles = percentile_approx(
        amount, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        get_served_actuals(ledger)
        .filter(is_valid_amount(amount))
        .groupBy("fiscal_year", "agencynbr")
        .agg(
            row_count("amount_count"),
            *(
                to_cents(quantiles[index]).alias(f"p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def frequent_combinations(
    ledger: DataFrame,
    columns: Sequence[str] = ("agencynbr", "fund_code", "account"),
    min_support: Fraction = Fraction(1, 5_000),
) -> DataFrame:
    """Return the code combinations whose fraction of all rows is at least `min_support`.

    Partial aggregation before the shuffle makes exact counts cheap, so `row_estimate` is exact.
    """
    return (
        ledger.groupBy(*columns)
        .agg(row_count("row_estimate"))
        .withColumn("total_rows", ledger.select(count("*")).scalar())
        .filter(
            col("row_estimate") * min_support.denominator
            >= col("total_rows") * min_support.numerator
        )
    )
