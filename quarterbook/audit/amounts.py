"""Outlier detection and Benford's law analysis of posting amounts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count_if,
    floor,
    inline,
    lit,
    log2,
    struct,
    substring,
    when,
)

from quarterbook.operators.cleaning import filter_actuals, clean_postings
from quarterbook.operators.lookup import lookup
from quarterbook.operators.running import (
    compute_block_sums,
    join_block_sums,
    running_sum,
)
from quarterbook.session import materialize

# Expected share of each leading digit under Benford's law.
BENFORD_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Amounts are bucketed into log-scale bands. Fewer than 15,000 bands cover all finite amounts.
_BANDS_PER_DOUBLING = 256


def find_amount_outliers(
    ledger: DataFrame, min_rows: int = 20, iqr_factor: int = 3
) -> DataFrame:
    """Return actual debits above Q3 + `iqr_factor` * IQR (interquartile range) for their account.

    Quartiles are exact. Accounts with fewer than `min_rows` debits are skipped, and duplicates
    of a line count once.
    """
    debits = (
        clean_postings(filter_actuals(ledger))
        .filter("amount > 0 AND account IS NOT NULL")
        .select("source_file", "line_no", "account", "amount")
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return (
        lookup(debits, _compute_quartiles(debits.distinct(), min_rows), ["account"])
        .filter(col("amount") > q3 + iqr_factor * (q3 - q1))
        .select(*debits.columns, q1, q3)
        .distinct()
    )


def _compute_quartiles(debits: DataFrame, min_rows: int) -> DataFrame:
    """Compute Q1 and Q3 per account from band counts, sorting only the bands that contain them."""
    count = col("count")
    amount_counts = materialize(
        debits.groupBy("account", "amount")
        .count()
        .withColumn("band", floor(log2("amount") * _BANDS_PER_DOUBLING))
    )

    def contains_quartile(quartile: int, offset: Column, size: Column) -> Column:
        rank = ceil(col("in_group") * quartile / 4)
        return (offset < rank) & (rank <= offset + size)

    band_span = (col("before_block"), col("in_block"))
    quartile_bands = compute_block_sums(
        amount_counts, ["account"], ["band"], count
    ).filter(
        (col("in_group") >= min_rows)
        & (contains_quartile(1, *band_span) | contains_quartile(3, *band_span))
    )
    value_span = (col("before"), count)
    return (
        join_block_sums(amount_counts, quartile_bands, ["account", "band"])
        .withColumn("before", running_sum(count, ["amount"]) - count)
        .groupBy("account")
        .agg(
            F.min(when(contains_quartile(1, *value_span), col("amount"))).alias(
                "lower_quartile"
            ),
            F.min(when(contains_quartile(3, *value_span), col("amount"))).alias(
                "upper_quartile"
            ),
        )
    )


def compute_first_digit_shares(ledger: DataFrame) -> DataFrame:
    """Compare each agency's leading-digit distribution of actual amounts with Benford's law.

    Absolute amounts under 10 are excluded. `mean_deviation` is the agency's mean absolute
    deviation over the nine digits.
    """
    abs_amount = F.abs("amount")
    leading_digit = substring(abs_amount.cast("bigint").cast("string"), 1, 1)
    digit_stats = [
        struct(
            lit(digit).alias("leading_digit"),
            count_if(col("leading") == str(digit)).alias("row_count"),
            (count_if(col("leading") == str(digit)) / F.count("*")).alias(
                "observed_share"
            ),
            lit(share).alias("expected_share"),
        )
        for digit, share in BENFORD_SHARES.items()
    ]
    total_deviation = aggregate(
        "digits",
        lit(0.0),
        lambda acc, d: acc + F.abs(d.observed_share - d.expected_share),
    )
    return (
        clean_postings(filter_actuals(ledger))
        .filter(abs_amount >= 10)
        .select("agencynbr", leading_digit.alias("leading"))
        .groupBy("agencynbr")
        .agg(array(*digit_stats).alias("digits"))
        .select(
            "agencynbr",
            inline("digits"),
            (total_deviation / len(digit_stats)).alias("mean_deviation"),
        )
    )
