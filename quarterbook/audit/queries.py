"""Named audit queries over an archive's ledger."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.audit import amounts, matching, sampling
from quarterbook.sources.archive import load


def reversal_matching(spark: SparkSession, archive: str) -> DataFrame:
    """Match postings one-to-one with their reversals."""
    return matching.match_reversals(load(spark, archive))


def double_postings(spark: SparkSession, archive: str) -> DataFrame:
    """Find postings with the same amount, account and period but different rowids."""
    return matching.double_postings(load(spark, archive))


def amount_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find postings that are unusually large for their account."""
    return amounts.find_amount_outliers(load(spark, archive))


def first_digit_test(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each agency's leading-digit distribution with Benford's law."""
    return amounts.compute_first_digit_shares(load(spark, archive))


def monetary_unit_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Draw a deterministic audit sample of 200 selections per year, weighted by absolute amount."""
    return sampling.monetary_unit_sample(load(spark, archive), 200)
