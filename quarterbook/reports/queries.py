"""Named queries for the gold views of an archive's ledger."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.reports import balances, spending, trends
from quarterbook.session import create_scratch_folder
from quarterbook.sinks.tables import replace_table
from quarterbook.sources.archive import load


def agency_quarter_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Write posting totals per agency, fiscal year and file quarter to a gold table."""
    totals = spending.agency_quarter_totals(load(spark, archive))
    return replace_table(totals, create_scratch_folder(spark, "gold"))


def spend_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up spending by year, agency and department, with each row's share of its parent."""
    return spending.spend_rollup(load(spark, archive))


def fund_period_crosstab(spark: SparkSession, archive: str) -> DataFrame:
    """Pivot spending per fund and class into one column per accounting period."""
    return spending.fund_period_crosstab(load(spark, archive))


def top_accounts_per_agency(spark: SparkSession, archive: str) -> DataFrame:
    """Return each agency's top ten accounts per year, with their share of its spending."""
    return spending.top_accounts(load(spark, archive), 10)


def trial_balance(spark: SparkSession, archive: str) -> DataFrame:
    """Compute debits, credits and year-to-date balance for each account and period."""
    return balances.trial_balance(load(spark, archive))


def budget_vs_actual(spark: SparkSession, archive: str) -> DataFrame:
    """Compare budget to actuals and encumbrances per agency and fund, with the overrun period."""
    return balances.budget_vs_actual(load(spark, archive))


def year_over_year_change(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each agency's spending per account with the prior year."""
    return trends.year_over_year(load(spark, archive))


def rolling_annual_spend(spark: SparkSession, archive: str) -> DataFrame:
    """Return gap-filled monthly spending per department, with a trailing twelve-month total."""
    return trends.rolling_annual_spend(load(spark, archive))


def project_lifetime_spend(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each project's date range, gaps and total cost across years and agencies."""
    return trends.project_lifetimes(load(spark, archive))
