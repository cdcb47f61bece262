"""Balances within a fiscal year. Windows run over per-period totals, never individual postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from quarterbook.functions.money import coalesce_to_zero, total
from quarterbook.operators.cleaning import get_served_postings

# Maps each ledger type to the output column for its total.
_LEDGER_TOTALS = {
    "BUDGET": "budget_amount",
    "ACTUALS": "actual_amount",
    "ENCUMBRANCE": "encumbered_amount",
}


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Compute debits, credits and year-to-date balance per account for each period with activity."""
    group_keys = ("fiscal_year", "ledger", "agencynbr", "fund_code", "account")
    amount = col("amount")
    net_amount = col("debits") - col("credits")
    ytd_window = Window.partitionBy(*group_keys).orderBy("accounting_period")
    return (
        get_served_postings(ledger)
        .filter("accounting_period IS NOT NULL")
        .groupBy(*group_keys, "accounting_period")
        .agg(
            total(amount, where=amount > 0).alias("debits"),
            total(-amount, where=amount < 0).alias("credits"),
        )
        .withColumn("closing_balance", F.sum(net_amount).over(ytd_window))
        .select(
            *group_keys,
            "accounting_period",
            (col("closing_balance") - net_amount).alias("opening_balance"),
            "debits",
            "credits",
            "closing_balance",
        )
    )


def budget_vs_actual(ledger: DataFrame) -> DataFrame:
    """Compute budget, actuals, encumbrances and available balance per year, agency and fund.

    `overrun_period` is the first period in which year-to-date spending exceeded the annual budget.
    """
    group_keys = ("fiscal_year", "agencynbr", "fund_code")
    period = col("accounting_period")
    ledger_type = col("ledger")
    is_actual_with_period = (ledger_type == "ACTUALS") & period.isNotNull()
    ytd_window = Window.partitionBy(*group_keys).orderBy(period)
    full_year_window = ytd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ytd_spend = coalesce_to_zero(
        F.sum(when(is_actual_with_period, col("amount"))).over(ytd_window)
    )
    budget = coalesce_to_zero(
        F.sum(when(ledger_type == "BUDGET", col("amount"))).over(full_year_window)
    )
    return (
        get_served_postings(ledger)
        .filter(ledger_type.isin(*_LEDGER_TOTALS))
        .groupBy(*group_keys, ledger_type, period)
        .agg(F.sum("amount").alias("amount"))
        .withColumn("is_overrun", is_actual_with_period & (ytd_spend > budget))
        .groupBy(*group_keys)
        .agg(
            *(
                total("amount", ledger_type == name).alias(label)
                for name, label in _LEDGER_TOTALS.items()
            ),
            F.min(when(col("is_overrun"), period)).alias("overrun_period"),
        )
        .withColumn(
            "available_amount",
            expr("budget_amount - actual_amount - encumbered_amount"),
        )
        .select(
            *group_keys, *_LEDGER_TOTALS.values(), "available_amount", "overrun_period"
        )
    )
