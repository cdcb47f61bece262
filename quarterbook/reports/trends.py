"""Spending trends. Every time series is bounded by the 372 months in the served years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    zip_with,
)

from quarterbook.functions.fiscal import month_label, period_of_month, year_of_month
from quarterbook.functions.money import coalesce_to_zero, safe_divide, total
from quarterbook.functions.text import is_not_blank
from quarterbook.operators.cleaning import filter_monthly_postings, get_served_actuals
from quarterbook.session import materialize


def year_over_year(ledger: DataFrame) -> DataFrame:
    """Compare spending per agency and account with the prior year, for consecutive years with data.

    `presence` indicates whether the account `started`, `stopped` or `continued`.
    """
    year = col("fiscal_year")
    is_prior = col("is_prior")
    totals = materialize(
        get_served_actuals(ledger)
        .groupBy(year, "agencynbr", "account")
        .agg(F.sum("amount").alias("amount"))
    )
    # Safe to collect to the driver: there are at most 31 served years.
    years = set(totals.agg(collect_set(year)).first()[0])
    current_amount = col("total_amount")
    prior_amount = col("prior_amount")
    presence = (
        when(bool_and(is_prior), "stopped")
        .when(bool_or(is_prior), "continued")
        .otherwise("started")
    )
    # Emit each total twice: once for its own year and once as the next year's prior amount.
    return (
        totals.withColumn("is_prior", explode(lit([False, True])))
        .withColumn("fiscal_year", year + is_prior.cast("int"))
        .filter(year.isin([y for y in years if y - 1 in years]))
        .groupBy(year, "agencynbr", "account")
        .agg(
            total("amount", where=~is_prior).alias("total_amount"),
            total("amount", where=is_prior).alias("prior_amount"),
            presence.alias("presence"),
        )
        .withColumn(
            "change_ratio",
            safe_divide(current_amount - prior_amount, F.abs(prior_amount)),
        )
        .select(
            year,
            "agencynbr",
            "account",
            current_amount,
            prior_amount,
            "change_ratio",
            "presence",
        )
    )


def rolling_annual_spend(ledger: DataFrame) -> DataFrame:
    """Compute each department's monthly spending and trailing twelve-month total.

    Missing months between a department's first and last active month are filled with zero.
    """
    month = col("month")
    department_window = Window.partitionBy("agencynbr", "deptid").orderBy(month)
    trailing_window = department_window.rowsBetween(-11, Window.currentRow)
    return (
        filter_monthly_postings(get_served_actuals(ledger))
        .groupBy("agencynbr", "deptid", month)
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "idle_until", coalesce(lead(month).over(department_window) - 1, month)
        )
        .select(
            "agencynbr",
            "deptid",
            "amount",
            posexplode(sequence(month, "idle_until")).alias("months_idle", "month"),
        )
        .withColumn("amount", when(col("months_idle") == 0, col("amount")))
        .select(
            "agencynbr",
            "deptid",
            year_of_month(month).alias("fiscal_year"),
            period_of_month(month).alias("accounting_period"),
            coalesce_to_zero(col("amount")).alias("month_amount"),
            coalesce_to_zero(F.sum("amount").over(trailing_window)).alias(
                "trailing_amount"
            ),
            least(row_number().over(department_window), lit(12)).alias(
                "months_covered"
            ),
        )
    )


def project_lifetimes(ledger: DataFrame) -> DataFrame:
    """Return each project's date range, active months, longest gap, agency count and total cost."""
    months = col("months")
    month_diffs = zip_with(
        months,
        F.slice(months, 2, size(months)),
        lambda month, next_month: next_month - month,
    )
    return (
        filter_monthly_postings(get_served_actuals(ledger))
        .filter(is_not_blank(col("project_id")))
        .groupBy("project_id")
        .agg(
            sort_array(collect_set("month")).alias("months"),
            count_distinct("agencynbr").alias("agency_count"),
            total("amount").alias("total_amount"),
        )
        .select(
            "project_id",
            month_label(array_min(months)).alias("first_month"),
            month_label(array_max(months)).alias("last_month"),
            size(months).alias("active_months"),
            coalesce(array_max(month_diffs) - 1, lit(0)).alias("longest_pause"),
            "agency_count",
            "total_amount",
        )
    )
