"""Forecast each agency's monthly spending for a fiscal year.

A forecast is the agency's monthly spending level times a seasonal factor. A few large payments can
skew a single month, so the level is estimated with a trimean and seasonality is pooled across all
agencies. The level uses the full history, with recent months weighted more heavily.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    median,
    percentile,
    sequence,
    struct,
    try_element_at,
)

from quarterbook.functions.fiscal import PERIODS, month_index, period_of_month
from quarterbook.functions.money import coalesce_to_zero
from quarterbook.operators.cleaning import filter_monthly_postings, get_served_actuals
from quarterbook.session import materialize

HALF_LIFE_MONTHS = 36

# When estimating seasonality, cap monthly spending at this multiple of the agency's median.
_MAX_SEASONAL_SWING = 3


def forecast_year(ledger: DataFrame, year: int) -> DataFrame:
    """Forecast twelve periods for each agency with spending before `year`, using only prior years.

    Each row has `forecast_amount`, the period's `actual_amount`, and `baseline_amount`, the
    spending in the same period of the previous year.
    """
    monthly_df = materialize(
        filter_monthly_postings(get_served_actuals(ledger))
        .filter(col("agencynbr").isNotNull() & (col("fiscal_year") <= year))
        .groupBy("agencynbr", "month")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("agencynbr")
        # The map is bounded: at most one entry for each of the 372 queryable months.
        .agg(map_from_entries(collect_list(struct("month", "amount"))).alias("spent"))
    )
    start_month = month_index(lit(year), lit(1))
    agencies_df = monthly_df.withColumn("since", array_min(map_keys("spent"))).filter(
        col("since") < start_month
    )
    history_months = sequence("since", start_month - 1)
    weight = ceil(10_000 * F.pow(0.5, (start_month - col("month")) / HALF_LIFE_MONTHS))
    history_df = agencies_df.withColumn("month", explode(history_months)).select(
        "agencynbr",
        period_of_month(col("month")).alias("accounting_period"),
        _get_monthly_spend(col("month")).cast("double").alias("amount"),
        weight.alias("weight"),
    )

    period = col("accounting_period")
    seasonal_factor = element_at(lit(_compute_seasonal_factors(history_df)), period)
    quartiles = percentile(
        col("amount") / seasonal_factor, [0.25, 0.5, 0.75], col("weight")
    )
    trimean = (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4
    levels_df = history_df.groupBy("agencynbr").agg(trimean.alias("level"))
    return (
        agencies_df.join(levels_df, "agencynbr")
        .withColumn("accounting_period", explode(lit(list(PERIODS))))
        .select(
            "agencynbr",
            period,
            F.round(col("level") * seasonal_factor, 2).alias("forecast_amount"),
            _get_monthly_spend(start_month + period - 1).alias("actual_amount"),
            _get_monthly_spend(start_month + period - 13).alias("baseline_amount"),
        )
    )


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors, `forecast_error` and `baseline_error`."""
    errors = (
        F.sum(F.abs(col(f"{name}_amount") - col("actual_amount")))
        .cast("double")
        .alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecast_df.agg(*errors)


def _get_monthly_spend(month: Column) -> Column:
    return coalesce_to_zero(try_element_at("spent", month))


def _compute_seasonal_factors(history_df: DataFrame) -> list[float]:
    """Return each period's spending relative to the median month, defaulting to 1 without data."""
    median_amount = col("usual")
    clipped_amount = least(
        greatest("amount", lit(0)), median_amount * _MAX_SEASONAL_SWING
    )
    factors = dict(
        history_df.withColumn(
            "usual", median("amount").over(Window.partitionBy("agencynbr"))
        )
        .filter(median_amount > 0)
        .groupBy("accounting_period")
        .agg(F.round(F.sum(clipped_amount) / F.sum(median_amount), 6))
        .collect()
    )
    return [
        max(factors.get(period, 1.0), 1 / _MAX_SEASONAL_SWING) for period in PERIODS
    ]
