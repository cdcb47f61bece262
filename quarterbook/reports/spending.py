"""Annual spending reports by agency, department, fund and account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    desc,
    grouping_id,
    struct,
    when,
)

from quarterbook.functions.fiscal import PERIODS, is_calendar_month, quarter_from_path
from quarterbook.functions.money import safe_divide, total
from quarterbook.functions.rows import row_count
from quarterbook.operators.cleaning import get_served_actuals, get_served_postings
from quarterbook.operators.lookup import lookup
from quarterbook.operators.picking import top_n_per_key
from quarterbook.session import materialize


def agency_quarter_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate postings across all ledger types by served year, file name quarter and agency."""
    quarter = quarter_from_path(col("source_file")).alias("extracted_quarter")
    return (
        get_served_postings(ledger)
        .groupBy("fiscal_year", quarter, "agencynbr")
        .agg(row_count(), total("amount").alias("total_amount"))
    )


def spend_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up actual spending: grand total (level 0), year (1), agency (2) and department (3).

    `parent_share` is each row's share of its parent's total.
    """
    rollup_cols = ("fiscal_year", "agencynbr", "deptid")
    depth = (len(rollup_cols) - bit_count(grouping_id())).alias("rollup_level")
    # Pre-aggregate by department so the rollup does not expand every posting into four rows.
    totals = materialize(
        get_served_actuals(ledger)
        .groupBy(*rollup_cols)
        .agg(row_count(), F.sum("amount").alias("amount"))
        .rollup(*rollup_cols)
        .agg(
            depth,
            F.sum("row_count").alias("row_count"),
            total("amount").alias("total_amount"),
        )
    )

    def build_join_key(level: Column) -> Column:
        key_fields = (
            when(level > index, col(name)).alias(name)
            for index, name in enumerate(rollup_cols)
        )
        return struct(level.alias("level"), *key_fields).alias("parent")

    level = col("rollup_level")
    parent_totals = totals.filter(level < len(rollup_cols)).select(
        build_join_key(level), col("total_amount").alias("parent_amount")
    )
    return lookup(
        totals.select("*", build_join_key(level - 1)), parent_totals, ["parent"], "left"
    ).select(
        level,
        *rollup_cols,
        "row_count",
        "total_amount",
        safe_divide(col("total_amount"), col("parent_amount")).alias("parent_share"),
    )


def fund_period_crosstab(ledger: DataFrame) -> DataFrame:
    """Pivot actual spending per year, fund and class into columns for the twelve periods."""
    group_keys = ("fiscal_year", "fund_code", "class_fld")
    period = col("accounting_period")
    return (
        get_served_actuals(ledger)
        .groupBy(
            *group_keys,
            when(is_calendar_month(period), period).alias("accounting_period"),
        )
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*group_keys)
        .agg(
            *(
                total("amount", where=period == period_no).alias(f"p{period_no:02d}")
                for period_no in PERIODS
            ),
            total("amount", where=period.isNull()).alias("other_amount"),
            total("amount").alias("total_amount"),
        )
    )


def top_accounts(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Return each agency's top `n` accounts per year, with their share of its spending.

    Only accounts with a positive total are considered. Shares are relative to all such accounts,
    including those outside the top `n`.
    """
    agency_year = struct("fiscal_year", "agencynbr").alias("agency_year")
    account_totals = (
        get_served_actuals(ledger)
        .groupBy("fiscal_year", "agencynbr", "account")
        .agg(total("amount").alias("total_amount"))
        .filter("total_amount > 0")
        .select(agency_year, "account", "total_amount")
    )
    agency_totals = account_totals.groupBy("agency_year").agg(
        F.sum("total_amount").alias("spent")
    )
    sort_order = [desc("total_amount"), asc_nulls_last("account")]
    running_total = F.sum("total_amount").over(
        Window.partitionBy("agency_year").orderBy("spend_rank")
    )
    return (
        top_n_per_key(account_totals, ["agency_year"], sort_order, n, "spend_rank")
        .withColumn("so_far", running_total)
        .join(agency_totals, "agency_year")
        .select(
            "agency_year.*",
            "spend_rank",
            "account",
            "total_amount",
            safe_divide(col("total_amount"), col("spent")).alias("spend_share"),
            safe_divide(col("so_far"), col("spent")).alias("cumulative_share"),
        )
    )
