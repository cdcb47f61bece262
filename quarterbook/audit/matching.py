"""Reversal matching and duplicate payment detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from quarterbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from quarterbook.functions.text import is_not_blank
from quarterbook.operators.cleaning import get_served_actuals, get_served_postings
from quarterbook.operators.lookup import lookup
from quarterbook.operators.running import line_block, with_row_number
from quarterbook.session import materialize

_ACCOUNT_KEY_COLUMNS = ("agencynbr", "fund_code", "deptid", "account")


def match_reversals(ledger: DataFrame) -> DataFrame:
    """Match debits to credits one-to-one on absolute amount, year, ledger and account string.

    Both sides are ordered by period, file and line, and the k-th debit matches the k-th credit.
    Unmatched postings are dropped, and duplicates of a line count once.
    """
    abs_amount = F.abs("amount").cast(AMOUNT_TYPE).alias("amount")
    period = col("accounting_period")
    postings = (
        get_served_postings(ledger)
        .filter("amount != 0")
        .select(
            struct("fiscal_year", "ledger", *_ACCOUNT_KEY_COLUMNS, abs_amount).alias(
                "entry"
            ),
            (col("amount") > 0).alias("is_debit"),
            period.isNull().alias("is_undated"),
            period,
            "source_file",
            line_block().alias("line_block"),
            "line_no",
        )
    )
    # Reversals are rare, so prefiltering to keys with a debit and a credit leaves few rows to rank.
    candidate_keys = (
        postings.groupBy("entry")
        .agg((F.min("is_debit") != F.max("is_debit")).alias("has_both"))
        .filter("has_both")
    )
    ranked = with_row_number(
        materialize(lookup(postings, candidate_keys, ["entry"], "semi").distinct()),
        group=["entry", "is_debit"],
        block=["is_undated", "accounting_period", "source_file", "line_block"],
        order=["line_no"],
        name="turn",
    )
    line_key = struct("source_file", "line_no")
    is_debit = col("is_debit")
    return (
        ranked.groupBy("entry", "turn")
        .agg(
            F.max(when(is_debit, line_key)).alias("debit"),
            F.max(when(~is_debit, line_key)).alias("credit"),
        )
        .filter("debit IS NOT NULL AND credit IS NOT NULL")
        .select("debit.*", "credit.*", "entry.fiscal_year", "entry.amount")
        .toDF(
            "debit_file",
            "debit_line",
            "credit_file",
            "credit_line",
            "fiscal_year",
            "amount",
        )
    )


def double_postings(ledger: DataFrame) -> DataFrame:
    """Find possible duplicate payments: same amount, account string and period, different rowids.

    `excess_amount` is the total paid beyond the first payment. Copies of a row share its rowid, so
    they are not counted as duplicate payments.
    """
    payment_keys = ("fiscal_year", "accounting_period", *_ACCOUNT_KEY_COLUMNS, "amount")
    duplicate_count = (col("posting_count") - 1).cast("decimal(19,0)")
    return (
        get_served_actuals(ledger)
        .filter((col("amount") > 0) & is_not_blank(col("rowid")))
        .select(*payment_keys, "rowid")
        .distinct()
        .groupBy(*payment_keys)
        .agg(count("*").alias("posting_count"), F.min("rowid").alias("first_rowid"))
        .filter("posting_count > 1")
        .withColumn("excess_amount", (col("amount") * duplicate_count).cast(TOTAL_TYPE))
    )
