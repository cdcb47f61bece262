"""Audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col

from quarterbook.operators.cleaning import get_served_actuals
from quarterbook.operators.lookup import LookupTable
from quarterbook.operators.running import (
    compute_block_sums,
    line_block,
    join_block_sums,
    running_sum,
)


def monetary_unit_sample(ledger: DataFrame, sample_size: int = 200) -> DataFrame:
    """Draw a deterministic sample of each year's actual postings, weighted by absolute amount.

    `sample_size` sampling points are spaced evenly over the year's cumulative absolute amount, in
    file and line order. `hits` is the number of points that fall within a posting's interval.
    """
    postings = (
        get_served_actuals(ledger)
        .filter("amount != 0")
        .select(
            "source_file",
            "line_no",
            "fiscal_year",
            "amount",
            line_block().alias("line_block"),
        )
    )
    abs_amount = F.abs("amount")
    block_cols = ["source_file", "line_block"]
    join_keys = ["fiscal_year", *block_cols]

    def count_hits(start: Column, end: Column) -> Column:
        first, last = (
            call_function("div", offset * sample_size, col("in_group"))
            for offset in (start, end)
        )
        return (last - first).cast("int")

    # Prune blocks with no sampling point, so at most `sample_size` blocks per year are sorted.
    block_offset = col("before_block")
    sampled_blocks = LookupTable(
        compute_block_sums(
            postings.distinct(), ["fiscal_year"], block_cols, abs_amount
        ).filter(count_hits(block_offset, block_offset + col("in_block")) > 0)
    )
    candidates = sampled_blocks.join_to(postings, join_keys, "semi").distinct()
    return (
        join_block_sums(candidates, sampled_blocks.rows, join_keys)
        .withColumn("so_far", running_sum(abs_amount, ["line_no"]))
        .withColumn("hits", count_hits(col("so_far") - abs_amount, col("so_far")))
        .filter("hits > 0")
        .select("source_file", "line_no", "fiscal_year", "amount", "hits")
    )
