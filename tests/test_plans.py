"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from quarterbook.learning.class_codes import suggest_classes
from quarterbook.learning.unusual import score_postings
from quarterbook.named_queries import all_queries
from quarterbook.operators.cleaning import to_silver
from quarterbook.operators.lookup import lookup
from quarterbook.plans.restore import restore_store
from quarterbook.plans.silver import read_silver
from quarterbook.reports import spending
from quarterbook.sources.archive import load
from quarterbook.sources.ledger_csv import read_ledger_csv
from tests.support import physical_plan

# Limits for single-scan queries: (max shuffles, max scanned columns).
PLAN_BUDGETS = {
    "blanks_to_null": (0, 39),
    "sample_rows": (0, 39),
    "schema_profile": (1, 36),
    "distinct_values": (1, 3),
    "dependency_summary": (2, 14),
    "shared_descriptions": (2, 14),
    "reconcile_raw_to_served": (1, 3),
    "late_postings": (1, 4),
    "scan_size_report": (1, 2),
    "approx_amount_quantiles": (1, 4),
    "first_digit_test": (1, 3),
    "trial_balance": (2, 7),
    "budget_vs_actual": (2, 6),
    "rolling_annual_spend": (2, 6),
    "project_lifetime_spend": (2, 6),
    "fund_period_crosstab": (2, 6),
    "double_postings": (2, 9),
}


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_has_one_pruned_scan_bounded_shuffles_and_no_python_udfs(
    spark, sample_archive, configure, name
):
    configure("spark.sql.debug.maxToStringFields", 100)
    plan = physical_plan(all_queries()[name](spark, sample_archive))
    max_shuffles, max_columns = PLAN_BUDGETS[name]
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) <= max_columns
    assert plan.count("Exchange ") <= max_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["top_accounts_per_agency", "non_integer_values"])
def test_rank_limits_apply_before_shuffle(spark, awkward_archive, name):
    plan = physical_plan(all_queries()[name](spark, awkward_archive))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_cleaning_raw_files_does_not_shuffle_data_rows(spark, awkward_archive):
    raw_dir = restore_store(spark, awkward_archive, raw=True).raw
    plan = physical_plan(to_silver(read_ledger_csv(spark, raw_dir)))
    cleaning_plan, _, block_distribution_plan = plan.partition("MapInArrow")
    assert not re.search("Exchange|Python|Arrow", cleaning_plan)
    assert re.findall(r"Exchange (\w+)", block_distribution_plan) == [
        "RoundRobinPartitioning"
    ]


def test_model_scoring_does_not_explode_rows(spark, awkward_archive):
    ledger_df = load(spark, awkward_archive)
    for scored_df in (score_postings(ledger_df), suggest_classes(ledger_df, 2026)):
        assert "Generate" not in physical_plan(scored_df)


def test_salted_join_evaluates_large_side_at_most_twice(spark, no_broadcasts):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df = spark.range(1000).selectExpr("id % 2 AS id").mapInArrow(count_rows, "id long")
    assert lookup(df, spark.range(2), ["id"]).count() == 1000
    assert rows_processed.value == 2000


def test_large_side_with_underestimated_size_is_not_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    df = spark.range(1).selectExpr("explode(sequence(id, 49999)) AS id")
    joined_df = lookup(df, spark.range(50_000), ["id"])
    assert not re.search("BroadcastHashJoin .* BuildLeft", physical_plan(joined_df))
    assert joined_df.count() == 50_000


def test_silver_reports_use_partition_pruning_and_predicate_pushdown(
    spark, awkward_archive
):
    silver_df = read_silver(
        spark, restore_store(spark, awkward_archive, silver=True).silver
    )
    plan = physical_plan(spending.fund_period_crosstab(silver_df))
    assert re.search(r"PartitionFilters: \[[^\]]*INSET 2020", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ledger,ACTUALS\)", plan)
