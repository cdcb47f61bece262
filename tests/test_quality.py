from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from quarterbook.quality import queries
from quarterbook.quality.preview import random_rows
from quarterbook.quality.profile import drop_empty_columns, missing_rate_drift
from quarterbook.quality.report import check_quality
from quarterbook.schema import LOADED_SCHEMA, TEXT_COLUMNS
from quarterbook.sources.archive import load
from tests import naive
from tests.support import assert_same_rows, frame, line, read_rows, records


def test_report_returns_cleaned_table_and_sorted_findings(spark):
    rows = [
        line(1, deptid=" ", rcat="\t"),
        line(2, deptid=" 7", posted_total_amt=float("nan")),
    ]
    report = check_quality(frame(spark, rows))
    assert "rcat" not in report.cleaned.columns
    assert_same_rows(report.cleaned.select("line_no", "deptid"), [(1, None), (2, " 7")])
    missing = [
        row.n for row in report.findings.collect() if row.check_name == "missing"
    ]
    assert missing == sorted(missing, reverse=True) and set(missing) == {0, 1, 2}


def test_report_works_on_silver(spark, sample_archive):
    findings = check_quality(load(spark, sample_archive, "silver_ledger")).findings
    assert findings.filter("check_name = 'conflict'").count() == 5


@pytest.mark.parametrize(
    "pair", [("account",), ("account", "acctdescr", "deptid"), "ab"]
)
def test_column_pair_requires_exactly_two_names(spark, pair):
    with pytest.raises(ValueError, match="exactly two names"):
        check_quality(frame(spark, [line()]), [pair])


def test_dependency_details_are_sorted(spark, awkward_archive):
    keys = [
        row[:2] for row in queries.dependency_details(spark, awkward_archive).collect()
    ]
    assert keys == sorted(keys)


def test_drops_only_entirely_empty_columns(spark, archive):
    rows = read_rows(archive)
    expected_columns = [
        name
        for name in LOADED_SCHEMA.names
        if not rows
        or any(row[name] is not None and str(row[name]).strip() for row in rows)
    ]
    result = queries.drop_empty_columns(spark, archive)
    assert result.columns == expected_columns
    assert_same_rows(result, rows)


def test_drop_empty_columns_supports_arbitrary_schemas(spark):
    df = spark.createDataFrame(
        [(float("nan"), " ", 0)], "`a.b` double, `c``d` string, e int"
    )
    assert drop_empty_columns(df).columns == ["e"]


def test_drift_equal_to_tolerance_is_not_flagged(spark):
    def file_rows(name: str, missing: int) -> list[dict]:
        return [
            line(n, source_file=name, deptid=None if n < missing else "1")
            for n in range(10)
        ]

    assert missing_rate_drift(
        frame(spark, file_rows("a", 8) + file_rows("b", 6))
    ).isEmpty()
    assert missing_rate_drift(frame(spark, file_rows("a", 8))).isEmpty()
    assert (
        missing_rate_drift(frame(spark, file_rows("a", 8) + file_rows("b", 5))).count()
        == 2
    )


def test_sample_returns_up_to_five_stored_rows(spark, archive):
    stored = Counter(map(repr, read_rows(archive)))
    sampled = Counter(map(repr, records(queries.sample_rows(spark, archive))))
    assert sampled.total() == min(5, stored.total()) and sampled <= stored


def test_sample_is_not_biased_toward_small_partitions(spark):
    df = spark.range(0, 10, numPartitions=5).union(
        spark.range(10, 100, numPartitions=1)
    )
    sampled = [
        row.id
        for seed in range(0, 400, 10)
        for row in random_rows(df, 10, seed).collect()
    ]
    assert 20 <= sum(row_id < 10 for row_id in sampled) <= 60


def test_cardinality_estimates_are_within_five_percent(spark, archive):
    years = naive.group_by(
        read_rows(archive), lambda row: naive.clean_integer(row["fiscal_year"])
    )
    groups = {year: rows for year, rows in years.items() if naive.is_served_year(year)}
    if groups:
        groups[None] = [row for rows in groups.values() for row in rows]
    result = queries.approx_column_cardinality(spark, archive).collect()
    assert (
        len(result)
        == len({row[:2] for row in result})
        == len(groups) * len(TEXT_COLUMNS)
    )
    for year, column, count, estimate in result:
        values = [row[column] for row in groups[year] if row[column] is not None]
        assert count == len(values)
        assert abs(estimate - len(set(values))) <= (
            max(2, len(set(values)) / 20) if values else 0
        )


def test_quantile_estimates_are_observed_amounts_within_rank_tolerance(spark, archive):
    groups = naive.group_by(
        (
            (naive.clean_integer(row["fiscal_year"]), row["agencynbr"], amount)
            for row in read_rows(archive)
            if (amount := naive.round_to_cents(row["posted_total_amt"])) is not None
            and row["ledger"] == "ACTUALS"
            and naive.is_served_year(naive.clean_integer(row["fiscal_year"]))
        ),
        lambda row: row[:2],
    )
    result = queries.approx_amount_quantiles(spark, archive).collect()
    assert len(result) == len(groups)
    for row in result:
        amounts = sorted(amount for *_, amount in groups[row[:2]])
        n = len(amounts)
        assert row.amount_count == n and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert min_rank - 1 - n / 500 <= quantile * n <= max_rank + 1 + n / 500
