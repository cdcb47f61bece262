import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from quarterbook.learning import queries, unusual
from quarterbook.learning.class_codes import compute_holdout_accuracy, suggest_classes
from quarterbook.learning.forecast import compute_forecast_errors, forecast_year
from quarterbook.learning.peer_groups import find_department_peer_groups
from quarterbook.learning.unusual import rank_postings, score_postings
from quarterbook.sources.archive import load
from tests import naive
from tests.support import assert_same_rows, frame, line, measured, read_rows, records


def role(row: dict) -> str | None:
    year = naive.clean_integer(row["fiscal_year"])
    if not (row["class_fld"] or "").strip() or row["class_fld"] == "N/A":
        return "impute"
    return "test" if year == 2026 else "train" if year in range(2020, 2026) else None


def group_lines_by_role(archive: str) -> dict:
    deduplicated = {
        (row["source_file"], row["line_no"]): row for row in read_rows(archive)
    }
    return naive.group_by(deduplicated.values(), role)


def test_predicts_training_class_for_all_unlabeled_and_test_rows(spark, archive):
    splits = group_lines_by_role(archive)
    result_df = queries.impute_class_codes(spark, archive)
    expected = [
        row | {"row_role": role(row)} for row in splits["impute"] + splits["test"]
    ]
    assert_same_rows(result_df.drop("predicted_class", "confidence"), expected)
    training_classes = {row["class_fld"] for row in splits["train"]}
    for row in result_df.collect():
        assert row.predicted_class in training_classes and 0 < row.confidence < 1


def test_classifier_beats_per_fund_majority_class_baseline(spark, sample_archive):
    splits = group_lines_by_role(sample_archive)
    majority_class_by_fund = {}
    for fund, rows in naive.group_by(
        splits["train"], lambda row: row["fund_code"]
    ).items():
        class_counts = Counter(row["class_fld"] for row in rows)
        majority_class_by_fund[fund] = max(sorted(class_counts), key=class_counts.get)
    baseline = np.mean(
        [
            majority_class_by_fund.get(row["fund_code"]) == row["class_fld"]
            for row in splits["test"]
        ]
    )

    metrics = compute_holdout_accuracy(
        suggest_classes(load(spark, sample_archive), 2026)
    ).first()
    assert metrics.baseline_accuracy == pytest.approx(baseline)
    assert metrics.accuracy > baseline + 0.1


def test_holdout_rows_are_excluded_from_training(spark):
    holdout_rows = [line(n, fiscal_year="2026", class_fld="NEW") for n in range(1, 9)]
    assert suggest_classes(frame(spark, holdout_rows), 2026).isEmpty()
    training_row = line(
        9, class_fld="OLD", agencynbr="other", fund_code="other", account="other"
    )
    predictions_df = suggest_classes(frame(spark, [*holdout_rows, training_row]), 2026)
    assert [row.predicted_class for row in predictions_df.collect()] == ["OLD"] * 8


def test_forecast_includes_matching_actuals(spark, archive):
    def get_period_key(row: dict) -> tuple:
        year_and_period = (
            naive.clean_integer(row[name])
            for name in ("fiscal_year", "accounting_period")
        )
        return row["agencynbr"], *year_and_period

    actuals = naive.group_by(
        (row for row in read_rows(archive) if row["ledger"] == "ACTUALS"),
        get_period_key,
    )
    agencies = {
        a for a, year, p in actuals if year in range(2020, 2025) and p in range(1, 13)
    }
    expected = [
        (
            agency,
            period,
            *(naive.total(actuals[agency, year, period]) for year in (2025, 2024)),
        )
        for agency in agencies - {None}
        for period in range(1, 13)
    ]
    result_df = queries.forecast_agency_spend(spark, archive)
    assert_same_rows(result_df.drop("forecast_amount"), expected)
    assert np.isfinite([row.forecast_amount for row in result_df.collect()]).all()


@pytest.mark.parametrize("year", [2024, 2025])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_archive, year):
    errors = compute_forecast_errors(
        forecast_year(load(spark, sample_archive), year)
    ).first()
    assert errors.forecast_error < errors.baseline_error


def test_forecast_uses_earliest_years_of_history(spark):
    early_rows = [
        line(fiscal_year=year, accounting_period=str(p))
        for year in ("2020", "2021")
        for p in range(1, 13)
    ]
    assert all(
        0 < row.forecast_amount < 10
        for row in forecast_year(frame(spark, early_rows), 2025).collect()
    )


def test_classifier_and_forecast_save_model_and_baseline_metrics(
    spark, sample_archive, stored_report
):
    queries.impute_class_codes(spark, sample_archive)
    queries.forecast_agency_spend(spark, sample_archive)
    (class_metrics,), (forecast_metrics,) = (
        stored_report(name).collect() for name in ("class_*", "spending_*")
    )
    assert class_metrics.accuracy > class_metrics.baseline_accuracy
    assert forecast_metrics.forecast_error < forecast_metrics.baseline_error


def test_predictions_are_unchanged_when_model_is_not_broadcast(
    spark, awkward_archive, configure
):
    expected = records(suggest_classes(load(spark, awkward_archive), 2026))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(suggest_classes(load(spark, awkward_archive), 2026), expected)


def test_forecast_has_no_future_data_leakage(spark, sample_archive):
    ledger_df = load(spark, sample_archive)
    history_df = ledger_df.filter(~col("fiscal_year").rlike("202[5-9]"))
    assert_same_rows(
        forecast_year(ledger_df, 2025).drop("actual_amount"),
        forecast_year(history_df, 2025),
    )


def test_department_clusters_are_compact_and_converged(spark, sample_archive):
    valid_rows = (
        row
        for row in read_rows(sample_archive)
        if row["ledger"] == "ACTUALS" and re.fullmatch("[0-9]{6}", row["account"] or "")
    )
    departments = naive.group_by(
        valid_rows, lambda row: (row["agencynbr"], row["deptid"])
    )
    row_counts = {
        key: len(rows)
        for key, rows in departments.items()
        if None not in key and rows[9:]
    }
    result = queries.cluster_departments(spark, sample_archive).collect()
    assert sorted((row[:2], row.row_count) for row in result) == sorted(
        row_counts.items()
    )

    account_prefixes = [
        [int(row["account"][:3]) for row in departments[dept[:2]]] for dept in result
    ]
    profiles = np.array(
        [
            np.bincount(prefixes, minlength=1000) / len(prefixes)
            for prefixes in account_prefixes
        ]
    )
    cluster_ids = np.array([row.cluster_id for row in result])
    assert set(cluster_ids) == set(range(6))
    centroids = np.array([profiles[cluster_ids == i].mean(axis=0) for i in range(6)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), cluster_ids]
    assert [row.squared_distance for row in result] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert (
        assigned_distances.sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 6])
def test_distinct_profiles_get_separate_clusters_up_to_k(spark, kinds):
    accounts = [f"{100 + i}000" for i in range(kinds)]
    accounts += accounts[:1] * 100
    rows = [
        line(deptid=str(n), account=account) for n, account in enumerate(accounts)
    ] * 10
    result = find_department_peer_groups(frame(spark, rows)).collect()
    assert len({row.cluster_id for row in result}) == kinds
    assert [row.squared_distance for row in result] == pytest.approx(
        [0] * len(accounts)
    )


def test_anomaly_scores_are_computed_per_agency(spark):
    normal_rows = [
        line(n, accounting_period=str(1 + n % 3), posted_total_amt=40.0 + n)
        for n in range(50)
    ]
    null_agency_rows = [
        line(n, agencynbr=None, posted_total_amt=9e6) for n in range(50, 100)
    ]
    anomalies = [
        line(100, posted_total_amt=9e6),
        line(101, posted_total_amt=50.0, account="999999"),
        line(102, posted_total_amt=50.0, accounting_period="998"),
    ]
    scored_df = score_postings(
        frame(spark, normal_rows + null_agency_rows + anomalies + anomalies)
    )
    assert scored_df.count() == 103
    assert scored_df.filter("agencynbr IS NULL AND score > 0").isEmpty()
    top_rows = records(
        rank_postings(scored_df).filter("agencynbr IS NOT NULL AND agency_rank <= 3")
    )
    top_score_cols = {100: "amount_score", 101: "code_score", 102: "timing_score"}
    assert {
        row["line_no"]: max(top_score_cols.values(), key=row.get) for row in top_rows
    } == top_score_cols


def test_postings_are_ranked_by_score_within_each_agency(spark, archive, monkeypatch):
    monkeypatch.setattr(unusual, "_ROWS_PER_LOT", 5)
    result = queries.score_unusual_postings(spark, archive).collect()
    line_keys = {(row["source_file"], row["line_no"]) for row in read_rows(archive)}
    assert sorted(row[:2] for row in result) == sorted(line_keys)
    for rows in naive.group_by(result, lambda row: row.agencynbr).values():
        ranks, scores = zip(*sorted((row.agency_rank, row.score) for row in rows))
        assert ranks == tuple(range(1, len(rows) + 1))
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def test_only_high_cardinality_feature_lookup_shuffles_postings(spark, configure):
    lines = [
        line(n, deptid=str(n % 2500), account=str(n % 7 // 6)) for n in range(6000)
    ]
    ledger_df = frame(spark, lines)
    expected = records(score_postings(ledger_df))
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    with measured(spark) as metrics:
        ranked_df = rank_postings(score_postings(ledger_df))
        records(ranked_df)
    # Expect three full shuffles: deduplication, the department lookup and ranking.
    assert sum(row_count >= len(lines) for row_count, _ in metrics.shuffles) == 3
    assert_same_rows(ranked_df.drop("agency_rank"), expected)
