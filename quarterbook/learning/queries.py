"""Named queries that train models on an archive's ledger and report evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.learning import class_codes, forecast, peer_groups, unusual
from quarterbook.notices import report_metrics
from quarterbook.session import materialize
from quarterbook.sources.archive import load


def impute_class_codes(spark: SparkSession, archive: str) -> DataFrame:
    """Predict missing class codes and report accuracy on the labeled rows of 2026."""
    predictions_df = materialize(
        class_codes.suggest_classes(load(spark, archive), test_year=2026)
    )
    report_metrics(
        class_codes.compute_holdout_accuracy(predictions_df),
        "class suggestion accuracy",
    )
    return predictions_df.drop("baseline_class")


def forecast_agency_spend(spark: SparkSession, archive: str) -> DataFrame:
    """Forecast each agency's monthly spending in 2025 from prior years and compare with actuals."""
    forecast_df = materialize(forecast.forecast_year(load(spark, archive), 2025))
    report_metrics(
        forecast.compute_forecast_errors(forecast_df), "spending forecast error"
    )
    return forecast_df


def cluster_departments(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster departments into six peer groups by the account families they post to."""
    return peer_groups.find_department_peer_groups(load(spark, archive), groups=6)


def score_unusual_postings(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each posting's anomaly score and rank within its agency."""
    return unusual.rank_postings(unusual.score_postings(load(spark, archive)))
