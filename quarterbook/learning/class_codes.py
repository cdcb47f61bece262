"""Impute missing class codes.

The model is a frequency table holding the most frequent class in each of several contexts, ranging
from specific ones, such as fund and account family, to the whole ledger. Each row takes the
prediction from its highest-confidence context.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    sqrt,
    when,
)

from quarterbook.functions.fiscal import account_family, is_queryable_year
from quarterbook.functions.rows import fingerprint, row_count
from quarterbook.functions.text import is_blank
from quarterbook.operators.cleaning import clean_year_and_period
from quarterbook.operators.lookup import LookupTable
from quarterbook.operators.picking import most_frequent

BASELINE_CONTEXT = ("fund_code",)
CONTEXTS = (
    ("fund_code", "account"),
    ("fund_code", "family"),
    ("agencynbr", "deptid", "family"),
    ("agencynbr", "deptid"),
    ("agencynbr", "family"),
    BASELINE_CONTEXT,
    (),
)

# Z-score of the Wilson lower bound: how many standard errors to discount an observed proportion by.
_WILSON_Z = 1.0


def suggest_classes(ledger: DataFrame, test_year: int) -> DataFrame:
    """Train on labeled rows from the queryable years before `test_year` and predict class codes.

    `row_role` is `impute` for unlabeled lines and `test` for labeled lines in `test_year`. Each
    row has `predicted_class`, its `confidence`, and `baseline_class`, the most frequent class for
    the line's fund. The result is empty if there is no training data.
    """
    year = col("fiscal_year")
    label = col("class_fld")
    role = (
        when(is_blank(label) | (label == "N/A"), "impute")
        .when(year == test_year, "test")
        .when(is_queryable_year(year) & (year < test_year), "train")
    )
    line_columns = ("source_file", "line_no", "row_role", "class_fld")
    features_df = (
        clean_year_and_period(ledger)
        .withColumn("row_role", role)
        .select(*line_columns, "agencynbr", "fund_code", "deptid", "account")
        .withColumn("family", account_family(col("account")))
    )
    context_keys = {
        f"context{seed}": fingerprint(columns, seed)
        for seed, columns in enumerate(CONTEXTS)
    }
    train_df = features_df.filter("row_role = 'train'").distinct()
    model = LookupTable(
        _fit_class_model(
            train_df.withColumn("context", explode(array(*context_keys.values())))
        )
    )

    joined_df = model.join_each(
        features_df.filter("row_role != 'train'").distinct(), "context", context_keys
    )
    confidence = greatest(*(col(name).confidence for name in context_keys))
    # Break confidence ties by the order of `CONTEXTS`.
    top_predictions = (
        when(col(name).confidence == confidence, col(name).suggestion)
        for name in context_keys
    )
    return joined_df.filter(confidence.isNotNull()).select(
        *line_columns,
        coalesce(*top_predictions).alias("predicted_class"),
        confidence.alias("confidence"),
        col(f"context{CONTEXTS.index(BASELINE_CONTEXT)}").suggestion.alias(
            "baseline_class"
        ),
    )


def compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the `test_rows` count, model `accuracy` and `baseline_accuracy`."""

    def compute_accuracy(prediction_column: str) -> Column:
        return avg(col(prediction_column).eqNullSafe(col("class_fld")).cast("int"))

    return predictions_df.filter("row_role = 'test'").agg(
        row_count("test_rows"),
        compute_accuracy("predicted_class").alias("accuracy"),
        compute_accuracy("baseline_class").alias("baseline_accuracy"),
    )


def _fit_class_model(train_df: DataFrame) -> DataFrame:
    return (
        train_df.groupBy("context", "class_fld")
        .count()
        .groupBy("context")
        .agg(
            most_frequent("class_fld", "count").alias("suggestion"),
            _wilson_lower_bound(F.max("count"), F.sum("count")).alias("confidence"),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson score lower bound, which ranks 90 of 100 above 2 of 2."""
    margin = _WILSON_Z * sqrt(successes * (1 - successes / trials) + _WILSON_Z**2 / 4)
    return (successes + _WILSON_Z**2 / 2 - margin) / (trials + _WILSON_Z**2)
