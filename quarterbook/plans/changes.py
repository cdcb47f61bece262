"""Detect changes to ingest by comparing the catalog with the stored state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from quarterbook.sources.catalog import listed_resources, with_response_status

CHANGE_STATUSES = ("new", "updated", "unchanged")


def lookup_state(resources: DataFrame, state: DataFrame) -> DataFrame:
    """Add each resource's state record as the struct `stored`, or null if it was never landed."""
    state_records = state.select("resource_id", struct(*state.columns).alias("stored"))
    return resources.join(state_records, "resource_id", "left")


def classify_changes(resources: DataFrame, state: DataFrame) -> DataFrame:
    """Add `change_status`: `new`, `updated` or `unchanged`.

    `last_modified` is compared as a string and never parsed. It moves backwards when a publisher
    rolls back to an older file, which also counts as a change.
    """
    status = (
        when(col("stored.resource_id").isNull(), "new")
        .when(col("last_modified").eqNullSafe(col("stored.last_modified")), "unchanged")
        .otherwise("updated")
    )
    return (
        lookup_state(resources, state)
        .withColumn("change_status", status)
        .drop("stored")
    )


def change_counts() -> list[Column]:
    """Return aggregate expressions for the count of each change status and `total_count`."""
    status = col("change_status")
    counts = [
        count_if(status == name).alias(f"{name}_count") for name in CHANGE_STATUSES
    ]
    return [*counts, count(status).alias("total_count")]


def summarize_changes(responses: DataFrame, state: DataFrame) -> DataFrame:
    """Return the response status and change counts for each dataset."""
    changes = classify_changes(listed_resources(responses), state)
    counts = changes.groupBy("dataset_id").agg(*change_counts())
    datasets = with_response_status(responses).select("dataset_id", "response_status")
    return datasets.join(counts, "dataset_id", "left").fillna(0)
