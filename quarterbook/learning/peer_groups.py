"""Cluster departments by the account families they post to."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from quarterbook.functions.fiscal import account_family
from quarterbook.operators.cleaning import filter_actuals
from quarterbook.session import materialize, create_empty_df

_RESULT_SCHEMA = "agencynbr string, deptid string, row_count bigint, cluster_id int, squared_distance double"
_MAX_FIT_ATTEMPTS = 5


def find_department_peer_groups(
    ledger: DataFrame, groups: int = 6, min_rows: int = 10
) -> DataFrame:
    """Assign a k-means `cluster_id` to each department with at least `min_rows` actual postings.

    A department's profile is the share of its postings in each family of six-digit accounts.
    `squared_distance` is the squared Euclidean distance from that profile to its cluster centroid.
    """
    departments_df = materialize(
        filter_actuals(ledger)
        .dropna(subset=["agencynbr", "deptid"])
        .filter(col("account").rlike(r"\A[0-9]{6}\z"))
        .groupBy("agencynbr", "deptid", account_family(col("account")).alias("family"))
        .count()
        .groupBy("agencynbr", "deptid")
        # Families have three digits, so this map and the list below have at most 1,000 entries.
        .agg(
            F.sum("count").alias("row_count"),
            map_from_entries(collect_list(struct("family", "count"))).alias("counts"),
        )
        .filter(col("row_count") >= min_rows)
    )
    families_df = departments_df.select(
        explode(map_keys("counts")).alias("family")
    ).distinct()
    families = sorted(row.family for row in families_df.collect())
    if not families:
        return create_empty_df(ledger.sparkSession, _RESULT_SCHEMA)

    shares = transform(
        lit(families),
        lambda family: zeroifnull(try_element_at("counts", family)) / col("row_count"),
    )
    profiles_df = departments_df.withColumn("profile", shares).withColumn(
        "features", array_to_vector(col("profile"))
    )
    clustered_df = _fit_kmeans(profiles_df, groups).transform(profiles_df)
    # One row per cluster, so it is safe to broadcast.
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return clustered_df.join(broadcast(centroids_df), "cluster_id").select(
        "agencynbr",
        "deptid",
        "row_count",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def _fit_kmeans(profiles_df: DataFrame, groups: int) -> KMeansModel:
    """Fit k-means on distinct profiles weighted by frequency, retrying if a cluster is empty."""
    points_df = materialize(
        profiles_df.groupBy("features").agg(count("*").alias("weight"))
    )
    expected_clusters = points_df.limit(groups).count()
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=groups,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=1e-9,
            weightCol="weight",
            predictionCol="cluster_id",
        ).fit(points_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"k-means left a group empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )
