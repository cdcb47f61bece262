"""Entity resolution for codes and catalog resources."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    max_by,
    nullif,
    struct,
    substring_index,
)

from quarterbook.functions.rows import row_count
from quarterbook.functions.text import normalize_alphanumeric
from quarterbook.operators.components import find_connected_components
from quarterbook.operators.lookup import lookup
from quarterbook.operators.reshape import stack_pairs
from quarterbook.session import materialize
from quarterbook.sources.catalog import csv_entries

ORGANIZATION_PAIRS = (("agencynbr", "agencyname"), ("deptid", "deptdescr"))


def find_code_clusters(
    ledger: DataFrame, column_pairs: Iterable[Sequence[str]] = ORGANIZATION_PAIRS
) -> DataFrame:
    """Cluster numeric codes that are connected through renames and renumberings.

    Two codes are linked if they ever shared a description, comparing only alphanumeric characters.
    Returns each code with its cluster's smallest code as `cluster_code`, and the `cluster_size`.
    """
    code_names = (
        stack_pairs(ledger, column_pairs)
        .distinct()
        .filter(col("code").rlike(r"\A[0-9]+\z"))
        .select(
            concat_ws(":", "code_column", "code").alias("node"),
            "code_column",
            nullif(normalize_alphanumeric(col("description")), lit("")).alias("name"),
        )
    )
    components = materialize(
        find_connected_components(code_names, ["code_column", "name"])
    )
    cluster_sizes = components.groupBy("component").agg(row_count("cluster_size"))
    return lookup(components, cluster_sizes, ["component"]).select(
        substring_index("node", ":", 1).alias("code_column"),
        substring_index("node", ":", -1).alias("code"),
        substring_index("component", ":", -1).alias("cluster_code"),
        "cluster_size",
    )


def build_resource_lineage(responses: DataFrame) -> DataFrame:
    """Group resource ids that refer to the same file and identify the current one.

    Two ids are linked if they ever shared a name or URL. `lineage_id` is the smallest id in the
    group, and `current_id` is the most recently listed.
    """
    match_cols = ["resource_name", "url"]
    observations = materialize(
        csv_entries(responses)
        .groupBy(col("resource_id").alias("node"), *match_cols)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    components = find_connected_components(
        observations.unpivot("node", match_cols, "kind", "label"), ["kind", "label"]
    )
    resources = materialize(
        observations.groupBy("node")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(components, "node")
        .withColumnsRenamed({"node": "resource_id", "component": "lineage_id"})
    )
    lineages = resources.groupBy("lineage_id").agg(
        row_count("lineage_size"),
        max_by("resource_id", struct("last_seen", "resource_id")).alias("current_id"),
    )
    return lookup(resources, lineages, ["lineage_id"]).select(
        *resources.columns, "lineage_size", "current_id"
    )
