"""Estimate a query's scan size from its plan, without executing the query."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from quarterbook.functions.text import is_hidden_name
from quarterbook.sources.footers import with_footer_sizes
from quarterbook.sources.listing import list_folders

_SCAN_NODES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2ScanRelation")


def file_bytes(query: DataFrame) -> int:
    """Return the total file size of all scans after partition pruning. Triggers no Spark job."""
    scans = [
        leaf
        for leaf in _collect_leaves(_collect_plans(query))
        if leaf.nodeName() in _SCAN_NODES
    ]
    return sum(int(str(scan.stats().sizeInBytes())) for scan in scans)


def scan_bytes(query: DataFrame) -> int:
    """Return the size of the Parquet column chunks read after partition and column pruning.

    Includes row groups that predicate pushdown might skip. Falls back to `file_bytes` if the query
    reads any non-Parquet source.
    """
    planner = query.sparkSession._jsparkSession.sessionState().planner()
    plans = _collect_plans(query)
    physical_leaves = _collect_leaves([planner.plan(plan).next() for plan in plans])
    parquet_scans = [
        leaf for leaf in physical_leaves if leaf.nodeName().startswith("Scan parquet")
    ]
    relation_count = sum(
        leaf.nodeName() in _SCAN_NODES for leaf in _collect_leaves(plans)
    )
    if len(parquet_scans) < relation_count:
        return file_bytes(query)
    return sum(_column_bytes(query.sparkSession, scan) for scan in parquet_scans)


def _column_bytes(spark: SparkSession, scan) -> int:
    folders = set()
    partitions = scan.selectedPartitions().filePartitionIterator()
    while partitions.hasNext():
        if (files := partitions.next().files()).hasNext():
            folders.add(f"{files.next().getPath().getParent().toString()}/")
    column_names = list(scan.requiredSchema().fieldNames())
    if not folders or not column_names:
        return 0
    root = os.path.commonprefix(list(folders)).rpartition("/")[0]
    object_keys = [(folder.removeprefix(root).strip("/"),) for folder in folders]
    entries = list_folders(
        spark.createDataFrame(object_keys, "object_key string"), root
    )
    is_hidden = is_hidden_name(substring_index("object_key", "/", -1))
    files = with_footer_sizes(
        entries.filter("is_file AND size_bytes > 0").filter(~is_hidden),
        root,
        column_names,
    )
    listed_bytes, column_bytes = files.agg(
        F.sum("size_bytes"), F.sum("column_bytes")
    ).first()
    # Files outside the listed folders, as in a multi-path table, count at their full size.
    total_bytes = scan.selectedPartitions().totalFileSize()
    return min(total_bytes, column_bytes + max(0, total_bytes - listed_bytes))


def _collect_plans(query: DataFrame) -> list:
    plan = query._jdf.queryExecution().optimizedPlan()
    return [plan, *_seq_to_list(plan.subqueriesAll())]


def _collect_leaves(plans: list) -> list:
    return [leaf for plan in plans for leaf in _seq_to_list(plan.collectLeaves())]


def _seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
