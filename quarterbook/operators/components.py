"""Connected components for graphs of any diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the path
length, and the edge list never grows. Edges always point from a `node` to a smaller `parent`.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, when

from quarterbook.operators.lookup import lookup
from quarterbook.session import materialize

# Maximum Arrow batches per round of path compression, which bounds task memory.
BATCHES_PER_CHUNK = 50


def find_connected_components(df: DataFrame, link_cols: Sequence[str]) -> DataFrame:
    """Group string nodes connected, directly or transitively, by equal values of `link_cols`.

    `df` must have `node` and the link columns; null keys never match. Returns one row per node,
    with the smallest node in its component as `component`.
    """
    df = materialize(df.select("node", *link_cols).distinct())
    # Connecting each key's nodes to the smallest one takes n - 1 edges instead of n^2.
    parents_df = (
        df.groupBy(*link_cols)
        .agg(F.min("node").alias("parent"), count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
    )
    edges_df = lookup(df, parents_df, link_cols).filter(
        F.col("node") != F.col("parent")
    )
    nodes_df = df.select("node").distinct()
    return nodes_df.join(find_component_roots(edges_df), "node", "left").select(
        "node", coalesce("parent", "node").alias("component")
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return one edge from each node to its root, the smallest node in its component.

    Nodes can be of any sortable type. Roots have no outgoing edge.
    """
    edges_df = _compress_paths(edges_df)
    while not _has_converged(edges_df):
        edges_df = _compress_paths(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent."""
    grandparents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    )
    return lookup(edges_df, grandparents_df, ["parent"], "left").select(
        "node", coalesce("above", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    is_min_parent = F.col("parent") == F.col("smallest")
    return lookup(edges_df, min_parents_df, ["node"]).select(
        when(is_min_parent, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("smallest").alias("parent"),
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "role", "name")
    degrees_df = endpoints_df.groupBy("name").agg(
        count("*").alias("edges"), count_if(F.col("role") == "node").alias("parents")
    )
    return degrees_df.filter("parents > 0 AND edges > 1").isEmpty()


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Compress paths within each partition to reduce the number of global iterations."""
    deduped_df = edges_df.select("node", "parent").distinct()
    return materialize(
        deduped_df.mapInArrow(_compress_batch_paths, deduped_df.schema.toNullable())
    )


def _compress_batch_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = pa.chunked_array(
            [batch[col] for col in ("node", "parent") for batch in chunk]
        )
        ids = endpoints.unique().sort()
        roots = find_local_roots(
            len(ids), *pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.record_batch(
            {"node": ids.take(non_roots), "parent": ids.take(roots[non_roots])}
        )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find the smallest node connected to each node in `range(num_nodes)`, in memory."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
