"""Approximate nearest neighbour search using windows along several shifted Hilbert curves.

Spark range-partitions the rows along each curve. A query's candidates are the rows within a window
of it on any curve, reranked by exact distance. The required window size depends on the data, so it
is calibrated: a sample of queries is answered by brute force, and the window is set just wide
enough to reach the target recall on that sample.

Duplicate vectors are grouped first. Ties go to the smaller key, so only the first k + 1 of a group
can appear in any top-k result. Only those rows are indexed, so no group can fill a window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    percentile,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from quarterbook.llm.arrays import concat_ranges, run_offsets
from quarterbook.llm.frames import map_groups, broadcast_with_classes
from quarterbook.llm.hilbert import Curves
from quarterbook.llm.tiles import assign_tiles
from quarterbook.operators.lookup import lookup
from quarterbook.operators.picking import top_n_per_key
from quarterbook.session import keeping_only_result, materialize

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_BATCH = 1 << 20
# `monotonically_increasing_id` stores the row number in this many low bits.
_ROW_BITS = 33


@keeping_only_result
def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    *,
    k: int = 10,
    recall: float = 0.95,
    curves: int = 16,
    axes: int = 16,
    sample_rows: int = 512,
    page_rows: int = 2048,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each `is_query` row, excluding the row itself.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact Euclidean distance as `score`. Ties
    go to the smaller integer key. The grids are scaled on at most `sample_rows` rows, and the
    window is calibrated to reach `recall` on at most `sample_rows` queries. Every vector is
    indexed, and a query with at least `k` duplicates gets an exact result.

    Rows are excluded if the key is null, or if the vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate keys are reduced to their
    smallest vector. Other columns are ignored, and the result is empty if there are no queries.
    """
    vectors, exact_matches = _resolve_duplicates(
        _select_valid_vectors(df, is_query, key, vector), k
    )
    queries = _sample(vectors.filter("is_query"), sample_rows)
    if not len(queries):
        return _rank_top_k(exact_matches, k)
    grids = Curves.around(_to_matrix(_sample(vectors, sample_rows)), curves, axes, seed)
    positions = _compute_curve_positions(vectors, grids)
    window = max(
        k,
        _calibrate_window(recall, _brute_force_search(vectors, queries, k), positions),
    )
    return _rank_top_k(
        _search(vectors, positions, window, page_rows, k)
        .distinct()
        .union(exact_matches),
        k,
    )


def _select_valid_vectors(
    df: DataFrame, is_query: Column, key: str, vector: str
) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    vectors = materialize(
        df.select(col(key).cast("long"), col(vector), is_query.eqNullSafe(True))
        .toDF("node", "vector", "is_query")
        .filter(isnotnull("node") & is_finite & is_nonzero)
        .groupBy("node")
        .agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    )
    dimension = vectors.agg(mode(size("vector"), deterministic=True)).first()[0]
    return vectors.filter(size("vector") == lit(dimension))


def _resolve_duplicates(vectors: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows to index, and the neighbours of queries with at least `k` duplicates."""
    groups = materialize(
        top_n_per_key(vectors, ["vector"], ["node"], k + 1, "copy")
        .groupBy("vector")
        .agg(collect_list(struct("node", "is_query")).alias("firsts"))
    )
    has_k_duplicates = size("firsts") > k
    exact_matches = lookup(
        vectors.filter("is_query"), groups.filter(has_k_duplicates), ["vector"]
    ).select(
        col("node").alias("query_id"),
        explode("firsts.node").alias("vec_id"),
        lit(0.0).alias("score"),
    )
    indexed = groups.select("*", inline("firsts")).select(
        "node", "vector", (col("is_query") & ~has_k_duplicates).alias("is_query")
    )
    return indexed, exact_matches.filter("query_id != vec_id")


def _sample(vectors: DataFrame, limit: int) -> pa.Table:
    return vectors.orderBy(xxhash64("node"), "node").limit(limit).toArrow()


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten()
    return values.cast(pa.float64()).to_numpy().reshape(len(table), -1)


def _compute_curve_positions(vectors: DataFrame, grids: Curves) -> DataFrame:
    """Compute each row's `position` along each `curve`, breaking Hilbert key ties by `node`."""
    grids_bc = broadcast_with_classes(vectors.sparkSession, grids)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(pa.table(batch))
            for curve in range(len(grids_bc.value.shifts)):
                yield (
                    batch.select(["node", "is_query"])
                    .append_column(
                        "curve", pa.repeat(pa.scalar(curve, pa.int32()), len(batch))
                    )
                    .append_column("key", grids_bc.value.keys(matrix, curve))
                )

    keyed = vectors.mapInArrow(
        compute_keys, "node long, is_query boolean, curve int, key binary"
    )
    numbered = materialize(
        keyed.orderBy("curve", "key", "node")
        .withColumn("serial", monotonically_increasing_id())
        .drop("key")
    ).withColumn("range", shiftright("serial", _ROW_BITS))
    partition_stats = numbered.groupBy("curve", "range").agg(
        count("*").alias("rows"), F.min("serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("curve").orderBy("range")
    ) - col("rows")
    offsets = partition_stats.select(
        "curve", "range", (preceding_rows - col("first")).alias("shift")
    )
    return lookup(numbered, offsets, ["curve", "range"]).select(
        "node", "is_query", "curve", (col("serial") + col("shift")).alias("position")
    )


def _brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    queries_bc = broadcast_with_classes(
        vectors.sparkSession, queries.select(["node", "vector"])
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(queries_bc.value, pa.table(batch), k)

    return _rank_top_k(vectors.mapInArrow(search_partition, _NEIGHBOUR_SCHEMA), k)


def _calibrate_window(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the window that covers a `recall` fraction of true neighbours on their best curve."""
    endpoints = ground_truth.select("query_id", "vec_id").withColumn(
        "node", explode(array("query_id", "vec_id"))
    )
    gaps = (
        positions.join(broadcast(endpoints), "node")
        .groupBy("query_id", "vec_id", "curve")
        .agg((F.max("position") - F.min("position")).alias("gap"))
        .groupBy("query_id", "vec_id")
        .agg(F.min("gap").alias("gap"))
    )
    return gaps.agg(ceil(percentile("gap", recall))).first()[0] or 0


def _search(
    vectors: DataFrame, positions: DataFrame, window: int, page_rows: int, k: int
) -> DataFrame:
    """Split the curves into pages, route each query to those its window overlaps, and rerank."""

    def rerank(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = run_offsets(tiles["tile"].to_numpy())
        for tile in (tiles[start:stop] for start, stop in zip(bounds, bounds[1:])):
            yield from _find_nearest(
                tile.filter(tile["is_probe"]), tile.filter(tile["is_member"]), k, window
            )

    def get_page(offset: int) -> Column:
        return floor(
            least(greatest(col("position") + offset, lit(0)), max_position) / page_rows
        )

    max_position = lit(vectors.count() - 1)
    pages = explode(sequence(get_page(-window), get_page(window)))
    probes = positions.filter("is_query").withColumn("page", pages)
    members = positions.withColumns({"is_query": lit(False), "page": get_page(0)})
    entries = probes.unionByName(members).select(
        struct("curve", "page").alias("bucket"),
        "node",
        "position",
        col("is_query").alias("is_probe"),
        (~col("is_query")).alias("is_member"),
    )
    tiled = assign_tiles(entries, page_rows).join(vectors.drop("is_query"), "node")
    return map_groups(tiled, "tile", rerank, _NEIGHBOUR_SCHEMA)


def _find_nearest(
    queries: pa.Table, candidates: pa.Table, k: int, window: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest candidates, optionally within `window` positions of it."""
    if not len(candidates):
        return
    ids = candidates["node"].to_numpy()
    points = _to_matrix(candidates)
    batch_size = max(1, _VALUES_PER_BATCH // len(candidates))
    for batch in (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ):
        query_ids, query_points = batch["node"].to_numpy(), _to_matrix(batch)
        mask = query_ids[:, None] != ids
        if window is not None:
            mask &= (
                np.abs(np.subtract.outer(batch["position"], candidates["position"]))
                <= window
            )
        query_idx, point_idx = _find_top_k_candidates(query_points, points, mask, k)
        chunks = np.array_split(
            np.arange(len(point_idx)),
            1 + point_idx.size * points[0].size // _VALUES_PER_BATCH,
        )
        scores = np.concatenate(
            [
                np.linalg.norm(
                    query_points[query_idx[chunk]] - points[point_idx[chunk]], axis=1
                )
                for chunk in chunks
            ]
        )
        top_k = np.lexsort((ids[point_idx], scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": ids[point_idx[top_k]],
                "score": scores[top_k],
            }
        )


def _find_top_k_candidates(
    query_points: np.ndarray, points: np.ndarray, mask: np.ndarray, k: int
) -> tuple:
    """Return the pairs in `mask` that may be in the top `k`, allowing for matmul rounding error."""
    sq_norms = np.add.outer(
        np.square(query_points).sum(axis=1), np.square(points).sum(axis=1)
    )
    sq_dists = sq_norms - 2 * query_points @ points.T
    tolerance = sq_norms * (points.shape[1] + 4) * 2.0**-50
    kth = min(k, len(points)) - 1
    upper_bound = np.partition(np.where(mask, sq_dists + tolerance, np.inf), kth)[
        :, [kth]
    ]
    return np.nonzero(mask & ~(sq_dists - tolerance > upper_bound))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_key(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")
