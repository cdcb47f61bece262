"""Cluster near-duplicate documents using DartMinHash LSH and exact similarity verification.

Exact duplicates are removed first. Within each LSH bucket, every text is compared with the bucket
leader, which merges most clusters in linear time. Buckets that still span several clusters are then
compared exhaustively in tiles, so no edge is missed. Tiles emit spanning edges, never all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from quarterbook.llm.arrays import (
    GOLDEN_GAMMA,
    random_at,
    to_list_array,
    mix64,
    lengths_to_offsets,
    argsort_within_runs,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    iter_bounded_slices,
)
from quarterbook.llm.darts import compute_dart_signatures
from quarterbook.llm.frames import (
    CHUNK_BYTES,
    first_occurrences,
    document_identity,
    map_groups,
    bloom_prefilter,
    to_valid_utf8,
    with_arrow_columns,
)
from quarterbook.llm.tiles import assign_tiles
from quarterbook.llm.words import Words
from quarterbook.operators.components import find_local_roots, find_component_roots
from quarterbook.operators.lookup import lookup
from quarterbook.operators.picking import top_n_per_key
from quarterbook.session import keeping_only_result, materialize

# Minimum size assigned to a text, which bounds the number of texts in a tile.
_MIN_BYTES = 1024
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match when the count-weighted Jaccard similarity of their shingles is at least
    `threshold`. With the default bands, LSH misses one in 20,000 pairs at exactly 0.8.
    `tile_bytes` is the amount of text on each side of a tile comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    tile_bytes: int = 1 << 20


@keeping_only_result
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a cluster: a connected component of near-duplicate documents.

    Returns `doc_id`, `class_id` (the key of the cluster's first document) and `is_representative`
    (true for that first document).

    Words are lower-cased runs of letters, digits and non-ASCII characters. A text shorter than the
    shingle width forms a single shingle. A text without words only matches identical texts, and
    null is treated as empty. Long texts are not truncated. Null keys sort last, and ties are broken
    by a hash of the text. Rows with the same key and text count as one document and get the same
    result. Other columns are ignored.
    """
    texts = _texts(docs, key, text)
    unique_texts, parents = _cluster_texts(texts, similarity)
    roots = unique_texts.join(parents, "node", "left").select(
        "digest", coalesce("parent", "node").alias("node")
    )
    representatives = lookup(
        roots, unique_texts.select("node", col("document").alias("first")), ["node"]
    )
    return lookup(
        materialize(texts.drop("text")), representatives.drop("node"), ["digest"]
    ).select(
        col("document.key").alias("doc_id"),
        col("first.key").alias("class_id"),
        (col("document") == col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one representative row, unchanged, per `near_duplicate_classes` cluster."""
    representatives = _select_representatives(_texts(docs, key, text), similarity)
    rows = docs.select(
        document_identity(key, text).alias("document"), struct("*").alias("row")
    )
    tiebreaker = to_json(col("row").dropFields(text))
    deduplicated = top_n_per_key(rows, ["document"], [tiebreaker], 1, "copy")
    return deduplicated.join(representatives, "document", "semi").select("row.*")


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts, and the number of them per text."""
    words = Words.of(pc.utf8_lower(texts))
    counts = words.counts()
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes()
    rolling_hash = padded[: starts[-1]]
    for shift in range(1, width):
        rolling_hash = rolling_hash * GOLDEN_GAMMA + padded[shift : starts[-1] + shift]
    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    shingles = mix64(rolling_hash.take(concat_ranges(starts[:-1], counts)))
    text_ids = lengths_to_run_ids(counts)
    shingles = shingles.take(argsort_within_runs(shingles, text_ids))
    runs = run_offsets(text_ids, shingles)
    sizes = np.bincount(text_ids[runs[:-1]], minlength=len(texts))
    return shingles[runs[:-1]], np.diff(runs), sizes


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    clean_text = coalesce(to_valid_utf8(text), lit(""))
    digest = unhex(sha2(clean_text, 256))
    return docs.select(
        document_identity(key, text).alias("document"),
        digest.alias("digest"),
        clean_text.alias("text"),
    )


@keeping_only_result
def _select_representatives(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    unique_texts, parents = _cluster_texts(texts, similarity)
    return unique_texts.join(parents, "node", "anti").select("document")


def _cluster_texts(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts as numbered nodes, and the smallest node connected to each."""
    unique_texts = first_occurrences(
        _compute_signatures(texts, similarity), ["digest"], ["document"]
    )
    entries = unique_texts.select("node", "size", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    members = materialize(lookup(entries, buckets.filter("nodes > 1"), ["bucket"]))

    candidates = materialize(
        unique_texts.join(members.select("node").distinct(), "node").select(
            "document", "node"
        )
    )
    candidate_docs = lookup(
        bloom_prefilter(texts, candidates, "document"), candidates, ["document"]
    )
    node_texts = materialize(candidate_docs.select("node", "text").distinct())

    is_leader = col("node") == col("leader")
    leader_entries = members.select(
        col("leader").alias("bucket"),
        "node",
        "size",
        (~is_leader).alias("is_probe"),
        is_leader.alias("is_member"),
    )
    parents = find_component_roots(
        _compare_candidates(leader_entries, node_texts, similarity)
    )
    non_leaders = members.filter(~is_leader & (col("nodes") > 2))
    extra_edges = _compare_candidates(
        _find_unresolved_buckets(non_leaders, parents), node_texts, similarity
    )
    return unique_texts, find_component_roots(parents.union(extra_edges))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands = similarity.bands
    rows = similarity.rows_per_band

    def compute_band_keys(batch: pa.Array) -> list:
        signatures = compute_dart_signatures(
            *count_shingles(batch, similarity.shingle_words), bands * rows
        )
        keys = signatures.reshape(len(batch), bands, rows).sum(axis=2).view(np.int64)
        has_words = signatures.any(axis=1)
        return [
            to_list_array(
                lengths_to_offsets(bands * has_words), keys[has_words].ravel()
            )
        ]

    with_bands = with_arrow_columns(
        texts, [col("text")], compute_band_keys, "bands array<long>"
    )
    size = greatest(octet_length("text"), lit(_MIN_BYTES))
    return with_bands.select("document", "digest", "bands", size.alias("size"))


def _find_unresolved_buckets(members: DataFrame, parents: DataFrame) -> DataFrame:
    """Find buckets that span several clusters, marking nodes outside the largest one as probes.

    Buckets are rekeyed by a hash of their members, so identical buckets are compared only once.
    """
    labelled = materialize(
        members.join(parents, "node", "left").select(
            "bucket", "node", "size", coalesce("parent", "node").alias("root")
        )
    )
    bucket_stats = (
        labelled.groupBy("bucket", "root")
        .agg(count("*").alias("nodes"), bit_xor(xxhash64("node")).alias("name"))
        .groupBy("bucket")
        .agg(
            max_by("root", "nodes").alias("largest"),
            bit_xor("name").alias("name"),
            count("*").alias("classes"),
        )
    )
    return lookup(labelled, bucket_stats.filter("classes > 1"), ["bucket"]).select(
        col("name").alias("bucket"),
        "node",
        "size",
        (col("root") != col("largest")).alias("is_probe"),
        lit(True).alias("is_member"),
    )


def _compare_candidates(
    entries: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting each probe to the similar members of its bucket."""

    def compare_tiles(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(tiles["tile"].to_numpy())
        for chunk in iter_bounded_slices(
            np.diff(lengths_to_offsets(tiles["size"].to_numpy())[offsets]), CHUNK_BYTES
        ):
            yield _find_spanning_edges(
                tiles[offsets[chunk.start] : offsets[chunk.stop]], similarity
            )

    tiled = assign_tiles(entries.distinct(), similarity.tile_bytes, col("size"))
    return map_groups(
        tiled.join(node_texts, "node"), "tile", compare_tiles, "node long, parent long"
    )


def _find_spanning_edges(
    tiles: pa.Table, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingles, counts, sizes = count_shingles(
        tiles["text"].combine_chunks(), similarity.shingle_words
    )
    # Hashing each occurrence of a shingle separately reduces weighted Jaccard to set Jaccard.
    occurrences = random_at(np.repeat(shingles, counts), concat_ranges(0, counts))
    offsets = lengths_to_offsets(counts)[lengths_to_offsets(sizes)]
    is_probe = tiles["is_probe"].to_numpy()
    is_member = tiles["is_member"].to_numpy()
    roots = np.arange(len(tiles))
    bounds = run_offsets(tiles["tile"].to_numpy())
    for start, stop in zip(bounds, bounds[1:]):
        weights = np.diff(offsets[start : stop + 1])
        probes = np.flatnonzero(is_probe[start:stop])
        members = np.flatnonzero(is_member[start:stop])
        overlaps = _count_overlaps(
            occurrences[offsets[start] : offsets[stop]], weights, probes, members
        )
        jaccard = overlaps / (weights[probes, None] + weights[members] - overlaps)
        probe_idx, member_idx = np.nonzero(jaccard >= similarity.threshold)
        roots[start:stop] = start + find_local_roots(
            stop - start, probes[probe_idx], members[member_idx]
        )
    nodes = tiles["node"].to_numpy()
    edges = np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
    return pa.record_batch({"node": edges.max(axis=0), "parent": edges.min(axis=0)})


def _count_overlaps(
    elements: np.ndarray, sizes: np.ndarray, probes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Count the elements each probe shares with every other member, using incidence matrices."""
    order = np.argsort(elements)
    doc_freqs = np.diff(run_offsets(elements[order]))
    set_ids = lengths_to_run_ids(sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    overlaps = np.zeros((len(probes), len(members)))
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        batch = doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        incidence = np.zeros((len(sizes), len(batch)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(batch)]],
            lengths_to_run_ids(batch),
        ] = 1
        overlaps += incidence[probes] @ incidence[members].T
    return overlaps
