"""DartMinHash (Christiani, 2020): signatures for estimating weighted Jaccard similarity.

For each element, a Poisson process seeded by its hash generates points ("darts") in the weight-rank
plane. A dart hits a weighted set if it falls below the element's weight. Each dart is hashed to one
signature coordinate, which keeps the dart with the lowest rank. Only the first k ln k + 2k darts
are needed for k coordinates, which avoids O(elements * coordinates) work.
"""

import math

import numpy as np

from quarterbook.llm.arrays import (
    random_at,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    iter_bounded_slices,
    uniform,
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
_AREAS_PER_BATCH = 1 << 15


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of dart fingerprints per set in the flattened input. Empty sets get zeros."""
    starts = lengths_to_offsets(sizes)[:-1]
    total_weights = np.bincount(lengths_to_run_ids(sizes), weights, len(sizes))
    signatures = np.zeros((len(sizes), num_hashes), np.uint64)
    min_ranks = np.full(signatures.shape, np.inf)
    pending = np.flatnonzero(sizes)
    num_darts = math.ceil(num_hashes * (math.log(num_hashes) + 2))
    while len(pending):
        for batch_slice in iter_bounded_slices(
            sizes[pending] + num_darts, _AREAS_PER_BATCH
        ):
            batch = pending[batch_slice]
            set_ids = np.repeat(batch, sizes[batch])
            members = concat_ranges(starts[batch], sizes[batch])
            hit_indices, ranks, darts = _generate_darts(
                elements[members], weights[members], num_darts / total_weights[set_ids]
            )
            flat_indices = set_ids.take(hit_indices) * num_hashes + (
                (darts >> 32) * num_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks.ravel(), flat_indices, ranks)
            min_indices = np.flatnonzero(ranks == min_ranks.take(flat_indices))
            signatures.put(flat_indices[min_indices], darts[min_indices])
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        num_darts = 2 * num_darts
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and fingerprint of each dart within the weight and rank limits.

    Region n covers weights from 2^n - 1 to 2^(n+1) - 1 and is split into unit areas along the rank
    axis. Each area contains one dart on average, and its darts are the same for every set.
    """
    region_counts = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_indices = lengths_to_run_ids(region_counts)
    regions = concat_ranges(0, region_counts)
    widths = np.exp2(regions)
    weight_bounds = (weights.take(element_indices) + 1) / widths - 1
    rank_bounds = rank_limits.take(element_indices) * widths

    area_counts = np.ceil(rank_bounds).astype(np.int64)
    region_indices = lengths_to_run_ids(area_counts)
    rank_offsets = concat_ranges(0, area_counts)
    seeds = random_at(
        random_at(elements.take(element_indices), regions).take(region_indices),
        rank_offsets,
    )
    dart_counts = np.searchsorted(_POISSON_CDF, uniform(seeds))

    area_indices = lengths_to_run_ids(dart_counts)
    darts = random_at(seeds.take(area_indices), concat_ranges(1, dart_counts))
    region_indices = region_indices.take(area_indices)
    weight_coords, rank_coords = darts.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    rank_coords += rank_offsets.take(area_indices)
    hits = np.flatnonzero(
        (weight_coords < weight_bounds.take(region_indices))
        & (rank_coords < rank_bounds.take(region_indices))
    )
    region_indices = region_indices.take(hits)
    return (
        element_indices.take(region_indices),
        rank_coords.take(hits) / widths.take(region_indices),
        mix64(darts.take(hits)),
    )
