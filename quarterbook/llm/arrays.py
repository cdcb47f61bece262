"""NumPy helpers for ragged arrays: variable-length runs stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_at(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return each seed's random value at index `counters`, without generating earlier values."""
    return mix64(seeds + counters.astype(np.uint64) * GOLDEN_GAMMA)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def argsort_within_runs(values: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return indices that sort by run, then by value. Several times faster than `lexsort`."""
    value_order = np.argsort(values)
    packed_keys = np.sort(run_ids.take(value_order) << 32 | np.arange(len(values)))
    return value_order.take(packed_keys & 0xFFFFFFFF)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run, returning 0 for empty runs."""
    totals = np.add.reduceat(np.append(values, values.dtype.type(0)), offsets[:-1])
    return np.where(np.diff(offsets) > 0, totals, 0)


def order_runs_by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run indices, longest first, and the active run count per lockstep iteration."""
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return np.argsort(-lengths, kind="stable"), active_counts


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array, null_mask=None
) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )
