"""Task-local filters for an exact Jaccard similarity join over per-line token sets.

The prefix, length and positional filters follow Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). The parity bitmap follows Sandes et al., "Bitmap Filter" (2020). None
of the filters produce false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quarterbook.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    argsort_within_runs,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from quarterbook.llm.words import Words, distinct

SUMMARY_SCHEMA = "line_no int, digest_a long, digest_b long, size int, low long, high long, prefix array<int>"
_MEMBERS_PER_STEP = 16
_PROBES_PER_STEP = 4096


def tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts))


def summarize_lines(
    texts: pa.Array, token_frequencies: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, dict]:
    """Return the source text index and `SUMMARY_SCHEMA` columns for each line that has a token.

    Tokens are sorted by `token_frequencies[hash % slots]`, then by hash. Any two sets that meet the
    threshold share a `prefix` token. `low` and `high` form a 128-bit parity bitmap in which each
    token flips one bit.
    """
    words = tokenize(texts)
    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_ids = lengths_to_run_ids(
        np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    )
    tokens = words.hashes()
    keys = (
        token_frequencies[tokens % len(token_frequencies)].astype(np.uint64) << 52
        | tokens >> 12
    )
    tokens = tokens.take(argsort_within_runs(keys, line_ids))
    is_first = run_start_mask(line_ids, tokens)
    line_ids = line_ids.compress(is_first)
    tokens = tokens.compress(is_first)

    offsets = run_offsets(line_ids)
    starts, sizes = offsets[:-1], np.diff(offsets)
    prefix_sizes = sizes - _multiply_ceil(sizes, threshold) + 1
    prefixes = (tokens[concat_ranges(starts, prefix_sizes)] >> 33).astype(np.int32)
    bits = np.uint64(1) << (tokens & 63)
    is_high = tokens >> 6 & 1
    first_lines = np.searchsorted(line_ends, words.text_offsets)
    text_indices = np.searchsorted(first_lines, line_ids[starts], "right") - 1
    return text_indices, {
        "line_no": (line_ids[starts] - first_lines[text_indices]).astype(np.int32),
        "digest_a": np.add.reduceat(tokens, starts).view(np.int64),
        "digest_b": np.add.reduceat(mix64(tokens), starts).view(np.int64),
        "size": sizes.astype(np.int32),
        "low": np.bitwise_xor.reduceat(bits * (1 - is_high), starts).view(np.int64),
        "high": np.bitwise_xor.reduceat(bits * is_high, starts).view(np.int64),
        "prefix": to_list_array(lengths_to_offsets(prefix_sizes), prefixes),
    }


def filter_candidate_pairs(
    entries: pa.Table,
    probes: np.ndarray,
    members: np.ndarray,
    threshold: Fraction,
    *,
    every: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, member indices and bitmap Hamming distances for same-tile, non-self
    pairs that pass all filters. Unless `every` is set, a probe stops after matching a smaller node.
    """
    tile, node, size, position, low, high = (
        entries[name].to_numpy().astype(np.int64)
        for name in ("tile", "node", "size", "place", "low", "high")
    )
    # Positional filter: the largest set that could match if all tokens from here on overlap.
    max_size = _multiply_floor(size - position, 1 + 1 / threshold) - size
    distance_ratio = (1 - threshold) / (1 + threshold)
    max_hamming = np.minimum(
        _multiply_floor(size + max_size, distance_ratio), 128
    ).astype(np.uint8)

    tile = np.cumsum(run_start_mask(tile)) << 40
    members = members[np.argsort((tile + size)[members])]
    sorted_keys = (tile + size)[members]
    starts = np.searchsorted(sorted_keys, tile + _multiply_ceil(size, threshold))
    stops = np.searchsorted(sorted_keys, tile + max_size, "right")
    bitmaps = [half.view(np.uint64) for half in (low, high)]
    member_windows = [
        sliding_window_view(
            np.pad(half[members], (0, _MEMBERS_PER_STEP)), _MEMBERS_PER_STEP
        )
        for half in bitmaps
    ]
    for batch_start in range(0, len(probes), _PROBES_PER_STEP):
        active = probes[batch_start : batch_start + _PROBES_PER_STEP]
        while len(active := active[starts[active] < stops[active]]):
            cursor = starts[active]
            hamming = sum(
                np.bitwise_count(windows[cursor] ^ bitmap[active, None])
                for bitmap, windows in zip(bitmaps, member_windows)
            )
            candidates = np.flatnonzero(hamming <= max_hamming[active, None])
            row, offset = np.divmod(candidates, _MEMBERS_PER_STEP)
            probe = active[row]
            index = cursor[row] + offset
            distance = hamming.take(candidates)
            member = members.take(index, mode="clip")
            matches = np.flatnonzero(
                (index < stops[probe])
                & (node[member] != node[probe])
                & (size[probe] <= max_size[member])
                & (
                    distance
                    <= _multiply_floor(size[probe] + size[member], distance_ratio)
                )
            )
            starts[active] += _MEMBERS_PER_STEP
            probe, member = probe[matches], member[matches]
            if not every:
                stops[probe[node[member] < node[probe]]] = 0
            if len(matches):
                yield probe, member, distance[matches]


def are_similar(left: pa.Array, right: pa.Array, threshold: Fraction) -> np.ndarray:
    """Check each pair of lines against the Jaccard threshold using token strings, not hashes."""
    words = tokenize(pa.concat_arrays([left, right]))
    side, pair_ids = (
        np.repeat(indices, words.counts()) for indices in np.indices((2, len(left)))
    )
    token_ids = distinct(words.spellings())[1].astype(np.int64)
    keys = np.sort(pair_ids << 32 | token_ids << 1 | side)
    keys = keys.compress(run_start_mask(keys))
    total_size = np.bincount(keys >> 32, minlength=len(left))
    union_size = np.bincount(
        keys.compress(run_start_mask(keys >> 1)) >> 32, minlength=len(left)
    )
    return total_size - union_size >= _multiply_ceil(union_size, threshold)


def _multiply_floor(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return values * factor.numerator // factor.denominator


def _multiply_ceil(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -_multiply_floor(-values, factor)
