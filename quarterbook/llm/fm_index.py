"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with batched phrase search."""

import numpy as np

from quarterbook.llm.arrays import run_start_mask

# Suffix array sampling interval. Other text positions are recovered by LF-mapping back to a sample.
SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, a stable partition with zeros before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """An FM-index of a text that ends with the sentinel 0 and otherwise has only positive symbols.

    The Burrows-Wheeler transform is stored as a wavelet tree, one bit vector per level. The levels
    split on the lowest bit first, so the leaves are in symbol order, and descending from a row with
    a symbol gives the count of smaller symbols plus the symbol's rank: the LF mapping.
    """

    def __init__(self, text: np.ndarray):
        suffixes = build_suffix_array(text)
        self._size = len(text)
        self._levels = []
        symbols = text.astype(np.int32).take(suffixes - 1)
        for level in range(int(text.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search each `symbols[start:start + length]`; return first rows and row counts."""
        bounds = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            rows = bounds[:, active]
            for level, bit_vector in enumerate(self._levels):
                rows = bit_vector.descend(rows, symbol >> level & 1)
            bounds[:, active] = rows
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position at which each row's suffix starts."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.get(rows))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    suffixes = np.arange(size)
    ranks = text.astype(np.int64)
    tied_rows = np.arange(size)
    radix = max(size, int(text.max()) + 1)
    prefix_length = 1
    while len(tied_rows):
        tied_suffixes = suffixes.take(tied_rows)
        keys = ranks.take(tied_suffixes) * radix + ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes.take(order)
        is_run_start = run_start_mask(keys.take(order))
        suffixes[tied_rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows.compress(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        prefix_length *= 2
    return suffixes
