"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarterbook.llm.words import unflatten_bytes

# The grid has 256 cells per axis and spans eight standard deviations.
_CELLS_PER_DEVIATION = 32
_MAX_SHIFT = 8


@dataclass(frozen=True)
class Curves:
    """Affine transforms from vectors to grid coordinates, one per curve."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def around(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> "Curves":
        """Fit grids on random orthogonal axes, each centred near the sample and scaled to it."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        bases, _ = np.linalg.qr(
            rng.normal(size=(num_curves, dimensions, min(num_axes, dimensions)))
        )
        projected = sample @ bases
        centres = np.median(projected, axis=1, keepdims=True)
        spread = (
            np.quantile(np.abs(projected - centres), 0.68) or projected.std() or 1.0
        )
        scale = _CELLS_PER_DEVIATION / spread
        offsets = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, centres.shape)
        return cls(bases * scale, 128 + offsets - centres * scale)

    def keys(self, vectors: np.ndarray, curve_index: int) -> pa.Array:
        """Return binary sort keys that order the vectors along the given curve."""
        cells = np.clip(
            vectors @ self.projections[curve_index] + self.shifts[curve_index], 0, 255
        )
        keys = compute_hilbert_keys(cells.astype(np.uint8))
        return unflatten_bytes(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])


def compute_hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return each cell's Hilbert index as a row of big-endian bytes.

    Vectorised version of Skilling's algorithm, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.copy()
    bit_masks = [np.uint8(1 << bit) for bit in range(7, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = axis & mask != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [np.where(axes[-1] & mask, mask - 1, 0) for mask in bit_masks]
    )
    bits = np.unpackbits(axes.T[:, None, :], axis=1)
    return np.packbits(bits.reshape(len(cells), 8 * len(axes)), axis=1)
