"""Hilbert curve sort keys for randomly projected and shifted unit vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rotorwatch.llm.vectors import VectorStats, normalize_rows

MAX_AXES = 12
_KEY_BITS = 60
_MAX_AXIS_BITS = 20
# Maximum shift as a fraction of the grid width. A larger shift would unbalance the first splits.
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates, which must be below ``2 ** bits``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int32, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each of which tends to sort similar directions close together."""

    mean: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def through(cls, stats: VectorStats, num_curves: int, seed: int) -> "Curves":
        """Generate curves, each with its own random orthogonal axes scaled to unit data variance."""
        rng = np.random.default_rng(seed)
        shape = (num_curves, stats.dimension, min(MAX_AXES, stats.dimension))
        axes = np.linalg.qr(rng.standard_normal(shape))[0]
        variances = (axes * (stats.covariance @ axes)).sum(axis=1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, (num_curves, shape[2]))
        return cls(stats.mean, axes / np.sqrt(np.maximum(variances, 1e-12)), shifts)

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the Hilbert keys of the vectors, one array per curve."""
        centred = normalize_rows(vectors) - self.mean
        bits = min(_KEY_BITS // self.shifts.shape[1], _MAX_AXIS_BITS)
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF so that vectors are distributed evenly across cells.
            quantiles = (1 + np.tanh(0.85 * (centred @ projection))) / 2
            yield hilbert_keys((quantiles + shift) / (1 + _MAX_SHIFT) * 2**bits, bits)
