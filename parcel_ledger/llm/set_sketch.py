"""SetSketch registers and their joint estimator.

Implements Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog". Each element draws an
exponentially distributed value per register. A register stores the minimum, quantized to one of
65,536 exponentially spaced levels, where a higher level represents a smaller value.
"""

from __future__ import annotations

import numpy as np

from parcel_ledger.llm.arrays import GOLDEN_GAMMA, group_indices, mix64

REGISTER_TYPE = np.dtype("<u2")

# Ratio between adjacent levels and the exponential rate, suited to cardinalities of 1 to 10^18.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(REGISTER_TYPE).max
_SEARCH_STEPS = 12


def sketch(
    elements: np.ndarray, set_sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per consecutive set of 64-bit hashes. Empty sets get all zeros.

    Each element generates ascending values with exponentially distributed gaps, assigning each to a
    random register. It stops early once its value exceeds every register minimum in its set.
    """
    minima = np.full((len(set_sizes), num_registers), np.inf)
    set_idx = group_indices(set_sizes)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        steps = np.arange(num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix64(elements + (steps + 1) * GOLDEN_GAMMA)
        gaps = -np.log(((random_bits >> 24) + 0.5) * 2.0**-40)
        values = last_values + (np.cumsum(gaps, axis=0) if len(steps) > 1 else gaps)
        register_idx = ((random_bits & 0xFFFFFF) * np.uint64(num_registers) >> 24).view(
            np.int64
        )
        np.minimum.at(
            minima.ravel(),
            (set_idx * num_registers + register_idx).ravel(),
            values.ravel(),
        )
        is_active = values[-1] < minima.max(axis=1)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        last_values = values[-1][is_active]
        num_draws += len(steps)
    levels = np.floor(1 - np.log(minima / (_RATE * num_registers)) / np.log(_BASE))
    return levels.clip(0, _MAX_REGISTER_VALUE).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._higher = np.stack(
            [(left > right).sum(axis=1), (left < right).sum(axis=1)]
        )
        self._equal = left.shape[1] - self._higher.sum(axis=0)
        self._shares = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return a similarity's log-likelihood given higher, lower and equal register counts."""
        exclusive_shares = np.maximum(
            self._shares - self._shares[::-1] * similarity, 1e-12
        )
        p_higher = -np.log1p(-exclusive_shares * (1 - 1 / _BASE)) / np.log(_BASE)
        p_equal = np.maximum(1 - p_higher.sum(axis=0), 1e-12)
        return (self._higher * np.log(p_higher)).sum(axis=0) + self._equal * np.log(
            p_equal
        )

    def most_likely(self) -> np.ndarray:
        """Find the maximum likelihood similarity by bisection on the concave log-likelihood."""
        low = 0.0
        high = self._shares.min(axis=0) / self._shares.max(axis=0)
        for _ in range(_SEARCH_STEPS):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid + 1e-6) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity may be at least ``threshold``.

        A pair is rejected if its estimate is below the threshold and the likelihood ratio in favour
        of the estimate is at least ``1 / risk``. The false negative probability is below ``risk``.
        """
        estimate = self.most_likely()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        return (estimate >= threshold) | (log_likelihood_ratio < -np.log(risk))
