"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return mix64(combined)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slices_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight exceeds the budget by at most the last element."""
    bounds = run_bounds((np.cumsum(weights) - weights) // budget).tolist()
    return map(slice, bounds, bounds[1:])


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to index pairs in place. ``roots`` holds each component's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
