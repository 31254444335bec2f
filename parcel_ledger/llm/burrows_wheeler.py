"""Compute a block's longest common prefix (LCP) array from its Burrows-Wheeler transform.

The block is treated as cyclic, so it needs no sentinel. The algorithm is from Beller, Gog,
Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform".
"""

from __future__ import annotations

import numpy as np

from parcel_ledger.llm.arrays import ranges

_FIRST_BYTES = 5


def _sort_keys(keys: np.ndarray, index_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the sorted keys."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Packing the index into the low bits and sorting is several times faster than argsort.
    keys <<= index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    return keys & ((1 << index_bits) - 1), keys >> index_bits


def suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Return a byte block's suffix positions, sorted by at least their first ``depth`` bytes."""
    bits = len(block).bit_length()
    keys = np.zeros(len(block), np.int64)
    for offset in range(_FIRST_BYTES):
        keys <<= 8
        keys |= np.roll(block, -offset)
    order, keys = _sort_keys(keys, bits)
    prefix_length = _FIRST_BYTES
    rank = np.empty(len(block), np.int32)
    while prefix_length < depth:
        rank[order[0]] = 0
        rank[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        order, keys = _sort_keys(
            rank.astype(np.int64) << bits | np.roll(rank, -prefix_length), bits
        )
        prefix_length *= 2
    return order


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit`` bytes.

    Suffixes with the same prefix form an interval. Step ``n`` extends the intervals of ``n``-byte
    prefixes backwards by each byte that precedes them. An interval with a previously unseen end
    marks an LCP of exactly ``n``, and only those intervals are extended in the next step.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    # For each suffix: the rank of the suffix one byte longer (the LF mapping), and the previous
    # and next suffixes that are preceded by the same byte.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    is_same_byte = np.diff(bwt[order]) == 0
    prev_occurrence[order] = np.append(-1, np.where(is_same_byte, order[:-1], -1))
    next_occurrence[order] = np.append(np.where(is_same_byte, order[1:], size), size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(limit):
        widths = high - low
        positions = ranges(low, widths)
        first_occurrences = positions[
            prev_occurrence[positions] < np.repeat(low, widths)
        ]
        last_occurrences = positions[
            next_occurrence[positions] >= np.repeat(high, widths)
        ]
        # The new intervals are disjoint, so sorting starts and ends separately aligns them.
        low = np.sort(lf_mapping[first_occurrences])
        high = np.sort(lf_mapping[last_occurrences]) + 1
        is_new = lcp[high] == limit
        low, high = low[is_new], high[is_new]
        if not len(high):
            break
        lcp[high] = length
    return lcp[:size]
