"""Vectorized word splitting, line splitting and hashing, without per-item Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcel_ledger.llm.arrays import (
    GOLDEN_GAMMA,
    ranges,
    mix64,
    slices_by_weight,
    true_runs,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in chunks of roughly this size so the arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean membership lookup table indexed by byte value."""
    return np.isin(np.arange(256), list(members))


class TextBuffer:
    """Texts concatenated into one UTF-8 byte array, each followed by a newline.

    Text ``i`` is ``data[starts[i]:ends[i]]``, and all offsets are relative to ``data``.
    """

    def __init__(self, column: pa.Array, *, fold_case: bool = False) -> None:
        texts = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        buffer = b"\n".join([*texts, b" " * 8])
        buffer = buffer.lower() if fold_case else buffer
        lengths = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.data = np.frombuffer(buffer, np.uint8)[:-8]
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.eights = np.ndarray(len(self.data), "<u8", buffer, strides=1)

    def __len__(self) -> int:
        return len(self.starts)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of every word."""
        return true_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of every line, excluding the newline."""
        ends = np.flatnonzero(self.data == 0x0A)
        return np.append(0, ends[:-1] + 1), ends

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions within each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.ends, "right"), prepend=0)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        lengths = ends - starts
        block_counts = (lengths + 7) >> 3
        cumulative_counts = np.cumsum(block_counts)
        offsets = ranges(0, block_counts) << 3
        blocks = self.eights[np.repeat(starts, block_counts) + offsets]
        blocks[cumulative_counts - 1] &= _LOW_BYTE_MASKS[
            lengths - 8 * (block_counts - 1)
        ]
        blocks += (offsets + 1).view(np.uint64) * GOLDEN_GAMMA
        sums = np.diff(
            np.cumsum(mix64(blocks))[cumulative_counts - 1], prepend=np.uint64(0)
        )
        return mix64(sums + lengths.view(np.uint64))


def iter_text_chunks(
    column: pa.Array, *, fold_case: bool = False
) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield (row slice, buffer) chunks of a string or binary column without splitting any text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in slices_by_weight(sizes + 64, _CHUNK_BYTES):
        yield row_slice, TextBuffer(column[row_slice], fold_case=fold_case)
