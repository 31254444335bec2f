"""Partition text to co-locate equal fixed-length substrings without one row per substring.

A *window* is one such substring, and a *run* is a chunk of text with all the windows it contains.
A window's *anchor* is its minimizer: the smallest hash among its shorter substrings. Equal windows
have equal anchors, so a window whose anchor occurs once cannot be a duplicate. Every other anchor
is assigned a partition key, ``home``, which identifies one of the short text segments containing
it. Adjacent windows usually share a partition key and are shuffled as a single run.

A *stretch* is a record for adjacent windows with the same anchor (a super-k-mer). There is one for
every few dozen bytes of the corpus, so they are shuffled in packed arrays. A stretch is *settled*
once it has been assigned a partition key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, shiftrightunsigned, xxhash64

from parcel_ledger.llm.arrays import (
    GOLDEN_GAMMA,
    group_indices,
    ranges,
    run_bounds,
    mix64,
)
from parcel_ledger.llm.frames import stored, iter_rows
from parcel_ledger.llm.texts import TextBuffer, iter_text_chunks
from parcel_ledger.session import get_shuffle_partitions

RUNS = "doc long, variant int, start long, data binary"
# A run has at most 2^16 windows. A window's ``place`` is its run's hash, then a 16-bit offset.
RUN_BITS = 16
# A partition key (``home``) covers a segment of 2^11 window positions.
HOME_BITS = 11

# Target stretches per bucket, and the per-task stretch count at which an anchor is a hot key.
STRETCHES_PER_BUCKET = 1 << 16
HOT_STRETCHES = 64

# ``key`` holds the anchor until the stretch is settled, and the partition key afterwards.
_STRETCH = np.dtype([("key", "<i8"), ("place", "<i8"), ("windows", "<i4")])
_PACKED = "is_settled boolean, bucket long, stretches binary"
_PACKED_AT_ONCE = 16 << 20


def run_key() -> Column:
    """Hash the columns that identify a run. Collisions add work but do not affect results."""
    return shiftrightunsigned(xxhash64("doc", "variant", "start"), RUN_BITS + 1).alias(
        "run"
    )


def substring_hashes(texts: TextBuffer, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at every position using prefix doubling."""
    hashes = texts.eights * GOLDEN_GAMMA
    prefix_length = 8
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        hashes = ((hashes ^ (hashes >> 29))[:-step] + hashes[step:]) * GOLDEN_GAMMA
        prefix_length += step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _coalesce_arrays(arrays: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Concatenate small stretch arrays into larger ones so they pack into fewer rows."""
    buffer = bytearray()
    for array in arrays:
        buffer += array
        if len(buffer) > _PACKED_AT_ONCE:
            yield np.frombuffer(buffer, _STRETCH)
            buffer = bytearray()
    yield np.frombuffer(buffer, _STRETCH)


def _split_hot_anchors(stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split stretches into those with hot anchors and the remainder, sorted by anchor.

    A hot anchor is its own partition key. The remainder keeps a zero-window marker for each hot
    anchor so that its other occurrences in the corpus get the same key. This limits skew: no task
    shuffles or buffers many stretches for a single anchor.
    """
    stretches = stretches.take(np.argsort(stretches["key"]))
    bounds = run_bounds(stretches["key"])
    counts = np.diff(bounds)
    is_hot = np.repeat(counts >= HOT_STRETCHES, counts)
    markers = bounds[:-1][counts >= HOT_STRETCHES]
    settled = stretches.compress(is_hot & (stretches["windows"] > 0))
    stretches["windows"][markers], is_hot[markers] = 0, False
    return settled, stretches.compress(~is_hot)


@dataclass(frozen=True)
class _AnchorPartitioner:
    """Executor-side steps that list stretches, assign partition keys and extract candidate runs."""

    length: int
    anchor_length: int
    buckets: int

    def _packed(self, stretches: np.ndarray, is_settled: bool) -> pa.RecordBatch:
        """Pack stretches into one row per bucket: by run if settled, otherwise by anchor."""
        bucket = (
            stretches["place"] >> RUN_BITS if is_settled else stretches["key"]
        ) % self.buckets
        order = np.sort(bucket << 32 | np.arange(len(bucket))) & 0xFFFFFFFF
        stretches, bucket = stretches.take(order), bucket[order]
        bounds = run_bounds(bucket)
        arrays = pa.array(
            [stretches[a:b].tobytes() for a, b in pairwise(bounds)], pa.binary()
        )
        flags = np.full(len(arrays), is_settled)
        buckets = bucket[bounds[:-1]]
        return pa.record_batch(
            {"is_settled": flags, "bucket": buckets, "stretches": arrays}
        )

    def _stretches(self, texts: TextBuffer, run_keys: np.ndarray) -> np.ndarray:
        hashes = substring_hashes(texts, self.anchor_length)
        anchors = _sliding_minima(hashes, self.length - self.anchor_length + 1)
        stops = texts.ends - self.length + 1
        is_boundary = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[texts.starts] = is_boundary[stops] = True
        bounds = np.flatnonzero(is_boundary)
        run_idx = group_indices(texts.count(bounds[:-1]))
        in_run = bounds[:-1] < stops[run_idx]
        starts = bounds[:-1][in_run]
        stretches = np.empty(len(starts), _STRETCH)
        stretches["key"] = mix64(anchors[starts]).view(np.int64)
        stretches["place"] = ((run_keys << RUN_BITS) - texts.starts)[
            run_idx[in_run]
        ] + starts
        stretches["windows"] = np.diff(bounds)[in_run]
        # A stretch extending past an occurrence of its anchor may repeat itself, so emit it twice.
        anchor_repeats = np.append(False, hashes[: len(anchors) - 1] == anchors[1:])
        return stretches.repeat(
            1 + np.logical_or.reduceat(anchor_repeats, bounds[:-1])[in_run]
        )

    def list_stretches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        arrays = (
            self._stretches(texts, batch["run"][rows].to_numpy()).tobytes()
            for batch in batches
            for rows, texts in iter_text_chunks(batch["data"])
        )
        for settled, pending in map(_split_hot_anchors, _coalesce_arrays(arrays)):
            yield self._packed(settled, True)
            yield self._packed(pending, False)

    def _settle_bucket(self, arrays: Iterable[bytes]) -> Iterator[bytes]:
        buffer = bytearray()
        capacity = 2 * STRETCHES_PER_BUCKET * _STRETCH.itemsize
        for array in arrays:
            buffer += array
            if len(buffer) > capacity:
                settled, pending = _split_hot_anchors(np.frombuffer(buffer, _STRETCH))
                buffer = bytearray(pending.tobytes())
                capacity = max(capacity, 2 * pending.nbytes)
                yield settled.tobytes()
        stretches = np.frombuffer(buffer, _STRETCH)
        stretches = stretches.take(np.argsort(stretches["key"]))
        anchors = stretches["key"]
        window_counts = stretches["windows"]
        bounds = run_bounds(anchors)
        group_starts = bounds[:-1]
        counts = np.diff(bounds)
        segments = np.minimum.reduceat(stretches["place"], group_starts) >> HOME_BITS
        is_hot = np.minimum.reduceat(window_counts, group_starts) == 0
        stretches["key"] = np.repeat(
            np.where(is_hot, anchors[group_starts], segments), counts
        )
        yield stretches.compress(
            np.repeat(counts > 1, counts) & (window_counts > 0)
        ).tobytes()

    def find_homes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def assign_keys() -> Iterator[bytes]:
            for (is_settled, _), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
                arrays = map(itemgetter(2), rows)
                yield from arrays if is_settled else self._settle_bucket(arrays)

        return (
            self._packed(settled, True) for settled in _coalesce_arrays(assign_keys())
        )

    def _cut(self, runs: pa.RecordBatch, stretches: np.ndarray) -> pa.RecordBatch:
        """Extract stretches from runs, merging adjacent ones with the same partition key."""
        run_bases = runs["run"].to_numpy() << RUN_BITS
        low, high = np.searchsorted(
            stretches["place"], [run_bases, run_bases + (1 << RUN_BITS)]
        )
        stretches, row_idx = stretches.take(ranges(low, high - low)), group_indices(
            high - low
        )
        starts, counts = stretches["place"] - run_bases[row_idx], stretches["windows"]
        bounds = run_bounds(
            row_idx, stretches["key"], starts - (np.cumsum(counts) - counts)
        )[:-1]
        row_idx, starts = row_idx[bounds], starts[bounds]
        ends = starts + np.add.reduceat(counts, bounds) + self.length - 1
        texts = runs["data"].to_pylist()
        data = [
            texts[i][a:b]
            for i, a, b in zip(row_idx.tolist(), starts.tolist(), ends.tolist())
        ]
        columns = {
            "doc": runs["doc"].take(row_idx),
            "variant": runs["variant"].take(row_idx),
            "start": runs["start"].to_numpy()[row_idx] + starts,
            "data": pa.array(data, pa.binary()),
            "home": stretches["key"][bounds],
        }
        # Runs with colliding keys receive each other's stretches, which may be out of bounds.
        return pa.record_batch(columns).filter(
            np.fromiter(map(len, data), int) >= self.length
        )

    def cut_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream candidate runs. Each bucket's settled stretches must arrive before its runs."""
        current_bucket, buffer = None, bytearray()
        for batch in batches:
            for start, end in pairwise(run_bounds(batch["bucket"].to_numpy())):
                rows = batch[start:end]
                if (bucket := rows["bucket"][0].as_py()) != current_bucket:
                    current_bucket, buffer = bucket, bytearray()
                buffer += b"".join(rows["stretches"].drop_null().to_pylist())
                if runs := rows[rows["run"].null_count :]:
                    stretches = np.frombuffer(bytes(buffer), _STRETCH)
                    stretches = stretches.take(np.argsort(stretches["place"]))
                    distinct_idx = run_bounds(
                        *(stretches[name] for name in _STRETCH.names)
                    )[:-1]
                    yield self._cut(runs, stretches.take(distinct_idx))


def find_candidate_runs(runs: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the parts of ``RUNS`` whose anchors repeat. Equal windows get the same ``home``."""
    n_windows = runs.agg(F.sum(F.length("data") - length + 1)).first()[0] or 0
    n_stretches = 2 * n_windows / (length - anchor_length + 2)
    partitioner = _AnchorPartitioner(
        length, anchor_length, ceil(n_stretches / STRETCHES_PER_BUCKET) or 1
    )
    n_partitions = min(partitioner.buckets, get_shuffle_partitions(runs.sparkSession))

    keyed_runs = runs.select("*", run_key())
    settled = stored(
        # Hot anchor detection depends on row order, so sort to keep task retries deterministic.
        keyed_runs.select("run", "data")
        .sortWithinPartitions("run")
        .mapInArrow(partitioner.list_stretches, _PACKED)
        .repartitionById(n_partitions, col("bucket").cast("int"))
        .sortWithinPartitions("bucket", "is_settled")
        .mapInArrow(partitioner.find_homes, _PACKED)
    )
    return stored(
        keyed_runs.withColumn("bucket", col("run") % partitioner.buckets)
        .unionByName(settled.drop("is_settled"), allowMissingColumns=True)
        .repartitionById(n_partitions, col("bucket").cast("int"))
        .sortWithinPartitions("bucket", isnotnull("run"))
        .mapInArrow(partitioner.cut_runs, f"{RUNS}, home long")
    )
