"""Exact deduplication of byte substrings of a minimum length, using suffix arrays.

A suffix array of the whole corpus would not fit in one task, so the text is partitioned into blocks
such that equal substrings are co-located. Using the terminology of ``anchors``:

1. Each candidate run of windows is shuffled to its bucket (the ``home`` column).
2. A task concatenates the runs of several buckets into a block and finds equal windows from the
   longest common prefixes of its suffixes. Hashes only route text; matches are decided on bytes.
3. A bucket too large for a block is split into parts. The first occurrence of each window in each
   part is reprocessed with longer anchors, until no bucket needs splitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
)

from parcel_ledger.llm.anchors import (
    HOME_BITS,
    RUN_BITS,
    RUNS,
    run_key,
    find_candidate_runs,
    substring_hashes,
)
from parcel_ledger.llm.arrays import group_indices, ranges, run_bounds, true_runs
from parcel_ledger.llm.burrows_wheeler import lcp_array, suffix_array
from parcel_ledger.llm.cutting import remove_byte_ranges, document_key
from parcel_ledger.llm.frames import (
    nest_columns,
    iter_rows,
    unnest_columns,
    use_small_batches,
)
from parcel_ledger.llm.texts import TextBuffer
from parcel_ledger.operators.combine import join_group_summary, union_all
from parcel_ledger.sources.scratch import storing_only_the_result

# A task searches its buffered runs once they reach BLOCK_BYTES. Buckets over HOME_BYTES are split.
BLOCK_BYTES = 1 << 18
HOME_BYTES = 1 << 19

_NO_WINDOW = np.iinfo(np.int64).max


class _Run(NamedTuple):
    doc: int
    variant: int
    start: int
    data: bytes
    is_split: bool


def _documents_to_runs(documents: DataFrame, length: int) -> DataFrame:
    """Split documents into runs that together cover every window of ``length`` bytes."""
    num_bytes = octet_length("row.text").cast("long")
    starts = explode(sequence(lit(0), num_bytes - length, lit(1 << RUN_BITS)))
    return (
        nest_columns(documents, **document_key())
        .filter(num_bytes >= length)
        .select("doc", "variant", starts.alias("start"), col("row.text").cast("binary"))
        .toDF("doc", "variant", "start", "data")
        .withColumn(
            "data", substring("data", col("start") + 1, (1 << RUN_BITS) + length - 1)
        )
    )


def _filter_repeated_hashes(
    data: bytes, window_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the start offsets of the windows that share a hash with another window."""
    hashes = substring_hashes(TextBuffer(pa.array([data])), length)[window_starts].view(
        np.int64
    )
    offset_bits = len(data).bit_length()
    keys = np.sort(hashes >> offset_bits << offset_bits | window_starts)
    match_idx = np.flatnonzero(np.diff(keys >> offset_bits) == 0)
    return keys[np.append(match_idx, match_idx + 1)] & ((1 << offset_bits) - 1)


def _has_earlier_duplicate(
    block: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position whose next ``length`` bytes also occur at a position of smaller rank."""
    suffix_order = suffix_array(block, length)
    group_starts = np.flatnonzero(lcp_array(block[suffix_order - 1], length) < length)
    ordered_ranks = ranks[suffix_order]
    min_ranks = np.repeat(
        np.minimum.reduceat(ordered_ranks, group_starts),
        np.diff(group_starts, append=len(block)),
    )
    is_duplicate = np.zeros(len(block), bool)
    is_duplicate[suffix_order[ordered_ranks > min_ranks]] = True
    return is_duplicate


def _search_block(runs: list[_Run], length: int) -> Iterator[pa.RecordBatch]:
    """Yield duplicate byte ranges with null ``data``, then unresolved ones with their ``data``."""
    runs.sort()
    docs, variants, starts, run_data, is_split = zip(*runs)
    docs = np.array(docs)
    variants = np.array(variants, np.int32)
    starts = np.array(starts)
    data = b"".join(run_data)
    sizes = np.fromiter(map(len, run_data), int)
    offsets = np.cumsum(sizes) - sizes
    window_counts = sizes - length + 1

    # Rank windows in corpus order. Substrings that cross a run boundary get no rank.
    ranks = np.full(len(data), _NO_WINDOW)
    doc_idx = group_indices(np.diff(run_bounds(docs, variants)))
    ranks[ranges(offsets, window_counts)] = ranges(
        doc_idx << 32 | starts, window_counts
    )

    # Suffix sorting is expensive, so skip duplicate runs and runs with only unique window hashes.
    first_occurrences: dict[bytes, tuple] = {}
    is_duplicate_run = np.array(
        [first_occurrences.setdefault(run.data, run[:3]) != run[:3] for run in runs]
    )
    is_duplicate = np.repeat(is_duplicate_run, sizes)
    is_candidate = np.zeros(len(data), bool)
    is_candidate[
        _filter_repeated_hashes(
            data, ranges(offsets, window_counts * ~is_duplicate_run), length
        )
    ] = True
    is_candidate = np.repeat(np.logical_or.reduceat(is_candidate, offsets), sizes)
    if is_candidate.any():
        block = np.frombuffer(data, np.uint8)[is_candidate]
        is_duplicate[is_candidate] = _has_earlier_duplicate(
            block, ranks[is_candidate], length
        )

    is_unresolved = ~is_duplicate & np.repeat(is_split, sizes)
    for mask, include_data in ((is_duplicate, False), (is_unresolved, True)):
        range_starts, window_stops = true_runs(mask & (ranks != _NO_WINDOW))
        range_ends = window_stops + length - 1
        run = np.searchsorted(offsets, range_starts, "right") - 1
        shift = (starts - offsets)[run]
        payloads = [
            data[start:end] if include_data else None
            for start, end in zip(range_starts, range_ends)
        ]
        yield pa.record_batch(
            {
                "doc": docs[run],
                "variant": variants[run],
                "start": range_starts + shift,
                "data": pa.array(payloads, pa.binary()),
                "end": range_ends + shift,
            }
        )


def _search_partition(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    block, block_size = [], 0
    for _, rows in groupby(iter_rows(batches), itemgetter(0, 1)):
        runs = {_Run(*row[2:]) for row in rows}
        block += runs
        block_size += sum(len(run.data) for run in runs)
        if block_size >= BLOCK_BYTES:
            yield from _search_block(block, length)
            block, block_size = [], 0
    if block:
        yield from _search_block(block, length)


@storing_only_the_result
def _search_homes(runs_df: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Run one search pass, returning duplicate ranges and unresolved runs (non-null ``data``)."""
    candidates_df = find_candidate_runs(runs_df, length, anchor_length).select(
        "*", run_key()
    )
    # Once anchors span whole windows, each part emits at most one copy of each window in its
    # bucket. Parts over twice that size ensure that a split bucket shrinks on every pass.
    part_bytes = max(HOME_BYTES, 2.5 * (length << HOME_BITS))
    oversized_buckets_df = (
        candidates_df.groupBy("home")
        .agg(
            ceil(F.sum(F.length("data")) / part_bytes).alias("parts"),
            count("*").alias("n"),
        )
        .filter(col("parts") > 1)
    )
    return (
        join_group_summary(
            candidates_df,
            oversized_buckets_df,
            ["home"],
            group_size="n",
            spread_by="run",
            how="left",
        )
        .withColumns({"part": pmod("run", "parts"), "is_split": isnotnull("parts")})
        .select("home", "part", *_Run._fields)
        .repartition("home", "part")
        .sortWithinPartitions("home", "part")
        .mapInArrow(partial(_search_partition, length=length), f"{RUNS}, end long")
    )


def remove_repeated_bytes(documents: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by offset within the text. Texts are read as UTF-8.
    Substrings never cross documents, may overlap, and are always matched against the original
    input. Adds ``kept_bytes``, which may split a multi-byte character, and ``removed``, the maximal
    removed spans as ``start`` and ``end`` offsets.

    Null text is treated as empty. Null ids sort last. Duplicate rows count as one document and get
    the same result, and different texts with the same id are ordered by hash.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    use_small_batches(documents)
    runs_df = _documents_to_runs(documents, min_length)
    duplicate_dfs = []
    for anchor_length in chain(
        [min_length * 8 // 25, min_length * 9 // 10], repeat(min_length)
    ):
        result_df = _search_homes(runs_df, min_length, max(anchor_length, 8))
        duplicate_dfs.append(result_df.filter(isnull("data")).drop("data"))
        runs_df = result_df.filter(isnotnull("data")).drop("end")
        if runs_df.isEmpty():
            break
    deduped_df = remove_byte_ranges(documents, union_all(duplicate_dfs))
    return unnest_columns(
        deduped_df, kept_bytes=col("cut.kept"), removed=col("cut.removed")
    )
