"""Pack documents into training sequences with bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcel_ledger.llm.frames import use_small_batches
from parcel_ledger.llm.token_ids import ID_TYPE, Encoder, load_encoder

_PIECES_PER_BATCH = 128
_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Track up to ``limit`` open bins. Bit ``n`` of a bitmask is set if a bin has ``n`` free."""

    def __init__(self, capacity: int, limit: int, first_bin: int = 0) -> None:
        self._capacity = capacity
        self._limit = limit
        self._next_bin = first_bin
        self._open = 0
        self._bits = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and offset.

        If no bin fits, open a new one. If that would exceed the limit, close the fullest open bin.
        """
        if fit_mask := self._bits >> size:
            free_space = size + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._next_bin
            self._next_bin += 1
        if remaining := free_space - size:
            if self._open == self._limit:
                self._take(_lowest_bit(self._bits))
            self._by_free_space[remaining].append(bin_id)
            self._bits |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bits ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _cut(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[_Piece]:
    width = ID_TYPE.itemsize
    for index, start in enumerate(range(0, len(ids) // width, capacity)):
        chunk = ids[start * width : (start + capacity) * width]
        yield _Piece(doc_id, index, start, len(chunk) // width, chunk)


def _get_worker_encoder(cache: dict) -> Encoder:
    # Workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    if "encoder" not in cache:
        cache["encoder"] = load_encoder(cache["definition"])
    return cache["encoder"]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids. Only documents longer than ``capacity`` are
    split, into full-length pieces and a remainder. Returns one row per piece: ``doc_id``, ``piece``
    (zero-based), ``start`` (within the document), ``length``, ``ids`` (little-endian uint32),
    ``sequence_id`` and ``offset`` (within the sequence, with no gaps).

    Each input partition is packed independently, so there is no shuffle and no sequence spans two
    tasks. A task buffers at most ``open_bins`` pieces and places the longest first. Each task
    leaves about one sequence partially filled, so coalesce very small partitions first.

    A null or empty text becomes the single token ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Length ties are broken by id. Other columns are ignored.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be positive")
    use_small_batches(documents)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    end_token = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, bytes]]:
        for batch in batches:
            partition_ids, doc_ids, texts = batch.columns
            ids = _get_worker_encoder(tokenizer_broadcast.value)(texts)
            yield from zip(partition_ids.to_pylist(), doc_ids.to_pylist(), ids)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, rows in groupby(tokenize_batches(batches), itemgetter(0)):
            bins = OpenBins(capacity, open_bins, first_bin=partition_id << 32)
            pieces = chain.from_iterable(
                _cut(doc_id, ids + end_token, capacity) for _, doc_id, ids in rows
            )
            for buffer in batched(pieces, open_bins):
                longest_first = sorted(buffer, key=lambda piece: -piece.length)
                packed_rows = (
                    (*piece, *bins.place(piece.length)) for piece in longest_first
                )
                for batch_rows in batched(packed_rows, _PIECES_PER_BATCH):
                    yield pa.record_batch(
                        list(zip(*batch_rows)), schema=_PACKED_PIECE_SCHEMA
                    )

    rows = documents.select(spark_partition_id(), col("doc_id").cast("long"), "text")
    # Sort so that packing is deterministic across task retries, even after an upstream shuffle.
    return rows.sortWithinPartitions(*rows.columns).mapInArrow(
        pack_batches, from_arrow_schema(_PACKED_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "ids"
        ),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
