"""Decode workbooks in parallel into rows of text cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcel_ledger.sources import xlsx
from parcel_ledger.workers import limit_arrow_batch_size, register_modules_by_value

register_modules_by_value(__name__, xlsx.__name__)

STATUS_ROW = 0

_ROWS_PER_BATCH = 512
_HELD_IN_MEMORY_BYTES = 1 << 20
_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("sheet_row", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)


def _status_batch(source: str, error: str | None) -> pa.RecordBatch:
    return pa.record_batch([[source], [STATUS_ROW], [None], [error]], schema=_SCHEMA)


def _read_sheet_batches(source: str, content: bytes) -> Iterator[pa.RecordBatch]:
    """Yield row batches until the sheet ends or parsing fails, followed by a status batch."""
    try:
        rows = xlsx.FirstSheet(content).rows()
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            row_numbers, cells = zip(*chunk)
            columns = [[source] * len(chunk), row_numbers, cells, [None] * len(chunk)]
            yield pa.record_batch(columns, schema=_SCHEMA)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can raise too many kinds of ZIP, XML and number parsing errors to list.
        yield _status_batch(source, f"{type(error).__name__}: {error}")
    else:
        yield _status_batch(source, None)


def _decode_file(source: str, content: bytes) -> Iterator[pa.RecordBatch]:
    """Yield a file's rows followed by its status, or only the status if parsing fails.

    Rows are buffered in compressed batches until the whole sheet is parsed, spilling to local
    disk for large sheets. A full disk fails the task instead of being reported as a file error.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with SpooledTemporaryFile(_HELD_IN_MEMORY_BYTES) as buffer:
        with pa.ipc.new_stream(
            pa.PythonFile(buffer, "w"), _SCHEMA, options=options
        ) as writer:
            for last_batch in _read_sheet_batches(source, content):
                writer.write_batch(last_batch)
        if last_batch["error"][0].is_valid:
            yield last_batch
        else:
            buffer.seek(0)
            yield from pa.ipc.open_stream(pa.PythonFile(buffer, "r"))


def _decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, content in zip(*batch.columns):
            yield from _decode_file(source.as_py(), content.as_py())


def decode_workbooks(files_df: DataFrame, key: str) -> DataFrame:
    """Decode the ``content`` of each file into ``(key, sheet_row, cells, error)`` rows.

    Each file also produces one status row, with ``sheet_row`` 0 and an ``error`` that is null if
    the file is readable, to distinguish an empty sheet from an unprocessed file. No shuffle is
    needed. Workbooks are not splittable, but the format limits a sheet to about a million rows.
    """
    limit_arrow_batch_size(files_df.sparkSession)
    schema = f"{key} string, sheet_row int, cells array<string>, error string"
    return files_df.select(key, "content").mapInArrow(_decode_partition, schema)


def read_workbooks(files_df: DataFrame) -> DataFrame:
    """Read each file's first sheet as text rows. An unreadable file produces one error row."""
    decoded_df = decode_workbooks(files_df, "path")
    return decoded_df.filter(
        (col("sheet_row") != STATUS_ROW) | col("error").isNotNull()
    )
