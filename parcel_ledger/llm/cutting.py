"""Remove byte ranges from documents. Used by the passage deduplication operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from parcel_ledger.llm.frames import nest_columns

_MAX_DOC_ID = 2**63 - 1
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"kept": pa.binary(), "removed": pa.list_(_SPAN_TYPE)})


def document_key() -> dict[str, Column]:
    """Return the columns of the composite document key.

    ``doc`` orders documents with null ids last. ``variant`` distinguishes texts with the same id.
    """
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        "variant": F.hash("text"),
    }


def _remove_spans(
    data: bytes, starts: list[int], ends: list[int]
) -> tuple[bytes, list[tuple]]:
    kept_chunks, removed_spans, cursor = [], [], 0
    for start, end in zip(starts, ends):
        if removed_spans and start <= cursor:
            start = removed_spans.pop()[0]
        else:
            kept_chunks.append(data[cursor:start])
        cursor = max(cursor, end)
        removed_spans.append((start, cursor))
    return b"".join([*kept_chunks, data[cursor:]]), removed_spans


def _remove_spans_batch(data: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(data.to_pylist(), starts.to_pylist(), ends.to_pylist())
    return pa.array(
        [_remove_spans(text or b"", a or [], b or []) for text, a, b in rows],
        _REMOVAL_RESULT_TYPE,
    )


def remove_byte_ranges(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the given byte ranges from each document's text.

    Returns the input columns nested in ``row``, and a ``cut`` struct with the ``kept`` bytes and
    the merged ``removed`` spans. ``ranges`` contains the document key, ``start`` and ``end``.
    Overlapping and duplicate ranges are allowed.
    """
    join_key = document_key()
    ranges_by_doc = ranges.groupBy(*join_key).agg(
        sort_array(collect_set(struct("start", "end"))).alias("ranges")
    )
    remove_udf = arrow_udf(_remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))
    joined = nest_columns(documents, **join_key).join(
        ranges_by_doc, list(join_key), "left"
    )
    return joined.select(
        "row",
        remove_udf(col("row.text").cast("binary"), "ranges.start", "ranges.end").alias(
            "cut"
        ),
    )
