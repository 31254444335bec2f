"""Deduplicate passages using a sliding window of sentences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from parcel_ledger.llm.arrays import (
    GOLDEN_GAMMA,
    group_indices,
    ranges,
    run_bounds,
    mix64,
    true_runs,
)
from parcel_ledger.llm.cutting import remove_byte_ranges, document_key
from parcel_ledger.llm.frames import (
    nest_columns,
    stored,
    unnest_columns,
    use_small_batches,
)
from parcel_ledger.llm.texts import TextBuffer, byte_set, iter_text_chunks
from parcel_ledger.operators.combine import join_group_summary

_SENTENCE_TERMINATORS = byte_set(b".!?")
_CLOSING_PUNCTUATION = byte_set(b"\"')]")
_SPAN_SCHEMA = (
    "hash long, size long, doc long, variant int, start long, end long, again boolean"
)


@dataclass(frozen=True)
class SpanRule:
    """Span sizing rules: take ``sentences`` sentences, then extend to at least ``min_bytes``.

    The minimum avoids matching short sentences that repeat by chance. A span may have fewer
    sentences once it reaches ``long_bytes``, so passages of one or two long sentences also match.

    In every window of ``run_on_words`` words with no sentence boundary, the word with the minimum
    hash becomes a boundary. Text that is unpunctuated or pasted into another sentence therefore
    splits at the same words wherever it occurs.
    """

    sentences: int = 3
    min_bytes: int = 100
    long_bytes: int = 120
    run_on_words: int = 20

    def reach(self, sizes: np.ndarray) -> np.ndarray:
        """Return the last sentence index of the shortest span starting at each sentence."""
        cumulative_sizes = np.cumsum(sizes)
        min_bytes_idx, long_bytes_idx = (
            np.searchsorted(cumulative_sizes, cumulative_sizes - sizes + threshold)
            for threshold in (self.min_bytes, self.long_bytes)
        )
        return np.minimum(
            np.maximum(np.arange(len(sizes)) + self.sentences - 1, min_bytes_idx),
            long_bytes_idx,
        )


def _split_sentences(
    texts: TextBuffer, run_on_words: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = texts.words()
    last_bytes = texts.data[ends - 1]
    prev_bytes = texts.data[ends - 2]
    is_boundary = _SENTENCE_TERMINATORS[last_bytes] | (
        _CLOSING_PUNCTUATION[last_bytes] & _SENTENCE_TERMINATORS[prev_bytes]
    )
    line_end_words = np.searchsorted(starts, texts.lines()[1]) - 1
    is_boundary[line_end_words[line_end_words >= 0]] = True
    run_starts, run_ends = true_runs(~is_boundary)
    window_starts = ranges(
        run_starts, np.maximum(run_ends - run_starts - run_on_words + 1, 0)
    )
    if len(window_starts):
        windows = sliding_window_view(texts.hashes(starts, ends), run_on_words)
        is_boundary[window_starts + windows[window_starts].argmin(axis=1)] = True
    return starts[np.roll(is_boundary, 1)], ends[is_boundary]


def _build_spans(
    texts: TextBuffer, keys: pa.RecordBatch, rule: SpanRule
) -> pa.RecordBatch:
    """Build and hash the shortest span starting at each sentence and the shortest ending at it."""
    starts, ends = _split_sentences(texts, rule.run_on_words)
    sizes, num_sentences = ends - starts, len(starts)
    text_idx = np.append(group_indices(texts.count(starts)), -1)
    sentence_idx = np.arange(num_sentences)
    first_idx = np.concatenate(
        [sentence_idx, num_sentences - 1 - rule.reach(sizes[::-1])[::-1]]
    )
    last_idx = np.concatenate([rule.reach(sizes), sentence_idx])
    packed_spans = np.sort(
        (first_idx << 32 | last_idx)[text_idx[first_idx] == text_idx[last_idx]]
    )
    first_idx, last_idx = np.divmod(
        packed_spans[run_bounds(packed_spans)[:-1]], 1 << 32
    )

    lengths = last_idx - first_idx + 1
    member_idx = ranges(first_idx, lengths)
    span_offsets = np.cumsum(lengths) - lengths
    positional_hashes = (
        texts.hashes(starts, ends)[member_idx]
        + ranges(0, lengths).view(np.uint64) * GOLDEN_GAMMA
    )
    hashes = np.add.reduceat(mix64(positional_hashes), span_offsets)

    row_idx = text_idx[first_idx]
    is_repeat_in_doc = np.ones(len(row_idx), bool)
    is_repeat_in_doc[
        np.unique(hashes + row_idx.view(np.uint64) * GOLDEN_GAMMA, return_index=True)[1]
    ] = False
    # Extend each span to include its trailing whitespace.
    span_ends = np.minimum(
        np.append(starts, len(texts.data))[last_idx + 1], texts.ends[row_idx]
    )
    return pa.record_batch(
        {
            "hash": hashes.view(np.int64),
            "size": np.add.reduceat(sizes[member_idx], span_offsets),
            "doc": keys["doc"].take(row_idx),
            "variant": keys["variant"].take(row_idx),
            "start": starts[first_idx] - texts.starts[row_idx],
            "end": span_ends - texts.starts[row_idx],
            "again": is_repeat_in_doc,
        }
    )


def remove_repeated_sentences(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every span of sentences that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset within the text. A sentence ends at the
    end of a line, or at a word ending in ``.``, ``!`` or ``?`` with an optional closing quote or
    bracket. Spans are compared by size and 64-bit hash, ignoring ASCII case and whitespace between
    sentences. ``text`` is replaced with the deduplicated text, and ``removed`` lists the removed
    spans as ``start`` and ``end`` UTF-8 byte offsets into the input.

    All rows are preserved, and null text stays null. Null ids sort last. Rows with the same id tie
    in the ordering, so duplicate rows get the same result.
    """

    def generate_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], fold_case=True):
                yield _build_spans(texts, batch[row_slice], rule)

    use_small_batches(documents)
    keyed_df = nest_columns(documents, **document_key()).select(
        "doc", "variant", "row.text"
    )
    # Hashing the texts twice is cheaper than materializing one row per span.
    spans_df = keyed_df.mapInArrow(generate_spans, _SPAN_SCHEMA)
    duplicate_groups_df = stored(
        spans_df.groupBy("hash", "size")
        .agg(F.min("doc").alias("first_doc"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    matched_df = join_group_summary(
        spans_df,
        duplicate_groups_df,
        ["hash", "size"],
        group_size="copies",
        spread_by="doc",
    )
    duplicates_df = matched_df.filter(col("again") | (col("doc") > col("first_doc")))
    deduped_df = remove_byte_ranges(
        documents, stored(duplicates_df.select("doc", "variant", "start", "end"))
    )
    deduped_text = when(col("row.text").isNotNull(), col("cut.kept").cast("string"))
    return unnest_columns(deduped_df, text=deduped_text, removed=col("cut.removed"))
