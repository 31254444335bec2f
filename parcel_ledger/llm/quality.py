"""Score document quality using heuristic rules and n-gram similarity to trusted text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from parcel_ledger.llm.arrays import GOLDEN_GAMMA, group_indices, window_hashes
from parcel_ledger.llm.frames import nest_columns, unnest_columns, use_small_batches
from parcel_ledger.llm.texts import TextBuffer, byte_set, iter_text_chunks

_SYMBOLS = byte_set(b"#*$%&|<>")
_REPEAT_WIDTH = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _Words:
    """Offsets, hashes and text indices of the words in a batch of texts."""

    def __init__(self, texts: TextBuffer) -> None:
        self.starts, self.ends = texts.words()
        self.hashes = texts.hashes(self.starts, self.ends)
        self.counts = texts.count(self.starts)
        self.text = group_indices(self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word window within a single text."""
        hashes = window_hashes(self.hashes, width)
        start_indices = np.flatnonzero(
            self.text[: len(hashes)] == self.text[width - 1 :]
        )
        return start_indices, hashes[start_indices]

    def ngrams(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every unigram and bigram."""
        start_indices, bigram_hashes = self.windows(2)
        bucket_ids = (np.concatenate([self.hashes, bigram_hashes]) >> 32) * np.uint64(
            buckets
        ) >> 32
        return np.concatenate([self.text, self.text[start_indices]]), bucket_ids.view(
            np.int64
        )


def _count_duplicate_lines(texts: TextBuffer, words: _Words) -> np.ndarray:
    starts, ends = texts.lines()
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    line_counts = texts.count(starts)
    keys = (
        texts.hashes(starts, ends)
        + group_indices(line_counts).view(np.uint64) * GOLDEN_GAMMA
    )
    return line_counts - texts.count(
        np.sort(starts[np.unique(keys, return_index=True)[1]])
    )


def _count_repeated_words(texts: TextBuffer, words: _Words) -> np.ndarray:
    start_indices, keys = words.windows(_REPEAT_WIDTH)
    keys += words.text[start_indices].view(np.uint64) * GOLDEN_GAMMA
    sorted_keys = np.sort(keys)
    repeated_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    is_covered = np.zeros(len(words.starts), bool)
    if len(repeated_keys):
        is_repeated = (
            repeated_keys.take(np.searchsorted(repeated_keys, keys), mode="clip")
            == keys
        )
        is_covered[start_indices[is_repeated, None] + np.arange(_REPEAT_WIDTH)] = True
    return texts.count(words.starts[is_covered])


def _compute_metrics(texts: TextBuffer, log_ratios: np.ndarray) -> pa.StructArray:
    words = _Words(texts)
    word_bytes = np.bincount(words.text, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    continuation_bytes = texts.count(np.flatnonzero(texts.data & 0xC0 == 0x80))
    text_indices, bucket_ids = words.ngrams(len(log_ratios))
    log_ratio_sums = np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
    metrics = [
        words.counts,
        word_bytes - continuation_bytes,
        texts.count(np.flatnonzero(_SYMBOLS[texts.data])),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
        log_ratio_sums / np.maximum(2 * words.counts - 1, 1),
    ]
    return pa.StructArray.from_arrays(metrics, [*_COUNT_COLUMNS, "score"])


def fit_log_ratios(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 1 << 18,
    prior: float = 8.0,
    max_trusted: int = 500_000,
) -> np.ndarray:
    """Estimate the trusted-to-raw log probability ratio for each unigram and bigram hash bucket.

    The raw multinomial is fitted on all rows, and the trusted one on rows whose ``doc_id`` is in
    ``trusted``. At most ``max_trusted`` of those ids are sampled by hash and broadcast. ``prior``
    is added to both a bucket's trusted count and its expected count under the raw distribution,
    smoothing out rare n-grams. Null and duplicate ids in ``trusted`` are ignored, and all log
    ratios are 0 if there is no trusted text. Documents are not deduplicated, so a text scores low
    if it is repeated far more often in the corpus than in the trusted rows.
    """
    use_small_batches(documents)
    trusted_ids = (
        trusted.select(col("doc_id").alias("trusted_id"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("trusted_id"), "trusted_id")
        .limit(max_trusted)
    )
    labelled_texts = (
        documents.select("doc_id", "text")
        .join(broadcast(trusted_ids), col("doc_id") == col("trusted_id"), "left")
        .select("text", col("trusted_id").isNotNull().alias("is_trusted"))
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, trusted_counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
            for rows, texts in iter_text_chunks(batch["text"]):
                text_indices, bucket_ids = _Words(texts).ngrams(buckets)
                np.add.at(raw_counts, bucket_ids, 1)
                np.add.at(trusted_counts, bucket_ids[is_trusted[rows][text_indices]], 1)
        seen = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw_counts[seen], "target": trusted_counts[seen]}
        )

    totals = (
        labelled_texts.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
    )
    seen, raw_counts, trusted_counts = (column.to_numpy() for column in totals.columns)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(buckets)
    log_ratios[seen] = np.log((trusted_counts + prior) / (expected_counts + prior))
    return log_ratios


def score_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_score: float = -0.15,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row, without a shuffle.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines that contain a word and duplicate an earlier line),
    ``n_repeat_words`` (words in a repeated trigram) and ``score``, the mean of ``log_ratios`` over
    the text's n-grams. ``base_failed`` flags texts that are too short or too repetitive, and
    ``kept`` flags those that pass both checks and score at least ``min_score``. Text similar to the
    trusted set scores around 0 or slightly higher at any corpus size, so the threshold is absolute
    and does not reject a fixed fraction of rows.

    A null or empty text gets 0 for every metric and fails. The result depends only on the text, so
    rows with null or duplicate ids are scored normally.
    """
    use_small_batches(documents)
    ratios_broadcast = documents.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS) + ", score double")
    def score_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts, ratios_broadcast.value)
                for _, texts in iter_text_chunks(column)
            ]
        )

    metrics = {name: col("measures")[name] for name in (*_COUNT_COLUMNS, "score")}
    base_failed = (metrics["n_words"] < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    return unnest_columns(
        nest_columns(documents, measures=score_texts("text")),
        **metrics,
        base_failed=base_failed,
        kept=~base_failed & (metrics["score"] >= min_score),
    )
