"""Tests that sentence deduplication removes only repeated spans and keeps first occurrences."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from random import Random

import pyarrow as pa
import pytest

from parcel_ledger.llm.sentence_dedup import remove_repeated_sentences
from parcel_ledger.llm.texts import TextBuffer
from tests.llm.corpus import (
    documents,
    has_conflicting_columns,
    make_edge_case_rows,
    generate_text,
)

STOP = re.compile(rb"""[.!?]["')\]]?\Z""")
LINE_END = re.compile(rb"[^\S\n]*(\n|\Z)")


@cache
def word_hash(word: bytes) -> int:
    buffer = TextBuffer(pa.array([word]), fold_case=True)
    return buffer.hashes(*buffer.words())[0]


def find_sentence_offsets(data: bytes) -> list[tuple[int, int]]:
    words = list(re.finditer(rb"\S+", data))
    sentence_ends = {
        i
        for i, w in enumerate(words)
        if STOP.search(w[0]) or LINE_END.match(data, w.end())
    }
    windows = (range(start, start + 20) for start in range(len(words) - 19))
    unterminated_windows = filter(sentence_ends.isdisjoint, windows)
    minimizers = {
        min(window, key=lambda i: word_hash(words[i][0]))
        for window in unterminated_windows
    }
    boundaries = sorted(sentence_ends | minimizers)
    return [
        (words[a + 1].start(), words[b].end())
        for a, b in zip([-1, *boundaries], boundaries)
    ]


def find_minimal_spans(data: bytes) -> list[tuple[tuple, int, int]]:
    """Return (content, start, end) for each valid span with at least one untrimmable end."""
    offsets = find_sentence_offsets(data)
    sentences = [data[start:end].lower() for start, end in offsets]
    starts = [start for start, _ in offsets] + [len(data)]

    def is_valid_span(first: int, end: int) -> bool:
        size = sum(map(len, sentences[first:end]))
        return size >= 120 or size >= 100 and end - first >= 3

    return [
        (tuple(sentences[first:end]), starts[first], starts[end])
        for first in range(len(sentences))
        for end in range(first + 1, min(first + 60, len(sentences)) + 1)
        if is_valid_span(first, end)
        and not (is_valid_span(first + 1, end) and is_valid_span(first, end - 1))
    ]


def brute_force(rows: list[tuple]) -> Counter:
    spans = {row: find_minimal_spans((row[1] or "").encode()) for row in rows}
    first_doc_ids, results = {}, Counter()
    for row in sorted(spans, key=lambda row: (row[0] is None, row[0] or 0)):
        for content, _, _ in spans[row]:
            first_doc_ids.setdefault(content, row[0])
    for doc_id, text in rows:
        seen, removed_offsets = set(), set()
        for content, start, end in spans[doc_id, text]:
            if content in seen or first_doc_ids[content] != doc_id:
                removed_offsets.update(range(start, end))
            seen.add(content)
        kept_bytes = bytes(
            byte
            for i, byte in enumerate((text or "").encode())
            if i not in removed_offsets
        )
        results[doc_id, text and kept_bytes.decode(), len(removed_offsets)] += 1
    return results


@pytest.mark.usefixtures("as_if_large")
def test_sentence_dedup_matches_brute_force(spark):
    passage = generate_text(1000, 70)
    long_sentence = generate_text(1001, 55).replace(".", "") + "!"
    rows = [
        (n, f"{generate_text(n, 30)}\n{passage} {generate_text(n + 100, 30)}")
        for n in range(30)
    ]
    rows += [
        (n, f'Yes. No. "Quite so." Yes.\n{generate_text(n, 200)}')
        for n in range(30, 40)
    ]
    rows += [
        (40, f"{generate_text(40, 20)} {long_sentence}"),
        (41, f"{long_sentence}\r\n \n{generate_text(41, 20)}"),
        (
            42,
            passage.upper().replace(". ", ".\n\n").replace("É", "é").replace("SS", "ß"),
        ),
        (43, " ".join([generate_text(43, 40)] * 3)),
        (44, "Over and over. " * 500),
        (None, passage),
        *make_edge_case_rows(),
    ]
    actual = remove_repeated_sentences(documents(spark, rows)).collect()
    assert has_conflicting_columns(actual)
    assert brute_force(rows) == Counter(
        (row.doc_id, row.text, sum(end - start for start, end in row.removed))
        for row in actual
    )

    texts = {row.doc_id: row.text for row in actual}
    assert all(texts[doc_id] == text for doc_id, text in rows[:1] + rows[30:41])
    assert texts[1] == f"{generate_text(1, 30)}\n{generate_text(101, 30)}"
    assert (texts[41], texts[43]) == (
        generate_text(41, 20),
        generate_text(43, 40) + " ",
    )


def test_detects_duplicate_passage_inserted_mid_sentence(spark):
    rng, rows = Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, 100).split()
        words.insert(rng.randrange(100), generate_text(1000 + doc_id // 2, 51))
        rows.append((doc_id, " ".join(words)))
    actual = remove_repeated_sentences(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in actual if row.removed) == list(range(1, 400, 2))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_sentences_is_unchanged(spark, rows):
    result_df = remove_repeated_sentences(documents(spark, rows))
    assert sorted(result_df.select("doc_id", "text").collect()) == rows
