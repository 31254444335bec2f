"""Tests that suffix-array deduplication removes the same bytes as brute-force substring search."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcel_ledger.llm import anchors, burrows_wheeler, suffix_dedup
from parcel_ledger.llm.burrows_wheeler import lcp_array, suffix_array
from tests.llm.corpus import (
    documents,
    replace_random_words,
    has_conflicting_columns,
    make_edge_case_rows,
    generate_text,
)

BLOCKS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abaab" * 3]), min_size=1
)


@given(BLOCKS.map(b"".join), st.integers(1, 40))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(data, limit):
    block = np.frombuffer(data, np.uint8)
    order = suffix_array(block, limit)
    suffixes = [(data * (limit + 1))[start : start + limit] for start in order]
    assert sorted(order) == list(range(len(data))) and suffixes == sorted(suffixes)
    assert lcp_array(block[order - 1], limit).tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


def test_sorts_keys_too_wide_to_pack_with_index():
    order, keys = burrows_wheeler._sort_keys(np.array([2**62, 5, 2**61]), index_bits=2)
    assert (order.tolist(), keys.tolist()) == ([1, 2, 0], [5, 2**61, 2**62])


def brute_force(rows: list[tuple], length: int) -> Counter:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[row] = (
            *row,
            kept_bytes,
            *(match.span() for match in re.finditer(b"x+", duplicate_mask)),
        )
    return Counter(results[row] for row in rows)


def assert_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    actual = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), length
    ).collect()
    assert has_conflicting_columns(actual)
    assert brute_force(rows, length) == Counter(
        (row.doc_id, row.text, row.kept_bytes, *map(tuple, row.removed))
        for row in actual
    )


def test_handles_duplicates_edits_periodic_text_and_edge_cases(spark):
    original = generate_text(0, 400)
    long_bytes = generate_text(9005, 30_000).encode()
    ascii_text = generate_text(1, 60).encode("ascii", "ignore").decode()
    rows = [(50 - n, replace_random_words(original, n, n % 6)) for n in range(20)]
    rows += [
        (100, ascii_text[:99]),
        (101, ascii_text[:99]),
        (102, ascii_text[:100]),
        (103, f"<{ascii_text[:100]}>"),
    ]
    rows += [
        (104, ascii_text[120:170]),
        (105, ascii_text[170:230]),
        (106, ascii_text[120:230]),
    ]
    rows += [(110 + n, "abcdefg"[: n + 1] * (100 // (n + 1) + 2)) for n in range(7)]
    rows += [
        (120, "z" * 101),
        (121, "é" + ascii_text[130:240]),
        (122, "ĩ" + ascii_text[130:240]),
    ]
    rows += [
        (9900, long_bytes[65_480:65_600].decode(errors="ignore")),
        (None, original),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_split_and_searched_again(spark, monkeypatch):
    for name, value in {"HOME_BITS": 4, "HOME_BYTES": 1, "BLOCK_BYTES": 1}.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    for name, value in {
        "HOME_BITS": 4,
        "STRETCHES_PER_BUCKET": 4,
        "HOT_STRETCHES": 9,
    }.items():
        monkeypatch.setattr(anchors, name, value)
    calls = []
    original_search = suffix_dedup._search_homes
    monkeypatch.setattr(
        suffix_dedup,
        "_search_homes",
        lambda *args: calls.append(args) or original_search(*args),
    )
    rng = Random(0)
    shared_line = "a line that every document has"
    noise = ["".join(rng.choices("ab", k=12)) for _ in range(4000)]
    assert_matches_brute_force(
        spark, [(n, noise[n] + shared_line + noise[-n]) for n in range(2000)], 25
    )
    assert len(calls) > 2


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 100)
