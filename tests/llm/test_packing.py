"""Tests that sequence packing preserves token IDs exactly and leaves little unused capacity."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcel_ledger.llm import token_ids
from parcel_ledger.llm.packing import OpenBins, assemble_sequences, pack_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
)

WORD_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *"aZé×÷ßÞİΣ09 \t\n\x0b\x0c\r\x1c\x85\xa0 ́̌J.,!<|>_'\x00中",
    *["'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "The", "É"],
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(WORD_TOKENIZER_PATH))


@pytest.fixture(scope="module")
def encoder() -> token_ids.Encoder:
    return token_ids.load_encoder(WORD_TOKENIZER_PATH.read_text())


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def assert_matches_tokenizer(encoder, tokenizer, texts):
    assert [unpack_token_ids(ids) for ids in encoder(pa.array(texts, pa.string()))] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_encoder_matches_tokenizer_on_latin_characters(encoder, tokenizer):
    texts = [f"{c} a{c}b .{c}. {c}{c}1" for c in map(chr, range(0x180))]
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_full_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 16)
    monkeypatch.setattr(token_ids, "CACHED_IDS", 300)
    encoder = token_ids.load_encoder(WORD_TOKENIZER_PATH.read_text())
    for seed in range(20):
        assert_matches_tokenizer(
            encoder, tokenizer, [generate_text(seed % 7, 10 * seed)]
        )


def test_encoder_matches_whitespace_preserving_tokenizer():
    path = WORD_TOKENIZER_PATH.with_name("byte_bpe_50k.json")
    encoder = token_ids.load_encoder(path.read_text())
    assert_matches_tokenizer(
        encoder, Tokenizer.from_file(str(path)), ["The  the\nThe", None, ""]
    )


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bin_placement_matches_naive_best_fit(sizes, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    open_loads = []
    bin_loads = Counter()
    for size in sizes:
        offset = max((load for load in open_loads if load + size <= 20), default=0)
        if offset:
            open_loads.remove(offset)
        if offset + size < 20:
            if len(open_loads) == max_open_bins:
                open_loads.remove(max(open_loads))
            open_loads.append(offset + size)
        bin_id, actual_offset = bins.place(size)
        assert actual_offset == offset == bin_loads[bin_id]
        bin_loads[bin_id] += size


def test_packing_preserves_all_tokens_without_gaps(spark, tokenizer):
    rng, capacity = Random(0), 128
    rows = [
        (n, generate_text(n, rng.randrange(1, 90))) for n in range(400)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows).repartition(3).coalesce(1)
    packed_df = pack_documents(
        docs_df, str(WORD_TOKENIZER_PATH), capacity=capacity, open_bins=64
    )
    chunks = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_tokens = ids[start : start + capacity]
            expected[doc_id, chunk_index, start, len(chunk_tokens), *chunk_tokens] += 1
    assert (
        Counter((*chunk[:4], *unpack_token_ids(chunk.ids)) for chunk in chunks)
        == expected
    )

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for seq_chunks in sequences.values():
        *offsets, length = accumulate((chunk.length for chunk in seq_chunks), initial=0)
        assert [chunk.offset for chunk in seq_chunks] == offsets and length <= capacity
    assert len(sequences) <= 1.01 * ceil(
        sum(chunk.length for chunk in chunks) / capacity
    )

    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        seq_id: b"".join(chunk.ids for chunk in seq_chunks)
        for seq_id, seq_chunks in sequences.items()
    }


def test_packing_handles_empty_input_and_avoids_shuffle(spark, capsys):
    packed_df = pack_documents(documents(spark, []), str(WORD_TOKENIZER_PATH))
    assert packed_df.collect() == [] and "Exchange" not in get_query_plan(
        packed_df, capsys
    )
