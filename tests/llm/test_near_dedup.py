"""Tests for sketch similarity estimates and for clustering against exact all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcel_ledger.llm import crowds, linking
from parcel_ledger.llm.frames import rebatch_by_key
from parcel_ledger.llm.near_dedup import deduplicate_by_cluster, near_duplicate_classes
from parcel_ledger.llm.set_sketch import JointEstimate, merge, sketch
from tests.builders import make_df
from tests.llm.corpus import (
    documents,
    replace_random_words,
    has_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    label_connected_components,
    split_words,
)


def compute_sketches(sets: np.ndarray) -> np.ndarray:
    return sketch(sets.ravel(), np.full(len(sets), sets.shape[1]), 180)


def make_random_sets(count: int, size: int) -> np.ndarray:
    return np.random.default_rng(size).integers(
        2**64, size=(count, size), dtype=np.uint64
    )


@pytest.mark.parametrize("cut", [0, 1, 20, 2500])
def test_merged_sketches_equal_sketch_of_union(cut):
    sets = make_random_sets(5, 5000)
    assert (
        merge(compute_sketches(sets[:, :cut]), compute_sketches(sets[:, cut:]))
        == compute_sketches(sets)
    ).all()


@pytest.mark.parametrize(
    ("only_left", "both", "only_right"),
    [(15, 170, 15), (0, 17, 3), (200, 600, 400), (9, 0, 9)],
)
def test_joint_estimate_is_unbiased_and_prunes_dissimilar_pairs(
    only_left, both, only_right
):
    sets = make_random_sets(500, only_left + both + only_right)
    jaccard = both / sets.shape[1]
    left = sets[:, : only_left + both]
    right = sets[:, only_left:]
    sizes = [np.full(len(sets), side.shape[1]) for side in (left, right)]
    estimate = JointEstimate(compute_sketches(left), compute_sketches(right), *sizes)
    assert estimate.most_likely().mean() == pytest.approx(jaccard, abs=0.005)
    assert (
        estimate.most_likely().std()
        <= 1.1 * (jaccard * (1 - jaccard) / 180) ** 0.5 + 0.002
    )
    assert (estimate.may_reach(0.85, 1e-6) == (jaccard >= 0.85)).all()


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows: list[tuple]) -> Counter:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and set_a
        and 100 * len(set_a & set_b) >= 85 * len(set_a | set_b)
    ]
    roots = label_connected_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (n, len(shingle_set), roots[n], roots[n] == n)
        for n, shingle_set in shingle_sets
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("crowd", [1000, 4])
def test_clusters_match_brute_force_when_groups_exceed_block_size(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(crowds, "CROWD_MEMBERS", crowd)
    monkeypatch.setattr(crowds, "COMMON_HOLDERS", 6)
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 20)
    original = generate_text(0, 200)
    numbers = [str(number) for number in range(300)]
    texts = [replace_random_words(original, seed, 6 - seed % 7) for seed in range(70)]
    texts += [" ".join(numbers[start : start + 104]) for start in range(100, 190, 6)]
    texts += [" ".join(numbers[:length]) for length in (21, 24, 28)]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, 30)}" for seed in range(2, 40)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, 30)} the end"
        for seed in range(2, 9)
    ]
    texts += [
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "a b c d e",
        "a b c d e a b c d e",
        "",
        "",
    ]
    rows = [
        (n * 37 % 211, text) for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    rows += [
        (None, original),
        (9100, generate_text(1008, 80)),
        (9101, generate_text(2008, 80) + " more"),
    ]
    rows += [(9102, replace_random_words(generate_text(9005, 30_000), 0, 100))]
    actual = near_duplicate_classes(documents(spark, rows), similarity=0.85).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)


def test_skewed_group_with_shared_passage_reduces_to_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(crowds, "CROWD_MEMBERS", 100)
    shingle_sets = [
        (n, [*range(75), *range(100 * (n or 1), 100 * (n or 1) + 25)])
        for n in range(1000)
    ]
    members_df = make_df(
        spark, [(7, n, 1) for n, _ in shingle_sets], "group long, id long, bytes long"
    )
    split_df = crowds.split_skewed_groups(
        linking.drop_singleton_groups(members_df),
        lambda ids: make_df(spark, shingle_sets, "id long, shingles array<long>"),
        Fraction(85, 100),
    )
    assert sorted((row.id, row.n) for row in split_df.collect()) == [(0, 2), (1, 2)]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (3, "c"),
        (3, "b"),
        (4, "a"),
        (4, "a"),
        (None, "x"),
        (None, "x"),
    ]
    clusters_df = make_df(
        spark, [(n, n not in (2, 4)) for n, _ in rows], "doc_id long, kept boolean"
    )
    deduplicated = deduplicate_by_cluster(documents(spark, rows), clusters_df).collect()
    assert Counter(row[:2] for row in deduplicated) == {
        (1, "a"): 1,
        (3, "b"): 1,
        (None, "x"): 2,
    }
    assert has_conflicting_columns(deduplicated)
