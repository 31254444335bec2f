"""Tests that the cover-tree similarity join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from math import inf, isfinite, nan

import numpy as np
import pytest

from parcel_ledger.llm import cover_tree, embedding_dedup
from parcel_ledger.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    distance,
    find_similar_ranges,
)
from parcel_ledger.llm.embedding_dedup import link_embeddings
from tests.builders import make_df
from tests.llm.corpus import label_connected_components, with_conflicting_columns


def make_clustered_vectors(seed: int, count: int, length: int) -> np.ndarray:
    """Generate unit vectors around six cluster centres, with noise ranging from zero to large."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(length).normal(size=(6, length))
    noise_scale = rng.choice([0, 1e-7, 0.01, 0.1, 0.25, 0.5, 3], (count, 1))
    points = centres[rng.integers(6, size=count)] + noise_scale * rng.normal(
        size=(count, length)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points: np.ndarray) -> CoverTree:
    order, levels = build_tree_layout(points)
    return CoverTree(points[order], levels)


@pytest.mark.parametrize("length", [2, 8, 64])
def test_levels_satisfy_nesting_covering_and_separation_invariants(length):
    tree = build_cover_tree(make_clustered_vectors(0, 700, length))
    for depth, (upper, lower) in enumerate(pairwise(tree.levels[:-1])):
        assert set(upper.bounds) <= set(lower.bounds)
        assert lower.radii.max() <= 2.0**-depth + 1e-6
        for start, end in pairwise(upper.children):
            centres = tree.points[lower.bounds[start:end]]
            distances = distance(centres @ centres.T)[np.triu_indices(len(centres), 1)]
            assert (distances > 2.0**-depth - 1e-6).all()


@pytest.mark.parametrize("length", [1, 2, 8, 64])
@pytest.mark.parametrize("min_cosine", [-0.3, 0.8, 0.95, 0.9999])
def test_traversal_yields_each_similar_pair_once(length, min_cosine):
    left = build_cover_tree(make_clustered_vectors(1, 300, length))
    right = build_cover_tree(make_clustered_vectors(2, 400, length))
    match_counts = np.zeros((300, 400), int)
    for left_ranges, right_ranges in find_similar_ranges(left, right, min_cosine):
        for left_start, left_end, right_start, right_end in zip(
            *left_ranges, *right_ranges
        ):
            match_counts[left_start:left_end, right_start:right_end] += 1
    assert (match_counts == (left.points @ right.points.T >= min_cosine)).all()


def test_bounds_prune_most_comparisons_for_tight_clusters(monkeypatch):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(10, 32)), 100, 0) + rng.normal(
        0, 0.03, (1000, 32)
    )
    tree = build_cover_tree(points / np.linalg.norm(points, axis=1, keepdims=True))
    comparisons = []
    original_cosines = cover_tree._cosines
    monkeypatch.setattr(
        cover_tree,
        "_cosines",
        lambda *args: comparisons.extend(args[1]) or original_cosines(*args),
    )
    num_pairs = sum(
        (a[1] - a[0]) @ (b[1] - b[0]) for a, b in find_similar_ranges(tree, tree, 0.95)
    )
    assert num_pairs == 100_000 and len(comparisons) < 500


def brute_force(rows: list[tuple]) -> Counter:
    unit_vectors = {
        index: (scaled := np.array(vector) / max(map(abs, vector)))
        / np.linalg.norm(scaled)
        for index, (vec_id, vector) in enumerate(rows)
        if vec_id is not None
        and any(vector or [])
        and all(value is not None and isfinite(value) for value in vector)
    }
    edges = [
        (a, b)
        for a, b in product(unit_vectors, unit_vectors)
        if a != b
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95
    ]
    degrees = Counter(a for a, _ in edges)
    ids = [vec_id for vec_id, _ in rows]
    roots = label_connected_components(ids, [(ids[a], ids[b]) for a, b in edges])
    return Counter(
        (vec_id, degrees[index], roots[vec_id], roots[vec_id] == vec_id)
        for index, vec_id in enumerate(ids)
    )


@pytest.mark.usefixtures("as_if_large")
def test_links_match_brute_force_across_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    dense_cluster = 1 + np.random.default_rng(0).normal(0, 0.02, (200, 8))
    vectors = [
        *make_clustered_vectors(3, 350, 8).tolist(),
        *dense_cluster.tolist(),
        *make_clustered_vectors(4, 30, 3).tolist(),
    ]
    vectors += [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf], [1.0, None]]
    vectors += [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [5.0],
    ]
    vectors += [[0.95 + 1e-12, -(0.0975**0.5)], [0.95 - 1e-12, -(0.0975**0.5)]]
    rows = [
        *enumerate(vectors, start=-5),
        (None, [1.0, 0.0]),
        (7, vectors[12]),
        (8, [2.0, 0.0]),
    ]
    df = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )
    assert Counter(map(tuple, link_embeddings(df).collect())) == brute_force(rows)


@pytest.mark.usefixtures("as_if_large")
def test_uniform_vectors_are_shuffled_in_waves_once_per_tile(spark, monkeypatch):
    shuffled_trees, waves = [], []
    original_plan_tiles = embedding_dedup._plan_tiles
    original_materialize_all = embedding_dedup.materialize_all

    def spy_plan_tiles(*args):
        tiles = original_plan_tiles(*args)
        shuffled_trees.extend(tiles.collect())
        return tiles

    def spy_materialize_all(dfs):
        waves.extend(dfs)
        return original_materialize_all(waves)

    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(embedding_dedup, "MIN_WAVE_TREES", 1)
    monkeypatch.setattr(embedding_dedup, "_plan_tiles", spy_plan_tiles)
    monkeypatch.setattr(embedding_dedup, "materialize_all", spy_materialize_all)
    rows = list(enumerate(np.random.default_rng(0).normal(size=(400, 6)).tolist()))
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    assert Counter(map(tuple, link_embeddings(df).collect())) == brute_force(rows)
    assert len(waves) > 1 and 3 * len(shuffled_trees) < sum(
        len(tree.partners) for tree in shuffled_trees
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1, 0]), (2, [4, 1]), (3, [2, 1]), (4, None)]]
)
def test_handles_empty_and_small_float32_inputs(spark, rows):
    df = make_df(spark, rows, "vec_id long, embedding array<float>")
    assert Counter(map(tuple, link_embeddings(df).collect())) == brute_force(rows)
