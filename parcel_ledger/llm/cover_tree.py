"""Cover trees over unit vectors, with dual-tree search for pairs above a cosine threshold."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from parcel_ledger.llm.arrays import group_indices, ranges, slices_by_weight

# The root covers the sphere. Below it the covering radii are 1, 1/2, 1/4, ..., and 0 at the leaves.
LEAF_LEVEL = 8
# Safety margin for pruning or accepting nodes by a distance bound, well above any rounding error.
SLACK = 1e-6

# Node pairs with at least this many child pairs use a matrix product; others are compared pairwise.
_MATRIX_PAIRS = 512
_MATRIX_ROWS = 256
_VALUES_AT_ONCE = 1 << 18


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily pick uncovered points as centres and assign each point to the first one in range."""
    centres = np.full(len(points), -1)
    for start in range(0, len(points), _MATRIX_ROWS):
        unassigned = start + np.flatnonzero(centres[start:] < 0)
        batch = unassigned[unassigned < start + _MATRIX_ROWS]
        for point, is_near in zip(
            batch, points[batch] @ points[unassigned].T >= 1 - radius**2 / 2
        ):
            if centres[point] < 0:
                covered = unassigned[is_near]
                centres[covered[centres[covered] < 0]] = point
    return centres


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' depth-first order and the first tree level at which each is a centre.

    In this order, a node is a contiguous range of points starting with its centre. Levels are
    nested, and sibling nodes are separated by more than their covering radius.
    """
    order = np.arange(len(points))
    levels = np.full(len(points), LEAF_LEVEL, np.int8)
    levels[0] = 0
    for level in range(1, LEAF_LEVEL):
        bounds = np.append(np.flatnonzero(levels < level), len(points))
        for start, end in pairwise(bounds.tolist()):
            if end - start > 1:
                centres = _assign_centres(points[order[start:end]], 2.0 ** (1 - level))
                centre_order = np.argsort(centres, kind="stable")
                order[start:end] = order[start:end][centre_order]
                levels[
                    start + np.flatnonzero(centres[centre_order] == centre_order)[1:]
                ] = level
    return order, levels


class _Level(NamedTuple):
    # Node i spans points bounds[i]:bounds[i + 1] and child nodes children[i]:children[i + 1].
    bounds: np.ndarray
    children: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A cover tree over depth-first ordered points, storing nodes and actual radii per level."""

    def __init__(self, points: np.ndarray, levels: np.ndarray) -> None:
        self.points = points
        self.levels: list[_Level] = []
        for level in range(LEAF_LEVEL + 1):
            bounds = np.append(np.flatnonzero(levels <= level), len(points))
            covered = np.flatnonzero(levels > level)
            node = np.searchsorted(bounds, covered) - 1
            radii = np.zeros(len(bounds) - 1)
            np.maximum.at(
                radii, node, distance(_cosines(points, covered, points, bounds[node]))
            )
            children = np.searchsorted(np.flatnonzero(levels <= level + 1), bounds)
            self.levels.append(_Level(bounds, children, radii))


def _cosines(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    return np.einsum("ij,ij->i", left[i], right[j])


def _augment_centres(
    tree: CoverTree, level: int, nodes: slice, padding: float, step: int
) -> np.ndarray:
    """Append coordinates to centres so two balls intersect if their dot product is at least 1."""
    radii = tree.levels[level].radii[nodes] + padding
    centres = tree.points[tree.levels[level].bounds[nodes]]
    extra_coords = [radii, *[radii**2 / 2, np.ones_like(radii)][::step]]
    return np.column_stack([centres, *extra_coords]).astype(np.float32)


def _candidate_child_pairs(
    left: CoverTree,
    right: CoverTree,
    level: int,
    a: np.ndarray,
    b: np.ndarray,
    max_dist: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the child pairs of the given node pairs, pruning some that are clearly out of range."""
    first_a = left.levels[level].children[a]
    first_b = right.levels[level].children[b]
    count_a = left.levels[level].children[a + 1] - first_a
    count_b = right.levels[level].children[b + 1] - first_b
    pair_counts = count_a * count_b
    overlap_threshold = 1 - 4 * (left.points.shape[1] + 32) * np.finfo(np.float32).eps
    for k in np.flatnonzero(pair_counts >= _MATRIX_PAIRS):
        rows = _augment_centres(
            left, level + 1, slice(first_a[k], first_a[k] + count_a[k]), max_dist, 1
        )
        columns = _augment_centres(
            right, level + 1, slice(first_b[k], first_b[k] + count_b[k]), 0, -1
        )
        for start in range(0, len(rows), _MATRIX_ROWS):
            overlaps = (
                rows[start : start + _MATRIX_ROWS] @ columns.T >= overlap_threshold
            )
            i, j = np.divmod(np.flatnonzero(overlaps), len(columns))
            yield first_a[k] + start + i, first_b[k] + j
    small_pairs = np.flatnonzero(pair_counts < _MATRIX_PAIRS)
    for batch in slices_by_weight(pair_counts[small_pairs], _VALUES_AT_ONCE):
        k = small_pairs[batch][group_indices(pair_counts[small_pairs[batch]])]
        i, j = np.divmod(ranges(0, pair_counts[small_pairs[batch]]), count_b[k])
        yield first_a[k] + i, first_b[k] + j


def find_similar_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each left-right point pair with similarity of at least ``min_cosine`` exactly once.

    Pairs are encoded as arrays of range starts and ends for each side: every point in a left range
    matches every point in the corresponding right range. Based on the centre distance and radii,
    a node pair is pruned if none of its point pairs can match and accepted if all of them must.
    Only the remaining node pairs are expanded.
    """
    max_dist = distance(min_cosine)
    batch_size = _VALUES_AT_ONCE // left.points.shape[1] + 1

    def visit(
        level: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        level_a = left.levels[level]
        level_b = right.levels[level]
        range_a = level_a.bounds[[a, a + 1]]
        range_b = level_b.bounds[[b, b + 1]]
        cosines = _cosines(left.points, range_a[0], right.points, range_b[0])
        excess = distance(cosines) - max_dist
        radii = level_a.radii[a] + level_b.radii[b] + SLACK
        is_point_pair = (range_a[1] - range_a[0] == 1) & (range_b[1] - range_b[0] == 1)
        is_match = np.where(is_point_pair, cosines >= min_cosine, excess <= -radii)
        if is_match.any():
            yield range_a[:, is_match], range_b[:, is_match]
        if (expand := ~is_point_pair & ~is_match & (excess <= radii)).any():
            for i, j in _candidate_child_pairs(
                left, right, level, a[expand], b[expand], max_dist
            ):
                for k in range(0, len(i), batch_size):
                    yield from visit(
                        level + 1, i[k : k + batch_size], j[k : k + batch_size]
                    )

    return visit(0, np.zeros(1, int), np.zeros(1, int))
