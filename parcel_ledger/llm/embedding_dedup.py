"""Exact cosine similarity self-join of embeddings, using dual-tree traversal of cover trees.

The top level of the tree is distributed: each distinct vector is assigned to the *cell* of its
nearest sampled centre, and each cell is hash-partitioned into blocks with one cover tree per block.
Like node pairs, cell pairs are pruned or fully accepted based on their covering radii. For the
remaining pairs, a task traverses two trees at a time and returns link counts and a spanning forest
instead of materializing the matching pairs.

Trees are hashed into *buckets*. All tree pairs between two buckets form a *tile*, which receives
each tree only once. Tiles run in sequential *waves* to keep shuffle disk usage linear in the input.

Pruning depends on the data. Well-separated clusters are never compared, and a dense cluster of
duplicates is resolved in one step. No exact bound can prune uniformly distributed high-dimensional
vectors: in that case every pair of blocks is compared and the runtime is quadratic.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    stack,
    struct,
    transform,
    xxhash64,
)

from parcel_ledger.llm.arrays import ranges, union_components
from parcel_ledger.llm.cover_tree import (
    SLACK,
    CoverTree,
    build_tree_layout,
    distance,
    find_similar_ranges,
)
from parcel_ledger.llm.frames import stored, iter_rows, use_small_batches
from parcel_ledger.llm.linking import components
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.session import get_shuffle_partitions
from parcel_ledger.sources.scratch import materialize_all, storing_only_the_result

# Target vectors per block, reduced for long vectors so that a block stays near BLOCK_VALUES values.
BLOCK_VECTORS = 4096
BLOCK_VALUES = 1 << 20
# Maximum number of sampled centres to collect and broadcast. They only affect partitioning.
MAX_CENTRES = 1024
# Target trees per bucket, and a minimum bucket count so that small inputs still run in parallel.
SHELF_TREES = 8
MIN_SHELVES = 4
# A wave shuffles about WAVE_COPIES copies per tree, or MIN_WAVE_TREES in total if that is larger.
WAVE_COPIES = 2
MIN_WAVE_TREES = 256

# A cover tree with the ids, keys and duplicate counts of its points.
_LabelledTree = tuple[CoverTree, np.ndarray]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sample_centres(
    points: DataFrame, max_distance: float
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sample unlinked centres per vector length, flagging those sampled more than once."""
    sample_size = min(math.ceil(1.25 * points.count() / BLOCK_VECTORS), MAX_CENTRES)
    samples_by_length = defaultdict(list)
    for row in points.orderBy("key").limit(sample_size).select("vector").collect():
        samples_by_length[len(row.vector)].append(row.vector)
    centres = {}
    for length, vectors in samples_by_length.items():
        unit_vectors = _l2_normalize(np.array(vectors))
        first_neighbour = (
            distance(unit_vectors @ unit_vectors.T) <= max_distance + SLACK
        ).argmax(axis=1)
        centre_indices, sample_counts = np.unique(first_neighbour, return_counts=True)
        centres[length] = unit_vectors[centre_indices], sample_counts > 1
    return centres


def _assign_cells(
    batches: Iterable[pa.RecordBatch], centres: dict, max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``cell`` and its distance from that cell's centre (``away``).

    A centre sampled more than once indicates a dense cluster. Vectors close enough to it to be
    pairwise linked are assigned to a separate, odd-numbered cell.
    """
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            centre_vectors, is_dense = centres.get(length) or (
                np.eye(1, length),
                np.array([False]),
            )
            cosines = _l2_normalize(_to_matrix(rows["vector"])) @ centre_vectors.T
            nearest = cosines.argmax(axis=1)
            distances = distance(cosines.max(axis=1))
            cell = 2 * nearest + (
                is_dense[nearest] & (distances < max_distance / 2 - SLACK)
            )
            yield rows.append_column("cell", pa.array(cell)).append_column(
                "away", pa.array(distances)
            )


def _find_candidate_cell_pairs(
    cells: pa.Table, centres: dict, max_distance: float
) -> pa.Table:
    """Return candidate cell pairs for one vector length; ``whole`` marks fully linked pairs."""
    length, cell, radius = (
        cells[name].to_numpy() for name in ("length", "cell", "radius")
    )
    centre_vectors = (
        centres[length[0]][0][cell // 2] if length[0] in centres else np.ones((1, 1))
    )
    excess = distance(centre_vectors @ centre_vectors.T) - max_distance
    radii = radius + radius[:, None] + SLACK
    i, j = np.nonzero(excess <= radii)
    is_fully_linked = (excess <= -radii)[i, j]
    return pa.table(
        {
            "length": length[i],
            "cell": cell[i],
            "other": cell[j],
            "whole": is_fully_linked,
        }
    )


def _build_tree(block: pa.Table) -> pa.Table:
    block = block.sort_by("id").combine_chunks()
    vectors = _to_matrix(block["vector"].chunk(0))
    order, levels = build_tree_layout(_l2_normalize(vectors))
    labels = np.stack(
        [block[name].to_numpy()[order] for name in ("id", "key", "copies")]
    )
    tree = {"labels": labels, "levels": levels, "vectors": vectors[order]}
    packed = pa.array([{name: array.tobytes() for name, array in tree.items()}])
    return block.select(["length", "cell", "block"])[:1].append_column("tree", packed)


def _unpack_tree(tree: dict[str, bytes], length: int) -> _LabelledTree:
    levels = np.frombuffer(tree["levels"], np.int8)
    item_size = len(tree["vectors"]) // (len(levels) * length)
    vectors = np.frombuffer(tree["vectors"], f"f{item_size}").reshape(-1, length)
    return CoverTree(_l2_normalize(vectors), levels), np.frombuffer(
        tree["labels"], np.int64
    ).reshape(3, -1)


def _join_trees(
    tree: _LabelledTree, other: _LabelledTree, min_cosine: float
) -> pa.RecordBatch:
    """Join two trees and return each linked vector's link count and local component root."""
    (left, left_labels), (right, right_labels) = tree, other
    ids, keys, copies = np.hstack([left_labels, right_labels])
    cumulative_copies = np.append(0, np.cumsum(copies))
    link_deltas = np.zeros(len(ids) + 1, np.int64)
    roots = np.arange(len(ids))
    for left_ranges, right_ranges in find_similar_ranges(left, right, min_cosine):
        right_ranges = right_ranges + len(left.points)
        union_components(roots, left_ranges[0], right_ranges[0])
        for src_ranges, dst_ranges in (
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ):
            match_counts = (
                cumulative_copies[dst_ranges[1]] - cumulative_copies[dst_ranges[0]]
            )
            np.add.at(link_deltas, src_ranges[0], match_counts)
            np.subtract.at(link_deltas, src_ranges[1], match_counts)
            starts, ends = src_ranges[:, np.unique(src_ranges[0], return_index=True)[1]]
            union_components(
                roots, np.repeat(starts, ends - starts), ranges(starts, ends - starts)
            )
    link_counts = np.cumsum(link_deltas[:-1])
    # A self-join reports every link on both sides, so keep only the left side.
    linked_indices = np.flatnonzero(
        link_counts[: len(left.points)] if tree is other else link_counts
    )
    return pa.record_batch(
        {"id": ids, "key": keys, "links": link_counts, "root": ids[roots]}
    ).take(linked_indices)


def _join_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        trees = {}
        for _, tree_id, partner_ids, length, tree in rows:
            trees[tree_id] = _unpack_tree(tree, length)
            for partner_id in partner_ids:
                yield _join_trees(trees[partner_id], trees[tree_id], min_cosine)


def _build_trees(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Build a serialized ``tree`` for each block of each cell, with a unique id in ``number``."""
    cell_keys = ["length", "cell"]
    n_blocks = ceil(col("n") / least(lit(BLOCK_VECTORS), BLOCK_VALUES / col("length")))
    with_cell_stats = join_group_summary(
        points, cells, cell_keys, group_size="n", spread_by="key"
    )
    return stored(
        with_cell_stats.select(
            *cell_keys,
            pmod("key", n_blocks).alias("block"),
            "id",
            "key",
            "copies",
            "vector",
        )
        .groupBy(*cell_keys, "block")
        .applyInArrow(
            _build_tree,
            "length int, cell long, block long, "
            "tree struct<labels binary, levels binary, vectors binary>",
        )
        .withColumn("number", monotonically_increasing_id())
    )


def _plan_tiles(trees: DataFrame, cell_pairs: DataFrame, n_buckets: int) -> DataFrame:
    """List each tile's trees by ``number``, with their equal- or lower-numbered ``partners``."""
    tree_ids = trees.select("length", "cell", "number")
    tree_pairs = (
        cell_pairs.join(tree_ids, ["length", "cell"])
        .repartition(get_shuffle_partitions(trees.sparkSession), "number")
        .join(tree_ids.toDF("length", "other", "partner"), ["length", "other"])
        .filter(col("partner") <= col("number"))
    )
    buckets = [pmod(xxhash64(name), lit(n_buckets)) for name in ("number", "partner")]
    tile = least(*buckets) * n_buckets + greatest(*buckets)
    pair_sides = stack(lit(2), "number", "partner", "partner").alias(
        "number", "partner"
    )
    tile_trees = tree_pairs.select(tile.alias("tile"), pair_sides).groupBy(
        "tile", "number"
    )
    return stored(tile_trees.agg(collect_list("partner").alias("partners")))


def _traverse_tree_pairs(
    trees: DataFrame, cell_pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Run a dual-tree traversal on every pair of trees in the given cell pairs."""
    n_trees = trees.count()
    tiles = _plan_tiles(
        trees, cell_pairs, max(math.ceil(n_trees / SHELF_TREES), MIN_SHELVES)
    )
    n_waves = math.ceil(tiles.count() / max(WAVE_COPIES * n_trees, MIN_WAVE_TREES)) or 1
    join_fn = partial(_join_tiles, min_cosine=min_cosine)

    def run_wave(tile_plan: DataFrame, wave: int) -> DataFrame:
        return (
            tile_plan.filter(pmod(xxhash64("tile"), lit(n_waves)) == wave)
            .join(trees, "number")
            .select("tile", "number", "partners", "length", "tree")
            .repartition(get_shuffle_partitions(trees.sparkSession), "tile")
            .sortWithinPartitions("tile", "number")
            .mapInArrow(join_fn, "id long, key long, links long, root long")
        )

    return stored(
        tiles,
        lambda tile_plan: materialize_all(
            run_wave(tile_plan, wave) for wave in range(n_waves)
        ),
    )


def _link_fully_connected_cells(
    points: DataFrame, cells: DataFrame, cell_pairs: DataFrame
) -> DataFrame:
    """Return link counts and roots for fully linked cell pairs, in the traversal output schema."""
    other_cells = cells.select(
        "length", col("cell").alias("other"), "all_copies", "first_id"
    )
    cell_links = cell_pairs.join(other_cells, ["length", "other"]).join(
        cells.select("length", "cell", "n"), ["length", "cell"]
    )
    cell_links = cell_links.groupBy("length", "cell", "n").agg(
        collect_list(struct("all_copies", "first_id")).alias("gains")
    )
    joined = join_group_summary(
        points, cell_links, ["length", "cell"], group_size="n", spread_by="key"
    )
    return joined.select("id", "key", inline("gains")).toDF(
        "id", "key", "links", "root"
    )


@storing_only_the_result
def link_embeddings(embeddings: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. The
    join is exact, so no link is missed. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and the row with that id is
    marked ``kept``.

    Null, empty and zero vectors, and vectors containing null or non-finite values, have no links.
    Vectors of different lengths are never linked. A row with a null id has no links, gets a null
    component and is kept. Duplicate rows link to each other, and rows with the same id share a
    component. Other columns are ignored.
    """
    if not -1 < min_cosine < 1:
        raise ValueError("min_cosine must lie strictly between -1 and 1")
    use_small_batches(embeddings)
    max_distance = float(distance(min_cosine))
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors hash to the same key.
    vector = transform(vector, lambda value: value + lit(0).cast("float"))
    rows = embeddings.select(col("vec_id").cast("long"), vector).toDF("id", "vector")
    rows = rows.withColumn("key", xxhash64("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)

    distinct = stored(
        rows.filter(is_valid)
        .groupBy("key", "vector", size("vector").alias("length"))
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    centres = embeddings.sparkSession.sparkContext.broadcast(
        _sample_centres(distinct, max_distance)
    )
    schema = distinct.withColumns(
        {"cell": lit(0).cast("long"), "away": lit(0.0)}
    ).schema
    points = stored(
        distinct.mapInArrow(
            lambda batches: _assign_cells(batches, centres.value, max_distance), schema
        )
    )
    cells = stored(
        points.groupBy("length", "cell").agg(
            count("*").alias("n"),
            F.max("away").alias("radius"),
            F.sum("copies").alias("all_copies"),
            F.min("id").alias("first_id"),
        )
    )
    cell_pairs = stored(
        cells.groupBy("length").applyInArrow(
            lambda table: _find_candidate_cell_pairs(
                table, centres.value, max_distance
            ),
            "length int, cell long, other long, whole boolean",
        )
    )
    tree_links = _traverse_tree_pairs(
        _build_trees(points, cells), cell_pairs.filter(~col("whole")), min_cosine
    )
    links = tree_links.union(
        stored(_link_fully_connected_cells(points, cells, cell_pairs.filter("whole")))
    )

    link_counts = links.groupBy("id", "key").agg((F.sum("links") - 1).alias("n_links"))
    summary = distinct.join(link_counts, ["id", "key"]).withColumnRenamed("id", "root")
    rows_with_counts = join_group_summary(
        rows.filter(is_valid),
        summary,
        ["key", "vector"],
        group_size="copies",
        spread_by="id",
    )
    rows_with_counts = stored(rows_with_counts.select("id", "n_links", "root"))
    roots = components(
        links.select("id", "root").union(rows_with_counts.select("id", "root"))
    )
    invalid_rows = rows.filter(~is_valid.eqNullSafe(True)).select("id", lit(0))
    return (
        rows_with_counts.select("id", "n_links")
        .union(invalid_rows)
        .join(roots, "id", "left")
        .select("id", "n_links", coalesce("root", "id"), isnull("root"))
        .toDF("vec_id", "n_links", "component_id", "kept")
    )
