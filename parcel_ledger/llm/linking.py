"""Find connected components within groups of any size without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from parcel_ledger.llm.arrays import run_bounds, union_components
from parcel_ledger.llm.frames import stored, rebatch_by_key
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.graph import connected_components
from parcel_ledger.session import get_shuffle_partitions

# Target block size in members and bytes. A task compares at most two blocks at a time.
BLOCK_MEMBERS = 512
BLOCK_BYTES = 8 << 20

# Maximum number of edges contracted per task, which takes about 100 MB of memory.
LINKS_PER_TASK = 1_000_000

# Takes a batch and its cell boundaries, and returns for each row the index of the first row that
# it is connected to in the same cell.
ConnectFn = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if links := list(batches):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(links).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_components(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"id": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def components(links: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each linked non-root id. The root is the component's smallest id.

    Each task contracts a bounded partition of the edges into star graphs, which are then merged
    across partitions in a logarithmic number of joins.
    """
    edges = stored(links.filter(col("id") != col("root")).distinct())
    n_partitions = ceil(edges.count() / LINKS_PER_TASK)
    stars = edges.repartition(n_partitions or 1).mapInArrow(
        _contract_edges, "id long, root long"
    )
    return (
        connected_components(stars).toDF("id", "root")
        if n_partitions > 1
        else stored(stars)
    )


def _count_blocks(condition: Column) -> Column:
    n_members = count_if(condition)
    blocks_by_bytes = least(
        F.sum(when(condition, col("bytes"))) / BLOCK_BYTES, n_members
    )
    return F.ceil(greatest(n_members / BLOCK_MEMBERS, blocks_by_bytes))


def _connect_cells(
    assignments: DataFrame,
    payloads: DataFrame,
    connect: ConnectFn,
    passthrough_columns: list[str],
) -> DataFrame:
    schema = assignments.select(*passthrough_columns, col("id").alias("root")).schema

    def connect_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            roots = connect(batch, run_bounds(batch["cell"].to_numpy()))
            yield batch.select(passthrough_columns).append_column(
                "root", batch["id"].take(roots)
            )

    cells = (
        assignments.join(payloads, "id")
        .repartition("cell")
        .sortWithinPartitions("cell", "id")
    )
    return cells.mapInArrow(connect_partition, schema.toNullable())


def drop_singleton_groups(members: DataFrame) -> DataFrame:
    """Filter ``(group, id, bytes)`` rows to groups with more than one member.

    Add the group's size (``n``), smallest id (``hub``) and block count (``blocks``) to each row.
    """
    group_stats = members.groupBy("group").agg(
        count("*").alias("n"),
        F.min("id").alias("hub"),
        _count_blocks(lit(True)).alias("blocks"),
    )
    non_singletons = group_stats.filter(col("n") > 1)
    return stored(
        join_group_summary(
            members, non_singletons, ["group"], group_size="n", spread_by="id"
        )
    )


def link_within_groups(
    members: DataFrame, payloads: DataFrame, connect: ConnectFn
) -> DataFrame:
    """Return ``(id, root)`` edges with the same connectivity as an all-pairs comparison per group.

    ``members`` is the output of ``drop_singleton_groups``, where ``bytes`` is the size of the
    ``payloads`` row that ``connect`` reads for the id. Large groups are hash-partitioned into
    blocks, and each block is compared internally and with the group's hub. Members connected to the
    hub are resolved, which covers nearly all of a group of duplicates. Only blocks of unresolved
    members are then compared with every other block.
    """
    id_hash = xxhash64("id")
    n_blocks = col("blocks")
    hub_blocks = when(col("id") == col("hub"), sequence(lit(0), n_blocks - 1))
    assignments = members.withColumn(
        "block", explode(hub_blocks.otherwise(array(pmod(id_hash, n_blocks))))
    )
    assignments = assignments.withColumn("cell", xxhash64("group", "block"))
    block_roots = _connect_cells(
        assignments, payloads, connect, ["group", "id", "bytes", "hub", "blocks"]
    )
    is_link = col("id") != col("root")
    block_roots = stored(block_roots.filter(is_link | (n_blocks > 1)))
    links = block_roots.filter(is_link).select("id", "root")

    multi_block_rows = block_roots.filter(n_blocks > 1)
    is_unresolved = col("root") != col("hub")
    if multi_block_rows.filter(is_unresolved).isEmpty():
        return links
    multi_block_rows = multi_block_rows.select(
        "group", "id", "bytes", is_unresolved.alias("is_loose")
    ).distinct()
    cross_block_roots = _connect_cells(
        _replicate_to_block_pairs(multi_block_rows), payloads, connect, ["id"]
    )
    return links.union(cross_block_roots.filter(is_link))


def _replicate_to_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to every block pair that contains it and has an unresolved block."""
    is_unresolved = col("is_loose")
    unresolved_blocks = col("loose")
    resolved_blocks = col("settled")
    group_stats = members.groupBy("group").agg(
        count("*").alias("n"),
        _count_blocks(is_unresolved).alias("loose"),
        _count_blocks(~is_unresolved).alias("settled"),
    )
    with_group_stats = join_group_summary(
        members, group_stats, ["group"], group_size="n", spread_by="id"
    )
    id_hash = xxhash64("id")
    block = when(is_unresolved, pmod(id_hash, unresolved_blocks)).otherwise(
        unresolved_blocks + pmod(id_hash, resolved_blocks)
    )
    partners = sequence(
        lit(0),
        when(is_unresolved, unresolved_blocks + resolved_blocks).otherwise(
            unresolved_blocks
        )
        - 1,
    )
    # Set the partition count explicitly, because the data is small until it is exploded.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    replicated = (
        with_group_stats.filter(unresolved_blocks > 0)
        .repartition(n_partitions, "id")
        .select("group", "id", block.alias("block"), explode(partners).alias("partner"))
        .filter(col("block") != col("partner"))
    )
    cell = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return replicated.select("id", cell.alias("cell"))
