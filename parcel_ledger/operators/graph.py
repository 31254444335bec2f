"""Find tree roots and connected components in a logarithmic number of joins.

Every join is between two materialized tables so that adaptive query execution (AQE) can split
skewed keys, such as a placeholder number referenced by a third of all parcels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, greatest, least, lit

from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.operators.combine import union_all
from parcel_ledger.sources.scratch import materialize, storing_only_the_result

# Pointer jumps per pass. Each follows a path from the previous pass, so path length quadruples.
_HOPS_PER_PASS = 3


def _advance_paths(paths: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Extend each path by its endpoint's path, or mark it complete if the endpoint has none."""
    next_hops = jump_table.toDF("via", "onward_node", "onward_depth", "onward_arrived")
    return paths.join(next_hops, col("reached") == col("via"), "left").select(
        "node",
        coalesce("onward_node", "reached").alias("reached"),
        (col("depth") + zero_if_null("onward_depth")).alias("depth"),
        coalesce("onward_arrived", lit(True)).alias("arrived"),
    )


@storing_only_the_result
def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges to ``(node, root, depth)`` by pointer jumping.

    Each node has at most one parent, and roots have none. Nodes in or leading into a cycle are
    omitted.
    """
    active_paths = materialize(parents).select(
        "node",
        col("parent").alias("reached"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("arrived"),
    )
    resolved_paths: list[DataFrame] = []
    while True:
        jump_table = union_all([active_paths, *resolved_paths])
        for _ in range(_HOPS_PER_PASS):
            active_paths = _advance_paths(active_paths, jump_table)
        paths = materialize(active_paths)
        resolved_paths.append(paths.filter("arrived"))
        active_paths = paths.filter(~col("arrived"))
        # Depths are contiguous, so if a pass resolves no paths, only cycles remain.
        any_resolved, all_resolved = paths.agg(
            bool_or("arrived"), bool_and("arrived")
        ).first()
        if all_resolved or not any_resolved:
            return union_all(resolved_paths).select(
                "node", col("reached").alias("root"), "depth"
            )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [col(name) for name in edges.columns]
    canonical_edges = edges.filter(endpoints[0] != endpoints[1]).select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return materialize(canonical_edges.distinct())


def _replace_endpoint_with_root(
    edges: DataFrame, endpoint_col: str, roots: DataFrame
) -> DataFrame:
    joined = edges.join(roots, col(endpoint_col) == col("node"), "left")
    return joined.withColumn(endpoint_col, coalesce("root", endpoint_col)).drop(
        "node", "root"
    )


@storing_only_the_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for an undirected graph given as a two-column edge list.

    Edges with a null endpoint are ignored. ``root`` is the smallest node in the component and has
    no row of its own. Each pass links every node to its smallest neighbour, if smaller than itself,
    and contracts the resulting trees to their roots. Any two passes at least halve the node count.
    """
    edges = _deduplicate_edges(edges)
    root_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        root_mappings.append(roots)
        contracted = _replace_endpoint_with_root(
            _replace_endpoint_with_root(edges, "low", roots), "high", roots
        )
        edges = _deduplicate_edges(contracted)
    if len(root_mappings) <= 1:
        return root_mappings[0] if root_mappings else edges.toDF("node", "root")
    return find_roots(union_all(root_mappings).toDF("node", "parent")).select(
        "node", "root"
    )
