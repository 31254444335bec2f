"""Resolve links between shipments: return chains and multi-parcel consignments.

Inputs come from ``parse_and_classify_lines``, because the curated table omits the link fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from parcel_ledger.functions.charges import is_tracked
from parcel_ledger.functions.measures import TOTAL_TYPE
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.graph import connected_components, find_roots
from parcel_ledger.operators.reports import shipment_cost
from parcel_ledger.operators.shipments import COST_COLUMN
from parcel_ledger.sources.scratch import materialize

LINK_FIELDS = ("lead_shipment_number", "original_tracking_number")


def find_return_chain_roots(lines: DataFrame) -> DataFrame:
    """Find each shipment's root and depth in its chain of returns and reshipments.

    A shipment without a parent is its own root at depth 0. Root and depth are null if the chain
    reaches a cycle. Only shipments with a parent are included in the iterative traversal.
    """
    tracking_number = col("tracking_number")
    original_number = col("original_tracking_number")
    parent = F.min(when(original_number != tracking_number, original_number)).alias(
        "parent"
    )
    shipments = materialize(
        shipment_cost(lines, parent).select(tracking_number, "parent", COST_COLUMN)
    )
    is_root = col("parent").isNull()
    roots_df = find_roots(
        shipments.filter(~is_root).select(tracking_number.alias("node"), "parent")
    )
    return shipments.join(roots_df, tracking_number == col("node"), "left").select(
        tracking_number,
        col("parent").alias("parent_tracking_number"),
        when(is_root, tracking_number)
        .otherwise(col("root"))
        .alias("root_tracking_number"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
        COST_COLUMN,
    )


def group_linked_shipments(lines: DataFrame) -> DataFrame:
    """Assign each shipment to a connected component, with the component's size and total cost.

    Links may pass through tracking numbers that were never billed. ``family_id`` is the smallest
    billed tracking number in the component.
    """
    tracking_number = col("tracking_number")
    links_df = materialize(
        lines.filter(is_tracked())
        .groupBy(tracking_number, *LINK_FIELDS)
        .agg(F.sum("net_amount").alias(COST_COLUMN))
    )
    components_df = connected_components(
        links_df.select(tracking_number, explode(array(*LINK_FIELDS)))
    )
    members_df = materialize(
        links_df.groupBy(tracking_number)
        .agg(F.sum(COST_COLUMN).alias(COST_COLUMN))
        .join(components_df, tracking_number == col("node"), "left")
        .select(
            tracking_number,
            COST_COLUMN,
            coalesce("root", tracking_number).alias("component"),
        )
    )
    summary_df = members_df.groupBy("component").agg(
        F.min(tracking_number).alias("family_id"),
        count("*").alias("family_size"),
        F.sum(COST_COLUMN).cast(TOTAL_TYPE).alias("family_cost"),
    )
    joined_df = join_group_summary(
        members_df,
        summary_df,
        ["component"],
        group_size="family_size",
        spread_by="tracking_number",
    )
    return joined_df.select(tracking_number, "family_id", "family_size", "family_cost")
