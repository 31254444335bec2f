"""Row numbers and running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, spark_partition_id, struct

from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.operators.combine import join_group_summary, join_null_safe
from parcel_ledger.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``measures``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, the
    window runs within each partition, and groups that span partitions are offset by their total
    from the preceding ones. Nulls count as 0. The sort order must have no ties within a group.
    """
    # Range boundaries are sampled, so materialize the partition ids before reading them twice.
    repartitioned_df = df.repartitionByRange(*group_by, *order_by)
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    partition_keys = ["_slice", *group_by]

    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group spans each partition boundary, so this has fewer rows than partitions.
    offsets_df = (
        materialized_df.groupBy(*partition_keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            *partition_keys,
            count("*").over(preceding_window).alias("_earlier_slices"),
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in measures]
            ).alias("_carried"),
        )
        .filter(col("_earlier_slices") > 0)
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: zero_if_null(F.sum(expr).over(running_window))
        + zero_if_null(col("_carried")[name])
        for name, expr in measures.items()
    }
    joined_df = join_null_safe(
        materialized_df, broadcast(offsets_df), partition_keys, "left"
    )
    return joined_df.withColumns(running_totals).drop(
        "_slice", "_earlier_slices", "_carried"
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, for groups too large for one task."""
    return with_running_totals(df, group_by, order_by, {output_column: lit(1)})


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return one row per group with the exact median of its non-null values, as a double.

    Spark's ``median`` collects a group's values in one task. This ranks the distinct values
    instead, and averages the middle one or two.
    """
    counts_df = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .count()
    )
    cumulative_df = with_running_totals(
        counts_df, group_by, [value_column], {"_through": col("count")}
    )
    group_sizes_df = cumulative_df.groupBy(*group_by).agg(F.sum("count").alias("_size"))
    joined_df = join_group_summary(
        cumulative_df,
        group_sizes_df,
        group_by,
        group_size="_size",
        spread_by=value_column,
    )
    preceding_count = col("_through") - col("count")
    middle_df = joined_df.filter(
        col("_size").between(2 * preceding_count, 2 * col("_through"))
    )
    median = (F.min(value_column) + F.max(value_column)).cast("double") / 2
    return middle_df.groupBy(*group_by).agg(median.alias(output_column))
