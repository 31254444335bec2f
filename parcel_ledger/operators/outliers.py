"""Detect high-cost shipment outliers by z-score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, when

from parcel_ledger.functions.measures import (
    diff_from_mean,
    population_stddev,
    safe_divide,
    meets_threshold,
)
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.shipments import COST_COLUMN, get_rated_shipments
from parcel_ledger.sources.scratch import materialize, staged

OUTLIER_THRESHOLD = 3.0
MIN_PEERS = 30
PEER_KEY = ("service_code", "zone", "invoice_currency_code")


def _cost_sum_and_count() -> Column:
    """Aggregate a group's non-null costs into a struct of their exact ``total`` and ``count``."""
    return struct(
        F.sum(COST_COLUMN).alias("total"), F.count(COST_COLUMN).alias("count")
    ).alias("totals")


def _deviation_from_mean(totals: Column) -> Column:
    return diff_from_mean(COST_COLUMN, totals["total"], totals["count"])


def _mean(totals: Column) -> Column:
    return safe_divide(totals["total"], totals["count"])


def _compute_cost_stats(costs_df: DataFrame, frequency: Column) -> Column:
    """Return a literal struct of ``total``, ``count`` and ``spread`` (stddev) for non-null costs.

    Rows are weighted by ``frequency``. The mean takes one pass, and the standard deviation another.
    """
    non_null_df = costs_df.filter(col(COST_COLUMN).isNotNull())
    total, count = map(
        lit,
        non_null_df.agg(F.sum(frequency * col(COST_COLUMN)), F.sum(frequency)).first(),
    )
    sum_of_squares = F.sum(
        frequency * F.pow(diff_from_mean(COST_COLUMN, total, count), 2)
    )
    stddev = lit(non_null_df.agg(sqrt(safe_divide(sum_of_squares, count))).first()[0])
    stats_schema = "struct<total: decimal(38,6), count: long, spread: double>"
    return struct(total, count, stddev).cast(stats_schema)


def _z_score(stats: Column) -> Column:
    return safe_divide(_deviation_from_mean(stats), stats["spread"])


def _summary_columns(stats: Column) -> dict[str, Column]:
    return {"avg_cost": _mean(stats), "std_cost": stats["spread"]}


def compute_shipment_cost_stats(shipments: DataFrame) -> DataFrame:
    """Return one row with the mean and population standard deviation of the non-null costs."""
    summary = _summary_columns(_compute_cost_stats(shipments, lit(1)))
    return (
        shipments.sparkSession.range(1, numPartitions=1).withColumns(summary).drop("id")
    )


def score_shipments(shipments: DataFrame) -> DataFrame:
    """Add ``avg_cost``, ``std_cost`` and each shipment's ``z_score``.

    The shipments are never shuffled, but are scanned three times, so pass a materialized table.
    """
    stats = _compute_cost_stats(shipments, lit(1))
    return shipments.withColumns(_summary_columns(stats) | {"z_score": _z_score(stats)})


def shipment_cost_outliers(
    shipments: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return shipments with a z-score of at least ``threshold``. Low-cost outliers are excluded."""
    scored_df = score_shipments(shipments).drop("avg_cost", "std_cost")
    return scored_df.filter(meets_threshold("z_score", threshold))


def repeated_outlier_screen(
    shipments: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find outliers by iterative removal until none remain, so extremes do not mask smaller ones.

    Iterations run on a histogram of distinct costs, not on the shipments. Each one removes only
    the highest costs, so the remaining rows are a filter on the latest z-score and nothing is
    rewritten between iterations.
    """
    non_null_df = shipments.select("tracking_number", COST_COLUMN).filter(
        col(COST_COLUMN).isNotNull()
    )
    costs_df = materialize(non_null_df)
    round_stats: list[Column] = []
    with staged(costs_df.groupBy(COST_COLUMN).count()) as histogram_df:
        remaining_df = histogram_df
        while True:
            stats = _compute_cost_stats(remaining_df, col("count"))
            is_outlier = meets_threshold(_z_score(stats), threshold)
            if remaining_df.filter(is_outlier).isEmpty():
                break
            round_stats.append(stats)
            remaining_df = histogram_df.filter(~is_outlier)

    detections = [
        when(
            meets_threshold(_z_score(stats), threshold),
            struct(lit(round_number), _z_score(stats)),
        )
        for round_number, stats in enumerate(round_stats, start=1)
    ]
    first_detection = coalesce(*detections, lit(None)).cast(
        "struct<found_in_round: int, z_score: double>"
    )
    outliers_df = costs_df.filter(
        meets_threshold(_z_score(round_stats[-1]), threshold)
        if round_stats
        else lit(False)
    )
    return outliers_df.withColumn("finding", first_detection).select(
        *costs_df.columns, "finding.*"
    )


def find_peer_cost_outliers(
    lines: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return high-cost outliers within each peer group of service, zone and currency."""
    rated_df = get_rated_shipments(lines, PEER_KEY).filter(col(COST_COLUMN).isNotNull())
    shipments = materialize(rated_df.select("tracking_number", *PEER_KEY, COST_COLUMN))
    totals = col("totals")

    def join_peer_stats(stats_df: DataFrame) -> DataFrame:
        eligible_df = stats_df.withColumn("peer_count", totals["count"]).filter(
            totals["count"] >= min_peers
        )
        return join_group_summary(
            shipments,
            eligible_df,
            PEER_KEY,
            group_size="peer_count",
            spread_by="tracking_number",
        )

    with_totals_df = join_peer_stats(
        shipments.groupBy(*PEER_KEY).agg(_cost_sum_and_count())
    )
    peer_stats_df = with_totals_df.groupBy(*PEER_KEY, totals).agg(
        population_stddev(_deviation_from_mean(totals)).alias("spread")
    )
    scored_df = join_peer_stats(peer_stats_df).select(
        *shipments.columns,
        "peer_count",
        _mean(totals).alias("peer_avg_cost"),
        safe_divide(_deviation_from_mean(totals), "spread").alias("z_score"),
    )
    return scored_df.filter(meets_threshold("z_score", threshold))
