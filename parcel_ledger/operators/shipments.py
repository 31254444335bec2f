"""Shipment cost analysis by service, weight, destination and account."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from parcel_ledger.functions.charges import RESIDENTIAL_CODES, is_accessorial
from parcel_ledger.functions.measures import TOTAL_TYPE, mean, safe_divide, sum_where
from parcel_ledger.functions.periods import month_start
from parcel_ledger.operators.combine import join_null_safe
from parcel_ledger.operators.ranking import exact_median
from parcel_ledger.operators.reports import shipment_cost
from parcel_ledger.sources.scratch import materialize, storing_only_the_result

COST_COLUMN = "total_shipment_cost"
COST_QUANTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}


def _drop_null_costs(shipments: DataFrame) -> DataFrame:
    return shipments.filter(col(COST_COLUMN).isNotNull())


def _cost_aggregates() -> list[Column]:
    return [
        F.count("*").alias("shipment_count"),
        F.sum(COST_COLUMN).cast(TOTAL_TYPE).alias("total_cost"),
        mean(COST_COLUMN).alias("avg_cost"),
    ]


def build_shipments_with_rating(
    lines: DataFrame, fields: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``shipment_cost`` with an ``is_rated`` flag and ``fields`` from the rated line.

    The rated line is a shipment's first line with a positive billed weight. Its charge code
    identifies the service and can be requested as the field ``service_code``.
    """
    with_service = lines.withColumn("service_code", col("charge_description_code"))
    rated_line = when(col("billed_weight") > 0, struct("bronze_row_id", *fields))
    shipments = shipment_cost(
        with_service, F.min(rated_line).alias("_rated"), *extra_aggs
    )
    return (
        shipments.withColumn("is_rated", col("_rated").isNotNull())
        .withColumns({field: col("_rated")[field] for field in fields})
        .drop("_rated")
    )


def get_rated_shipments(
    lines: DataFrame, fields: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the shipments from ``build_shipments_with_rating`` that have a rated line."""
    return build_shipments_with_rating(lines, fields, *extra_aggs).filter("is_rated")


def shipment_cost_drivers(lines: DataFrame, band_width: int = 5) -> DataFrame:
    """Aggregate shipment cost by service, zone, weight unit and weight band (upper bound)."""
    fields = ["service_code", "zone", "billed_weight_unit_of_measure", "billed_weight"]
    weight_band = (ceil(col("billed_weight") / band_width) * band_width).cast("long")
    grouped = _drop_null_costs(get_rated_shipments(lines, fields)).groupBy(
        "service_code",
        "zone",
        col("billed_weight_unit_of_measure").alias("weight_unit"),
        weight_band.alias("weight_band"),
    )
    cost_per_weight = safe_divide(F.sum(COST_COLUMN), F.sum("billed_weight"))
    return grouped.agg(*_cost_aggregates(), cost_per_weight.alias("cost_per_weight"))


@storing_only_the_result
def residential_vs_commercial(lines: DataFrame) -> DataFrame:
    """Compute monthly shipment count and total, mean and exact median cost by delivery type."""
    keys = ["invoice_month", "delivery_type"]
    shipments = shipment_cost(
        lines,
        bool_or(col("charge_description_code").isin(*RESIDENTIAL_CODES)).alias(
            "to_home"
        ),
        sum_where(is_accessorial()).alias("surcharges"),
    )
    deliveries = materialize(
        _drop_null_costs(shipments).select(
            month_start("invoice_date").alias("invoice_month"),
            when(col("to_home"), "RESIDENTIAL")
            .otherwise("COMMERCIAL")
            .alias("delivery_type"),
            COST_COLUMN,
            "surcharges",
        )
    )
    surcharges = F.sum("surcharges").cast(TOTAL_TYPE).alias("accessorial_amount")
    totals = deliveries.groupBy(*keys).agg(*_cost_aggregates(), surcharges)
    medians = exact_median(deliveries, keys, COST_COLUMN, "median_cost")
    return join_null_safe(totals, medians, keys).select(
        *keys,
        "shipment_count",
        "total_cost",
        "avg_cost",
        "median_cost",
        "accessorial_amount",
    )


def delivery_performance(lines: DataFrame) -> DataFrame:
    """Summarize transit days and shipment cost by service, zone and ship month.

    Shipments whose delivery date is null or precedes the shipment date are counted separately.
    Percentiles are exact and are computed from a histogram with one row per transit day count.
    """
    keys = ["service_code", "zone", "ship_month"]
    days, count = col("days"), col("shipments")
    histogram = (
        get_rated_shipments(
            lines, ["service_code", "zone", "shipment_date", "delivery_date"]
        )
        .filter(col("shipment_date").isNotNull())
        .withColumn("ship_month", month_start("shipment_date"))
        .groupBy(*keys, datediff("delivery_date", "shipment_date").alias("days"))
        .agg(F.count("*").alias("shipments"), F.sum(COST_COLUMN).alias("cost"))
    )
    window = Window.partitionBy(*keys)
    delivered_count = F.sum(when(days >= 0, count))
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": delivered_count.over(window.orderBy(days)),
            "delivered": delivered_count.over(window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * col("so_far") >= percent * col("delivered")
        return F.min(when(meets_threshold, days)).alias(f"p{percent}_days")

    return cumulative_histogram.groupBy(*keys).agg(
        F.sum(count).alias("shipment_count"),
        F.sum("cost").cast(TOTAL_TYPE).alias("total_cost"),
        sum_where(days.isNull(), count).alias("unconfirmed_count"),
        sum_where(days < 0, count).alias("misdated_count"),
        sum_where(days >= 0, count).alias("delivered_count"),
        safe_divide(sum_where(days >= 0, days * count), delivered_count).alias(
            "avg_days"
        ),
        percentile(50),
        percentile(95),
    )


def spend_change_bridge(lines: DataFrame) -> DataFrame:
    """Split month-over-month cost change into volume, mix and price, per account and currency.

    ``cost_at_new_volume`` prices the current month's shipments at the prior month's mean cost.
    ``cost_at_new_mix`` uses the prior mean for their service and zone, or their actual cost if
    that segment is new. The remaining difference to ``total_cost`` is the price effect.
    """
    account_keys = ["account_number", "invoice_currency_code"]
    segment_keys = ["service_code", "zone"]
    shipments = _drop_null_costs(
        get_rated_shipments(lines, ["invoice_currency_code", *segment_keys])
    )
    monthly = (
        shipments.filter(col("invoice_date").isNotNull())
        .groupBy(
            *account_keys, *segment_keys, month_start("invoice_date").alias("month")
        )
        .agg(F.count("*").alias("shipments"), F.sum(COST_COLUMN).alias("cost"))
    )
    # Emit each monthly row twice: for its own month and as the next month's prior period.
    is_prior = col("ahead") == 1
    month_pairs = (
        monthly.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            *account_keys,
            *segment_keys,
            add_months("month", "ahead").alias("invoice_month"),
        )
        .agg(
            sum_where(is_prior, "shipments").alias("old_count"),
            sum_where(is_prior, "cost").alias("old_cost"),
            sum_where(~is_prior, "shipments").alias("new_count"),
            sum_where(~is_prior, "cost").alias("new_cost"),
        )
    )
    cost_at_prior_price = coalesce(
        col("new_count") * safe_divide("old_cost", "old_count"), "new_cost"
    )
    prior_avg_cost = safe_divide(F.sum("old_cost"), F.sum("old_count"))
    bridges = month_pairs.groupBy(*account_keys, "invoice_month").agg(
        F.sum("old_count").alias("prior_count"),
        F.sum("new_count").alias("shipment_count"),
        F.sum("old_cost").cast(TOTAL_TYPE).alias("prior_cost"),
        (F.sum("new_count") * prior_avg_cost).alias("cost_at_new_volume"),
        F.sum(cost_at_prior_price).alias("cost_at_new_mix"),
        F.sum("new_cost").cast(TOTAL_TYPE).alias("total_cost"),
    )
    return bridges.filter("prior_count > 0 AND shipment_count > 0")


def top_shipments_per_account(shipments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each account's highest-cost shipments with their share of its total spend.

    Spark applies the rank limit within each task before the shuffle, so even a large account
    shuffles at most ``top_n`` rows per task.
    """
    valid_shipments = _drop_null_costs(shipments).filter(
        col("account_number").isNotNull()
    )
    rank_window = Window.partitionBy("account_number").orderBy(
        desc(COST_COLUMN), "tracking_number"
    )
    ranked = valid_shipments.withColumn("cost_rank", row_number().over(rank_window))
    account_totals = valid_shipments.groupBy("account_number").agg(
        F.sum(COST_COLUMN).alias("account_cost")
    )
    top_shipments = ranked.filter(col("cost_rank") <= top_n).join(
        account_totals, "account_number"
    )
    share = safe_divide(COST_COLUMN, "account_cost").alias("account_share")
    return top_shipments.select(
        "account_number", "cost_rank", "tracking_number", COST_COLUMN, share
    )


def approx_cost_quantiles(
    shipments: DataFrame,
    quantiles: Mapping[str, float] = COST_QUANTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate cost quantiles per account using mergeable, bounded-size sketches.

    Each estimate is one of the account's actual costs, with a relative rank error of about
    ``1 / accuracy``.
    """
    costs = _drop_null_costs(shipments).select("account_number", COST_COLUMN)
    estimates = percentile_approx(COST_COLUMN, list(quantiles.values()), accuracy)
    account_quantiles = costs.groupBy("account_number").agg(
        F.count("*").alias("shipment_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )

    # The sketches store doubles, so look up the exact value of the rare cost that loses precision.
    rounded = col(COST_COLUMN).cast("double").cast(TOTAL_TYPE)
    exact_costs = (
        costs.filter(rounded != col(COST_COLUMN))
        .groupBy("account_number", rounded.alias("rounded"))
        .agg(F.min(COST_COLUMN).alias("original"))
    )
    for name in quantiles:
        lookup = exact_costs.withColumnRenamed("rounded", name)
        joined = join_null_safe(
            account_quantiles, lookup, ["account_number", name], "left"
        )
        account_quantiles = joined.withColumn(name, coalesce("original", name)).drop(
            "original"
        )
    return account_quantiles
