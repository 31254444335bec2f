"""Spend aggregations for dashboards: by surcharge, reference, period and ingestion date."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    struct,
    when,
)

from parcel_ledger.functions.charges import CHARGE_TYPES, is_accessorial, is_tracked
from parcel_ledger.functions.measures import TOTAL_TYPE, safe_divide
from parcel_ledger.functions.periods import month_start, utc_date, week_index
from parcel_ledger.layout import REFERENCE_FIELDS
from parcel_ledger.operators.combine import union_all
from parcel_ledger.operators.reports import with_invoice_week
from parcel_ledger.sources.scratch import materialize, storing_only_the_result

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
WEEKS_IN_QUARTER = 13

_CURRENCY_COLUMN = "invoice_currency_code"
_DIMENSIONS = ("account_number", "invoice_month", "charge_type")


def accessorial_impact(lines: DataFrame) -> DataFrame:
    """Compute each surcharge's share of monthly shipments and spend."""
    code_column = "charge_description_code"
    # Every line counts towards the monthly total (null code), and surcharge lines also count
    # towards their own code. This computes both aggregation levels in one pass.
    total_code = lit(None).cast("string")
    group_codes = when(is_accessorial(), array(total_code, code_column)).otherwise(
        array(total_code)
    )
    totals = (
        lines.filter(is_tracked() & col("invoice_date").isNotNull())
        .withColumn("invoice_month", month_start("invoice_date"))
        .withColumn(code_column, explode(group_codes))
        .groupBy("invoice_month", code_column)
        .agg(
            count("*").alias("occurrence_count"),
            count_distinct("tracking_number").alias("shipments_affected"),
            F.sum("net_amount").alias("total_amount"),
        )
    )
    month_window = Window.partitionBy("invoice_month")
    shares = {
        name: safe_divide(
            measure,
            F.max(when(col(code_column).isNull(), col(measure))).over(month_window),
        )
        for name, measure in [
            ("shipment_share", "shipments_affected"),
            ("spend_share", "total_amount"),
        ]
    }
    return totals.withColumns(shares).filter(col(code_column).isNotNull())


def spend_by_reference(lines: DataFrame) -> DataFrame:
    """Aggregate spend by account and each line's first non-null shipper reference."""
    candidates = [
        when(
            col(name).isNotNull(),
            struct(
                lit(name).alias("reference_field"), col(name).alias("reference_value")
            ),
        )
        for name in REFERENCE_FIELDS
    ]
    allocated = lines.withColumn("reference", coalesce(*candidates)).select(
        "*", "reference.*"
    )
    return allocated.groupBy(
        "account_number", "reference_field", "reference_value"
    ).agg(
        count("*").alias("line_count"),
        count_distinct("tracking_number").alias("shipment_count"),
        F.sum("net_amount").alias("total_net_amount"),
    )


def _group_by_partial_cube(
    df: DataFrame, fixed_keys: Sequence[str], cube_keys: Sequence[str]
) -> GroupedData:
    """Group by ``fixed_keys`` combined with every subset of ``cube_keys``."""
    subsets = [
        subset
        for size in range(len(cube_keys) + 1)
        for subset in combinations(cube_keys, size)
    ]
    return df.groupingSets(
        [[*fixed_keys, *subset] for subset in subsets], *fixed_keys, *cube_keys
    )


def _cube_shipments(lines: DataFrame) -> DataFrame:
    """Return one row per cube cell and shipment, with a ``shipment_count`` of 1.

    Encoding a shipment's charge types as a bitmask shuffles about a quarter as many rows as a
    distinct count at all eight levels.
    """
    charge_types = lit(list(CHARGE_TYPES))
    type_bit = F.pow(2, array_position(charge_types, col("charge_type")) - 1).cast(
        "int"
    )
    tracked = lines.filter(is_tracked()).withColumn("type_bit", type_bit)
    shipments = _group_by_partial_cube(
        tracked, [_CURRENCY_COLUMN, "tracking_number"], _DIMENSIONS[:-1]
    ).agg(grouping_id().alias("level"), bit_or("type_bit").alias("type_bits"))
    decoded_types = [
        when(col("type_bits").bitwiseAND(1 << bit_index) != 0, name)
        for bit_index, name in enumerate(CHARGE_TYPES)
    ]
    cells = shipments.withColumn("cell", explode(array(*decoded_types, lit("all"))))
    is_total = col("cell") == "all"
    return cells.filter(col("cell").isNotNull()).select(
        _CURRENCY_COLUMN,
        (2 * col("level") + is_total.cast("int")).alias("level"),
        *_DIMENSIONS[:-1],
        when(~is_total, col("cell")).alias("charge_type"),
        lit(1).alias("shipment_count"),
    )


@storing_only_the_result
def spend_cube(lines: DataFrame) -> DataFrame:
    """Build a per-currency cube of spend and discounts over account, month and charge type.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4 = account, 2 = month, 1 = charge
    type) that distinguishes subtotals from null values. Sums are rolled up from the finest grain;
    only distinct shipment counts have to be computed at each level.
    """
    amount_columns = {
        "total_net_amount": "net_amount",
        "total_incentive_amount": "incentive_amount",
    }
    lines = materialize(
        lines.withColumn("invoice_month", month_start("invoice_date")).select(
            _CURRENCY_COLUMN, *_DIMENSIONS, "tracking_number", *amount_columns.values()
        )
    )
    sums = [F.sum(column).alias(column) for column in amount_columns.values()]
    base_totals = lines.groupBy(_CURRENCY_COLUMN, *_DIMENSIONS).agg(
        count("*").alias("line_count"), *sums
    )
    totals = _group_by_partial_cube(base_totals, [_CURRENCY_COLUMN], _DIMENSIONS).agg(
        grouping_id().alias("level"), F.sum("line_count").alias("line_count"), *sums
    )
    level = col("level").cast("int").alias("rollup_level")
    cells = union_all([totals, _cube_shipments(lines)]).groupBy(
        _CURRENCY_COLUMN, level, *_DIMENSIONS
    )
    return cells.agg(
        F.sum("line_count").alias("line_count"),
        count("shipment_count").alias("shipment_count"),
        *[
            F.sum(column).cast(TOTAL_TYPE).alias(name)
            for name, column in amount_columns.items()
        ],
    )


def replay_spend_history(lines: DataFrame) -> DataFrame:
    """Return each invoice week's cumulative totals as of the end of each of its ingestion dates.

    A shipment is counted on the date it is first ingested for a week, so the exact distinct count
    is a running sum like the other metrics.
    """
    dated_lines = with_invoice_week(lines).withColumn("day", utc_date("ingested_at"))
    grouped = dated_lines.withColumn("arrival", col("day")).groupingSets(
        [["week_start", "day"], ["week_start", "tracking_number"]],
        "week_start",
        "day",
        "tracking_number",
    )
    aggregates = grouped.agg(
        F.min("arrival").alias("as_of_date"),
        count("*").alias("lines"),
        F.sum("net_amount").alias("amount"),
    )
    is_day_total = col("day").isNotNull()
    daily_increments = aggregates.groupBy("week_start", "as_of_date").agg(
        F.max(when(is_day_total, col("lines"))).alias("new_lines"),
        F.max(when(is_day_total, col("amount"))).alias("new_amount"),
        count("tracking_number").alias("new_shipments"),
    )
    running_window = Window.partitionBy("week_start").orderBy("as_of_date")
    return daily_increments.select(
        "week_start",
        "as_of_date",
        row_number().over(running_window).alias("revision"),
        "new_lines",
        F.sum("new_lines").over(running_window).alias("invoice_line_rows"),
        F.sum("new_shipments").over(running_window).alias("shipment_count"),
        F.sum("new_amount")
        .over(running_window)
        .cast(TOTAL_TYPE)
        .alias("total_net_amount"),
    )


def approx_shipment_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct shipments per week, over the trailing quarter and to date.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. The lines are scanned
    once, and the windows process one sketch per calendar week regardless of input size.
    """
    weekly_sketches = (
        with_invoice_week(lines.filter(is_tracked()))
        .groupBy("week_start")
        .agg(
            count("*").alias("tracked_lines"),
            hll_sketch_agg("tracking_number", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    running_window = Window.orderBy(week_index("week_start"))
    quarter_window = running_window.rangeBetween(1 - WEEKS_IN_QUARTER, 0)
    merged_sketch = hll_union_agg("sketch")
    return weekly_sketches.select(
        "week_start",
        "tracked_lines",
        hll_sketch_estimate("sketch").alias("week_shipments"),
        hll_sketch_estimate(merged_sketch.over(quarter_window)).alias(
            "trailing_shipments"
        ),
        hll_sketch_estimate(merged_sketch.over(running_window)).alias(
            "to_date_shipments"
        ),
    )
