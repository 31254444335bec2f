"""Carrier invoice audits and supporting evidence for disputes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, struct, when

from parcel_ledger.functions.charges import is_tracked
from parcel_ledger.functions.measures import TOTAL_TYPE, safe_divide, sum_where
from parcel_ledger.operators.combine import join_group_summary, join_lookup
from parcel_ledger.operators.ranking import exact_median
from parcel_ledger.operators.shipments import COST_COLUMN
from parcel_ledger.sources.scratch import materialize

HALF_A_CENT = Decimal("0.005")


def billed_weight_audit(lines: DataFrame) -> DataFrame:
    """Summarize lines billed above their rounded-up entered weight, by account and weight unit."""
    entered = col("entered_weight")
    billed = col("billed_weight")
    unit = col("billed_weight_unit_of_measure")
    is_comparable = (
        (entered > 0) & (billed > 0) & (col("entered_weight_unit_of_measure") == unit)
    )
    comparable_lines = lines.filter(is_comparable).withColumn(
        "excess", billed - ceil(entered)
    )
    is_uprated = col("excess") > 0
    return comparable_lines.groupBy("account_number", unit.alias("weight_unit")).agg(
        count("*").alias("weighed_lines"),
        count_if(is_uprated).alias("uprated_lines"),
        safe_divide(count_if(is_uprated), count("*")).alias("uprated_share"),
        sum_where(is_uprated, "excess").cast(TOTAL_TYPE).alias("excess_weight"),
        sum_where(is_uprated).alias("uprated_amount"),
    )


def fuel_surcharge_audit(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare each shipment's fuel surcharge rate with the median rate for its invoice date.

    The rate is fuel charges divided by base charges as originally billed, excluding corrections
    and returns. ``is_overcharged`` is true if it exceeds the median by more than ``tolerance``.
    """
    shipment_lines = lines.filter(is_tracked() & (col("charge_category_code") == "SHP"))
    amount_aggs = [
        F.sum(when(col("charge_type") == charge_type, col("net_amount"))).alias(name)
        for name, charge_type in {"base_amount": "BASE", "fuel_amount": "FUEL"}.items()
    ]
    rates = materialize(
        shipment_lines.dropna(subset="invoice_date")
        .groupBy("tracking_number", "invoice_date")
        .agg(*amount_aggs)
        .filter((col("base_amount") > 0) & col("fuel_amount").isNotNull())
        .withColumn("fuel_rate", safe_divide("fuel_amount", "base_amount"))
    )
    peer_counts = rates.groupBy("invoice_date").agg(count("*").alias("peer_count"))
    medians = exact_median(rates, ["invoice_date"], "fuel_rate", "going_rate")
    daily_stats = peer_counts.join(medians, "invoice_date")
    rates_with_median = join_group_summary(
        rates,
        daily_stats,
        ["invoice_date"],
        group_size="peer_count",
        spread_by="tracking_number",
    )
    return rates_with_median.withColumns(
        {
            "expected_fuel": col("going_rate") * col("base_amount"),
            "is_overcharged": F.round(col("fuel_rate") - col("going_rate"), 9)
            > tolerance,
        }
    )


def invoice_reconciliation(
    lines: DataFrame, tolerance: Decimal = HALF_A_CENT
) -> DataFrame:
    """Reconcile each invoice's stated total (the mode across its lines) with its line total."""
    invoice_key = ["account_number", "invoice_number"]
    # Grouping sets count an invoice's lines by load and by stated amount in a single pass.
    subtotals = (
        lines.dropna(subset=invoice_key)
        .groupingSets(
            [[*invoice_key, "load_event_id"], [*invoice_key, "invoice_amount"]],
            *invoice_key,
            "load_event_id",
            "invoice_amount",
        )
        .agg(count("*").alias("lines"), F.sum("net_amount").alias("amount"))
    )
    is_load_subtotal = col("load_event_id").isNotNull()
    stated_amount = col("invoice_amount")
    mode_sort_key = when(
        stated_amount.isNotNull(), struct(-col("lines"), stated_amount)
    )
    invoices = subtotals.groupBy(*invoice_key).agg(
        F.sum(when(is_load_subtotal, col("lines"))).alias("line_count"),
        count("load_event_id").alias("load_count"),
        F.min(mode_sort_key)["invoice_amount"].alias("stated_amount"),
        F.sum(when(is_load_subtotal, col("amount")))
        .cast(TOTAL_TYPE)
        .alias("line_total"),
    )
    difference = (col("line_total") - col("stated_amount")).cast(TOTAL_TYPE)
    match_status = (
        when(difference.isNull(), "UNKNOWN")
        .when(F.abs(difference) < lit(tolerance), "MATCH")
        .otherwise("MISMATCH")
    )
    return invoices.withColumns({"difference": difference, "verdict": match_status})


def outlier_lineage(
    lines: DataFrame, outliers: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each line of the outlier shipments with its cost share and source file."""
    outlier_lines = join_group_summary(
        lines.dropna(subset="tracking_number"),
        outliers.select("tracking_number", COST_COLUMN, "line_count"),
        ["tracking_number"],
        group_size="line_count",
        spread_by="bronze_row_id",
    )
    details = outlier_lines.select(
        "bronze_row_id",
        "tracking_number",
        COST_COLUMN,
        "charge_type",
        "charge_description",
        "net_amount",
        safe_divide("net_amount", COST_COLUMN).alias("cost_share"),
        "load_event_id",
        "row_number",
        "file_id",
    )
    source_files = registry.select("file_id", "original_filename", "file_hash_sha256")
    lineage = join_lookup(
        materialize(details), source_files, "file_id", spread_by="bronze_row_id"
    )
    return lineage.drop("file_id")
