"""Build the published reports from curated lines.

Amounts are summed as billed, without currency conversion. Every report is a simple aggregation
with a partial aggregate before the shuffle, so a hot key shuffles only one row per task.
Reports that accept ``extra_aggs`` append them to their own aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from parcel_ledger.functions.charges import (
    CHARGE_KEY,
    CHARGE_TYPES,
    is_accessorial,
    is_tracked,
)
from parcel_ledger.functions.measures import mean, sum_where, totals_by_sign
from parcel_ledger.functions.periods import week_start
from parcel_ledger.schemas import LINEAGE_COLUMNS

# The curated columns required across all reports, and the subset required by weekly spend.
REPORT_INPUT_COLUMNS = (
    *LINEAGE_COLUMNS,
    *CHARGE_KEY,
    "invoice_date",
    "is_credit",
    "charge_type",
)
WEEKLY_INPUT_COLUMNS = (
    "invoice_date",
    "tracking_number",
    "net_amount",
    "is_credit",
    "charge_type",
)

# These can differ between a shipment's lines, so the minimum of each is used.
SHIPMENT_ATTRIBUTE_COLUMNS = ("invoice_date", "invoice_number", "account_number")
SHIPMENT_INPUT_COLUMNS = (
    "tracking_number",
    *SHIPMENT_ATTRIBUTE_COLUMNS,
    "net_amount",
    "is_credit",
)

CREDIT_DETAIL_COLUMNS = (
    "invoice_date",
    "transaction_date",
    "invoice_number",
    "account_number",
    "tracking_number",
    "charge_description",
)


def with_invoice_week(lines: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of the invoice week, and drop lines with no invoice date."""
    dated_df = lines.filter(col("invoice_date").isNotNull())
    return dated_df.withColumn("week_start", week_start("invoice_date"))


def spend_aggregates() -> list[Column]:
    """Return aggregates for the total net amount and its breakdown by sign and by charge type."""
    totals_by_type = [
        sum_where(col("charge_type") == charge_type).alias(
            f"{charge_type.lower()}_amount"
        )
        for charge_type in CHARGE_TYPES
    ]
    return [
        F.sum("net_amount").alias("total_net_amount"),
        *totals_by_sign(),
        *totals_by_type,
    ]


def weekly_spend(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return line count, distinct shipments and spend per invoice week, excluding undated lines."""
    by_week = with_invoice_week(lines).groupBy("week_start")
    return by_week.agg(
        count("*").alias("invoice_line_rows"),
        count_distinct("tracking_number").alias("shipment_count"),
        *spend_aggregates(),
        *extra_aggs,
    )


def shipment_cost(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the total cost per tracking number across all invoices, corrections and credits."""
    by_shipment = lines.filter(is_tracked()).groupBy("tracking_number")
    return by_shipment.agg(
        *[
            F.min(column_name).alias(column_name)
            for column_name in SHIPMENT_ATTRIBUTE_COLUMNS
        ],
        F.sum("net_amount").alias("total_shipment_cost"),
        *totals_by_sign(),
        count("*").alias("line_count"),
        *extra_aggs,
    )


def accessorial_summary(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the count, total and average of each shipment accessorial charge, net of credits."""
    accessorials_df = lines.filter(is_tracked() & is_accessorial())
    return accessorials_df.groupBy("charge_description_code", "charge_description").agg(
        count("*").alias("occurrence_count"),
        F.sum("net_amount").alias("total_amount"),
        mean("net_amount").alias("avg_amount"),
        *extra_aggs,
    )


def credit_lines(lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return all lines with a negative amount. ``extra_columns`` are non-aggregate expressions."""
    credit_amount = col("net_amount").alias("credit_amount")
    return lines.filter("is_credit").select(
        *CREDIT_DETAIL_COLUMNS, credit_amount, *extra_columns
    )


def load_audit_summary(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return line counts, date range and totals for each load that has lines."""
    return lines.groupBy("load_event_id", "file_id").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        count("*").alias("invoice_line_rows"),
        count_if(is_tracked()).alias("shipment_lines"),
        count_if(~is_tracked()).alias("non_shipment_lines"),
        count_if("is_credit").alias("credit_lines"),
        F.min("invoice_date").alias("min_invoice_date"),
        F.max("invoice_date").alias("max_invoice_date"),
        F.sum("net_amount").alias("total_net_amount"),
        *totals_by_sign(),
        *extra_aggs,
    )


def duplicate_charges(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return charges billed more than once, with the count and total of all occurrences."""
    by_charge = lines.filter(is_tracked()).groupBy(*CHARGE_KEY)
    counts_df = by_charge.agg(
        count("*").alias("dup_count"),
        F.sum("net_amount").alias("dup_total_amount"),
        *extra_aggs,
    )
    return counts_df.filter(col("dup_count") > 1)
