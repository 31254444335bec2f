"""Carrier credit frequency and credit-to-charge matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    when,
)

from parcel_ledger.functions.charges import is_tracked
from parcel_ledger.functions.measures import mean, zero_if_null, safe_divide
from parcel_ledger.functions.periods import month_start
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.ranking import with_row_number
from parcel_ledger.sources.scratch import staged


def credit_frequency(lines: DataFrame) -> DataFrame:
    """Aggregate credit counts, rates and amounts by account and invoice month."""
    is_credit = col("is_credit")
    credit_amount = when(is_credit, col("net_amount"))
    grouped = lines.groupBy(
        "account_number", month_start("invoice_date").alias("invoice_month")
    )
    return grouped.agg(
        count("*").alias("line_count"),
        count(credit_amount).alias("credit_lines"),
        safe_divide(count(credit_amount), count("net_amount")).alias("credit_rate"),
        count_distinct(when(is_credit, col("tracking_number"))).alias(
            "credited_shipments"
        ),
        zero_if_null(F.sum(credit_amount)).alias("total_credits"),
        mean(credit_amount).alias("avg_credit"),
        F.min(credit_amount).alias("largest_credit"),
    )


def match_credits_to_charges(lines: DataFrame) -> DataFrame:
    """Match each tracked credit to the charge it reverses, if any.

    Within each shipment, account, charge code and absolute amount, the k-th credit reverses the
    k-th charge. Joining on that row number keeps the match one-to-one even with duplicate lines.
    """
    item_key = ["tracking_number", "account_number", "charge_description_code", "size"]
    is_credit = col("is_credit")
    transactions = (
        lines.filter(is_tracked() & (col("net_amount") != 0))
        .withColumn("size", F.abs("net_amount"))
        .select("bronze_row_id", *item_key, "is_credit", "invoice_date")
    )
    with staged(transactions) as transactions:
        items = transactions.groupBy(*item_key).agg(
            F.min(when(is_credit, col("bronze_row_id"))).alias("item_id"),
            count("*").alias("item_lines"),
        )
        # Few items have credits, so filter to their lines before sorting.
        credited_lines = join_group_summary(
            transactions,
            items.filter(col("item_id").isNotNull()),
            item_key,
            group_size="item_lines",
            spread_by="bronze_row_id",
        )
        billing_order = [asc_nulls_last("invoice_date"), "bronze_row_id"]
        ranked = with_row_number(
            credited_lines, "turn", ["item_id", "is_credit"], billing_order
        )

    charges = ranked.filter(~is_credit).select(
        "item_id",
        "turn",
        col("bronze_row_id").alias("charge_row_id"),
        col("invoice_date").alias("charged_on"),
    )
    pairs = ranked.filter(is_credit).join(charges, ["item_id", "turn"], "left")
    return pairs.select(
        col("bronze_row_id").alias("credit_row_id"),
        "tracking_number",
        (-col("size")).alias("credit_amount"),
        "charge_row_id",
        datediff("invoice_date", "charged_on").alias("days_to_credit"),
    )
