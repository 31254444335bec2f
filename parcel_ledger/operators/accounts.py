"""Account-level billing trends and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from parcel_ledger.functions.measures import TOTAL_TYPE, zero_if_null, safe_divide
from parcel_ledger.operators.ranking import with_running_totals
from parcel_ledger.operators.reports import with_invoice_week
from parcel_ledger.sources.scratch import staged


def account_weeks(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``spend`` by account and week, excluding undated lines."""
    account_lines = with_invoice_week(lines.filter(col("account_number").isNotNull()))
    return account_lines.groupBy("account_number", "week_start").agg(
        count("*").alias("line_count"), zero_if_null(F.sum("net_amount")).alias("spend")
    )


def account_weekly_trend(lines: DataFrame) -> DataFrame:
    """Compute weekly spend, week-over-week change and a four-week moving average per account.

    Missing weeks are filled with zeros. The windows run over weekly totals, so partition size is
    bounded by the number of weeks rather than the account's line count.
    """
    week = col("week_start")
    account_window = Window.partitionBy("account_number").orderBy("week_start")
    days_to_next = coalesce(datediff(lead(week).over(account_window), week), lit(7))
    is_billed = col("days_later") == 0
    filled_weeks = (
        account_weeks(lines)
        .withColumn("gap", days_to_next)
        .withColumn("days_later", explode(sequence(lit(0), col("gap") - 7, lit(7))))
        .select(
            "account_number",
            date_add(week, "days_later").alias("week_start"),
            *[
                when(is_billed, col(c)).otherwise(0).alias(c)
                for c in ("line_count", "spend")
            ],
        )
    )
    spend_change = col("spend") - lag("spend").over(account_window)
    rolling_window = account_window.rowsBetween(-3, 0)
    return filled_weeks.withColumns(
        {
            "spend_change": spend_change.cast(TOTAL_TYPE),
            "four_week_avg": safe_divide(
                F.sum("spend").over(rolling_window), count("*").over(rolling_window)
            ),
        }
    )


def account_statement(lines: DataFrame) -> DataFrame:
    """Number lines in billing order and compute a running balance per account and currency."""
    partition_cols = ["account_number", "invoice_currency_code"]
    date_cols = ["invoice_date", "transaction_date"]
    entries = lines.filter(col("account_number").isNotNull()).select(
        "bronze_row_id", *partition_cols, *date_cols, "net_amount"
    )
    # Sorting scans its input twice, so stage the lines to avoid parsing them twice.
    with staged(entries) as entries:
        with_balances = with_running_totals(
            entries,
            partition_cols,
            [*map(asc_nulls_last, date_cols), "bronze_row_id"],
            {"statement_line": lit(1), "running_balance": col("net_amount")},
        )
    return with_balances.select(
        "bronze_row_id",
        *partition_cols,
        "statement_line",
        "invoice_date",
        "net_amount",
        col("running_balance").cast(TOTAL_TYPE),
    )
