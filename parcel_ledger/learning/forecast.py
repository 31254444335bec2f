"""Forecast each account's spend with a linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from parcel_ledger.functions.measures import zero_if_null, safe_divide
from parcel_ledger.functions.periods import week_index
from parcel_ledger.operators.accounts import account_weeks
from parcel_ledger.sources.scratch import materialize


def forecast_weekly_spend(lines: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Forecast each account's weekly spend by extrapolating a least-squares linear trend.

    Each series runs from the account's first week to the latest week across all accounts. Inactive
    weeks count as 0 and do not affect the regression sums, so no rows are generated for them.
    """
    week = week_index("week_start")
    account_totals = materialize(
        account_weeks(lines)
        .groupBy("account_number")
        .agg(
            F.min(week).alias("first"),
            F.max("week_start").alias("last_billed"),
            F.sum("spend").alias("spend"),
            F.sum(col("spend") * week).alias("spend_by_week"),
        )
    )
    series = account_totals.withColumn(
        "latest", account_totals.agg(F.max("last_billed")).scalar()
    )

    first_week = col("first")
    last_week = week_index("latest")
    history_weeks = last_week - first_week + 1
    n_weeks = history_weeks.cast("double")
    # Use decimal arithmetic to preserve precision: this is a small difference of large sums.
    twice_covariation = 2 * col("spend_by_week") - (first_week + last_week) * col(
        "spend"
    )
    slope = zero_if_null(
        safe_divide(twice_covariation, n_weeks * (n_weeks * n_weeks - 1) / 6)
    )
    weeks_from_midpoint = (n_weeks - 1) / 2 + col("ahead")
    return series.withColumn(
        "ahead", explode(sequence(lit(1), lit(weeks_ahead)))
    ).select(
        "account_number",
        date_add("latest", col("ahead") * 7).alias("week_start"),
        history_weeks.alias("history_weeks"),
        (safe_divide("spend", n_weeks) + slope * weeks_from_midpoint).alias(
            "forecast_amount"
        ),
    )
