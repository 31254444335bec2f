"""Estimate the carrier's list rates from billed base charges."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, floor, pandas_udf, struct

from parcel_ledger.functions.measures import TOTAL_TYPE, zero_if_null
from parcel_ledger.functions.parsing import parse_zone
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.sources.scratch import materialize
from parcel_ledger.workers import register_modules_by_value

register_modules_by_value(__name__)

TARIFF_KEY = ("service_code", "invoice_currency_code", "billed_weight_unit_of_measure")


def _sum_times_weight(col_name: str) -> list[Column]:
    """Sum a column times the weight, split into two aggregates to fit 38-digit decimals."""
    thousands = floor(col("weight") / 1000).cast("decimal(9,0)")
    remainder = (col("weight") % 1000).cast("decimal(9,6)")
    return [
        F.sum(thousands * col(col_name)).alias(f"{col_name}_by_thousands"),
        F.sum(remainder * col(col_name)).alias(f"{col_name}_by_rest"),
    ]


def _solve_least_squares(zone_sums: Iterable[Mapping]) -> list[float]:
    """Fit least-squares coefficients for 1, weight, zone and weight * zone from per-zone sums.

    The normal equations are solved with exact fractions, so detecting collinear terms needs no
    tolerance. A redundant term gets a coefficient of 0, which does not change the fitted values.
    """
    augmented = np.zeros((4, 5), dtype=object)
    for row in zone_sums:
        sums = {name: Fraction(value) for name, value in row.items()}
        sum_squares, sum_products = (
            1000 * sums[f"{name}_by_thousands"] + sums[f"{name}_by_rest"]
            for name in ("weight", "amount")
        )
        zone_terms = np.array([1, sums["zone"]])
        weight_gram = np.array(
            [[sums["lines"], sums["weight"]], [sums["weight"], sum_squares]]
        )
        augmented[:, :4] += np.kron(np.outer(zone_terms, zone_terms), weight_gram)
        augmented[:, 4] += np.kron(zone_terms, np.array([sums["amount"], sum_products]))
    for term in range(4):
        if augmented[term, term]:
            pivot_row = augmented[term] / augmented[term, term]
            augmented -= np.outer(augmented[:, term], pivot_row)
            augmented[term] = pivot_row
    return [float(value) for value in augmented[:, 4]]


def _fit_tariffs(zone_sums: pd.Series) -> pd.Series:
    return zone_sums.map(_solve_least_squares)


def fit_base_rates(lines: DataFrame) -> DataFrame:
    """Predict each base charge's list price from a per-tariff regression on weight and zone.

    A tariff is a combination of service, currency and weight unit. Spark aggregates each tariff
    to one row of sums per zone (at most 1,000), and only those rows are passed to Python.
    """
    zone = parse_zone(col("zone"))
    is_valid_base_charge = (
        (col("charge_type") == "BASE")
        & (col("net_amount") > 0)
        & (col("billed_weight") > 0)
        & zone.isNotNull()
    )
    charges = materialize(
        lines.where(is_valid_base_charge)
        .withColumnRenamed("charge_description_code", "service_code")
        .select(
            "bronze_row_id",
            *TARIFF_KEY,
            zone.alias("zone"),
            col("billed_weight").alias("weight"),
            (col("net_amount") + zero_if_null("incentive_amount")).alias("amount"),
        )
    )
    zone_sums = charges.groupBy(*TARIFF_KEY, "zone").agg(
        count("*").alias("lines"),
        F.sum("weight").alias("weight"),
        F.sum("amount").alias("amount"),
        *_sum_times_weight("weight"),
        *_sum_times_weight("amount"),
    )
    fit_udf = pandas_udf(_fit_tariffs, "array<double>")
    tariff_rates = zone_sums.groupBy(*TARIFF_KEY).agg(
        F.sum("lines").alias("group_lines"),
        fit_udf(collect_list(struct(*zone_sums.drop(*TARIFF_KEY).columns))).alias(
            "rates"
        ),
    )

    charges_with_rates = join_group_summary(
        charges,
        tariff_rates,
        TARIFF_KEY,
        group_size="group_lines",
        spread_by="bronze_row_id",
    )
    rates = col("rates")
    weight = col("weight").cast("double")
    expected_amount = (
        rates[0] + rates[1] * weight + (rates[2] + rates[3] * weight) * col("zone")
    )
    return charges_with_rates.select(
        "bronze_row_id",
        "service_code",
        "group_lines",
        col("amount").cast(TOTAL_TYPE).alias("list_amount"),
        expected_amount.alias("expected_amount"),
    )
