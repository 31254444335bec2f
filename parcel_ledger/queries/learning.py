"""Machine learning models trained on invoice lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.learning import (
    adjustments,
    anomalies,
    charge_types,
    forecast,
    rates,
    segments,
)
from parcel_ledger.queries.inputs import WITH_LINES_SQL, load_lines

# Default train/test cutoff: models train on invoices before this date and the rest are held out.
TRAIN_BEFORE = date(2025, 6, 1)


def fit_base_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each service's rates by weight and zone, and return base charges with expected amounts."""
    return rates.fit_base_rates(load_lines(spark, folder))


BASE_CHARGES_SQL = f"""{WITH_LINES_SQL}
SELECT bronze_row_id, billed_weight::DOUBLE AS weight, zone::INTEGER AS zone,
       net_amount::DOUBLE + coalesce(incentive_amount, 0) AS amount,
       [charge_description_code, invoice_currency_code, billed_weight_unit_of_measure]::VARCHAR
           AS tariff
FROM lines
WHERE charge_type = 'BASE' AND net_amount > 0 AND billed_weight > 0
  AND regexp_full_match(lines.zone, '[0-9]{{1,3}}')
"""


def suggest_charge_types(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict charge types from description text for unclassified and held-out lines."""
    return charge_types.suggest_charge_types(load_lines(spark, folder), train_before)


LABELLED_LINES_SQL = f"""{WITH_LINES_SQL}
SELECT bronze_row_id, charge_type, charge_description,
       coalesce(charge_type <> 'OTHER' AND invoice_date < '{TRAIN_BEFORE}', false) AS trains
FROM lines
"""


def predict_adjustments(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that each rated shipment later incurs an adjustment charge."""
    return adjustments.predict_adjustments(load_lines(spark, folder), train_before)


LABELLED_SHIPMENTS_SQL = f"""{WITH_LINES_SQL}
SELECT tracking_number, billed_weight::DOUBLE AS weight,
       coalesce(shipments.invoice_date < '{TRAIN_BEFORE}', false) AS is_training,
       EXISTS (FROM lines WHERE tracking_number = shipments.tracking_number
               AND charge_category_code = 'ADJ' AND net_amount > 0) AS adjusted
FROM shipments JOIN rated_lines USING (tracking_number)
"""


def segment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into four segments by their mix of charge types."""
    return segments.segment_accounts(load_lines(spark, folder))


def learned_shipment_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all shipments by a multivariate anomaly score over cost, weight, zone and surcharges."""
    return anomalies.learned_shipment_anomalies(load_lines(spark, folder))


def forecast_weekly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each account's spend for the next four weeks from its linear trend."""
    return forecast.forecast_weekly_spend(load_lines(spark, folder))


FORECAST_WEEKLY_SPEND_SQL = f"""{WITH_LINES_SQL}, dated AS (
    SELECT account_number, net_amount, max(week_start) OVER () AS latest,
           (week_start - latest) // 7 AS week
    FROM lines WHERE account_number IS NOT NULL AND week_start IS NOT NULL
), calendar AS (
    SELECT account_number, latest, unnest(range(min(week), 1)) AS week
    FROM dated GROUP BY account_number, latest
), series AS (
    SELECT account_number, latest, week, coalesce(sum(net_amount), 0) AS spend
    FROM calendar LEFT JOIN dated USING (account_number, latest, week) GROUP BY ALL
), trends AS (
    SELECT account_number, latest, count(*)::INTEGER AS history_weeks, avg(spend) AS level,
           avg(week) AS middle, if(count(*) > 1, regr_slope(spend, week), 0) AS slope,
           unnest([1, 2, 3, 4]) AS ahead
    FROM series GROUP BY account_number, latest
)
SELECT account_number, latest + 7 * ahead AS week_start, history_weeks,
       level + slope * (ahead - middle) AS forecast_amount
FROM trends
"""
