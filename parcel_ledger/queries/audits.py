"""Carrier billing audits: credits, weights, totals and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.operators import audits, credits, duplicates
from parcel_ledger.queries.inputs import CHARGE_KEY_SQL, WITH_LINES_SQL, load_lines


def credit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize credit frequency and amounts by account and month."""
    return credits.credit_frequency(load_lines(spark, folder))


CREDIT_FREQUENCY_SQL = f"""{WITH_LINES_SQL}
SELECT account_number, invoice_month, count(*) AS line_count,
       count(*) FILTER (is_credit) AS credit_lines, avg(is_credit::INTEGER) AS credit_rate,
       count(DISTINCT tracking_number) FILTER (is_credit) AS credited_shipments,
       sum(least(net_amount, 0))::DECIMAL(28, 6) AS total_credits,
       avg(net_amount) FILTER (is_credit) AS avg_credit,
       min(net_amount) FILTER (is_credit) AS largest_credit
FROM lines GROUP BY account_number, invoice_month
"""


def match_credits_to_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Match each shipment credit to the charge it reverses and compute the days between them."""
    return credits.match_credits_to_charges(load_lines(spark, folder))


MATCH_CREDITS_TO_CHARGES_SQL = f"""{WITH_LINES_SQL}, queued AS (
    SELECT *, dense_rank() OVER (
                  ORDER BY tracking_number, account_number, charge_description_code, abs(net_amount)
              ) AS item,
           row_number() OVER (
               PARTITION BY tracking_number, account_number, charge_description_code, net_amount
               ORDER BY invoice_date NULLS LAST, bronze_row_id
           ) AS turn
    FROM lines WHERE line_type = 'shipment_line'
)
SELECT credit.bronze_row_id AS credit_row_id, credit.tracking_number,
       credit.net_amount AS credit_amount, charge.bronze_row_id AS charge_row_id,
       (credit.invoice_date - charge.invoice_date)::INTEGER AS days_to_credit
FROM (FROM queued WHERE net_amount < 0) AS credit
LEFT JOIN (FROM queued WHERE net_amount > 0) AS charge USING (item, turn)
"""


def billed_weight_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize billed weight in excess of the shipper's entered weight, by account and unit."""
    return audits.billed_weight_audit(load_lines(spark, folder))


BILLED_WEIGHT_AUDIT_SQL = f"""{WITH_LINES_SQL}, weighed AS (
    SELECT *, billed_weight::DECIMAL(28, 6) - ceil(entered_weight::DECIMAL(28, 6)) AS excess
    FROM lines
    WHERE entered_weight > 0 AND billed_weight > 0
      AND entered_weight_unit_of_measure = billed_weight_unit_of_measure
)
SELECT account_number, billed_weight_unit_of_measure AS weight_unit, count(*) AS weighed_lines,
       count(*) FILTER (excess > 0) AS uprated_lines, avg((excess > 0)::INTEGER) AS uprated_share,
       sum(greatest(excess, 0))::DECIMAL(28, 6) AS excess_weight,
       coalesce(sum(net_amount) FILTER (excess > 0), 0)::DECIMAL(28, 6) AS uprated_amount
FROM weighed GROUP BY account_number, weight_unit
"""


def fuel_surcharge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each shipment's fuel rate with its invoice date's median and flag overcharges."""
    return audits.fuel_surcharge_audit(load_lines(spark, folder))


FUEL_SURCHARGE_AUDIT_SQL = f"""{WITH_LINES_SQL}, rates AS (
    SELECT tracking_number, invoice_date,
           (sum(net_amount) FILTER (charge_type = 'BASE'))::DECIMAL(28, 6) AS base_amount,
           (sum(net_amount) FILTER (charge_type = 'FUEL'))::DECIMAL(28, 6) AS fuel_amount,
           fuel_amount::DOUBLE / base_amount::DOUBLE AS fuel_rate
    FROM lines
    WHERE line_type = 'shipment_line' AND invoice_date IS NOT NULL AND charge_category_code = 'SHP'
    GROUP BY tracking_number, invoice_date HAVING base_amount > 0 AND fuel_amount IS NOT NULL
)
SELECT *, count(*) OVER peers AS peer_count, median(fuel_rate) OVER peers AS going_rate,
       going_rate * base_amount AS expected_fuel,
       round(fuel_rate - going_rate, 9) > 0.01 AS is_overcharged
FROM rates WINDOW peers AS (PARTITION BY invoice_date)
"""


def invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each invoice's stated total with the sum of its lines."""
    return audits.invoice_reconciliation(load_lines(spark, folder))


INVOICE_RECONCILIATION_SQL = f"""{WITH_LINES_SQL}, stated AS (
    SELECT account_number, invoice_number, invoice_amount AS stated_amount
    FROM lines WHERE invoice_amount IS NOT NULL
    GROUP BY account_number, invoice_number, invoice_amount
    QUALIFY row_number() OVER (
        PARTITION BY account_number, invoice_number ORDER BY count(*) DESC, invoice_amount
    ) = 1
)
SELECT account_number, invoice_number, count(*) AS line_count,
       count(DISTINCT load_event_id) AS load_count, stated_amount,
       sum(net_amount)::DECIMAL(28, 6) AS line_total,
       (line_total - stated_amount)::DECIMAL(28, 6) AS difference,
       CASE WHEN abs(difference) < 0.005 THEN 'MATCH' WHEN difference <> 0 THEN 'MISMATCH'
            ELSE 'UNKNOWN' END AS verdict
FROM lines LEFT JOIN stated USING (account_number, invoice_number)
WHERE account_number IS NOT NULL AND invoice_number IS NOT NULL
GROUP BY account_number, invoice_number, stated_amount
"""


def duplicate_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicates of earlier charges, distinguishing double billing from repeated loads."""
    return duplicates.duplicate_overbilling(load_lines(spark, folder))


DUPLICATE_OVERBILLING_SQL = f"""{WITH_LINES_SQL}
SELECT bronze_row_id, min(bronze_row_id) OVER (PARTITION BY {CHARGE_KEY_SQL}) AS original_row_id,
       load_event_id, account_number, tracking_number, net_amount,
       if(bronze_row_id > min(bronze_row_id) OVER (PARTITION BY {CHARGE_KEY_SQL}, load_event_id),
          'WITHIN_LOAD', 'ACROSS_LOADS') AS copy_kind
FROM lines WHERE line_type = 'shipment_line'
QUALIFY bronze_row_id > original_row_id
"""


def overlapping_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find reissued or overlapping exports that deduplication by content hash cannot detect."""
    return duplicates.overlapping_files(load_lines(spark, folder))


OVERLAPPING_FILES_SQL = f"""{WITH_LINES_SQL}, held AS (
    SELECT *, dense_rank() OVER (ORDER BY {CHARGE_KEY_SQL}) AS charge,
           count(*) OVER (PARTITION BY file_id) AS charges
    FROM (SELECT DISTINCT file_id, {CHARGE_KEY_SQL} FROM lines WHERE line_type = 'shipment_line')
)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, a.charges AS charges_a,
       b.charges AS charges_b, count(*) AS shared_charges,
       count(*) / least(a.charges, b.charges) AS overlap,
       sum(a.net_amount)::DECIMAL(28, 6) AS shared_amount
FROM held AS a JOIN held AS b USING (charge) WHERE a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.charges, b.charges
"""
