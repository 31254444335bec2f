"""Spend by account, period, surcharge and reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.layout import REFERENCE_FIELDS
from parcel_ledger.operators import accounts, spend
from parcel_ledger.queries.inputs import WITH_LINES_SQL, load_lines


def accessorial_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each surcharge's share of monthly shipments and spend."""
    return spend.accessorial_impact(load_lines(spark, folder))


ACCESSORIAL_IMPACT_SQL = f"""{WITH_LINES_SQL}, months AS (
    SELECT invoice_month, count(DISTINCT tracking_number) AS all_shipments,
           sum(net_amount) AS all_spend
    FROM lines WHERE line_type = 'shipment_line' GROUP BY ALL
)
SELECT invoice_month, charge_description_code, count(*) AS occurrence_count,
       count(DISTINCT tracking_number) AS shipments_affected,
       sum(net_amount)::DECIMAL(28, 6) AS total_amount,
       shipments_affected / min(all_shipments) AS shipment_share,
       total_amount::DOUBLE / nullif(min(all_spend), 0) AS spend_share
FROM lines JOIN months USING (invoice_month)
WHERE line_type = 'shipment_line' AND charge_type = 'ACCESSORIAL'
GROUP BY invoice_month, charge_description_code
"""


def spend_by_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend by shipper reference, for reconciliation with orders and cost centres."""
    return spend.spend_by_reference(load_lines(spark, folder))


SPEND_BY_REFERENCE_SQL = f"""{WITH_LINES_SQL}
SELECT account_number,
       CASE {" ".join(f"WHEN {name} IS NOT NULL THEN '{name}'" for name in REFERENCE_FIELDS)} END
           AS reference_field,
       coalesce({", ".join(REFERENCE_FIELDS)}) AS reference_value,
       count(*) AS line_count, count(DISTINCT tracking_number) AS shipment_count,
       sum(net_amount)::DECIMAL(28, 6) AS total_net_amount
FROM lines GROUP BY ALL
"""


def spend_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of spend and discounts over account, month and charge type, per currency."""
    return spend.spend_cube(load_lines(spark, folder))


SPEND_CUBE_SQL = f"""{WITH_LINES_SQL}
SELECT invoice_currency_code,
       grouping(account_number, invoice_month, charge_type)::INTEGER AS rollup_level,
       account_number, invoice_month, charge_type,
       count(*) AS line_count, count(DISTINCT tracking_number) AS shipment_count,
       sum(net_amount)::DECIMAL(28, 6) AS total_net_amount,
       sum(incentive_amount)::DECIMAL(28, 6) AS total_incentive_amount
FROM lines GROUP BY invoice_currency_code, CUBE (account_number, invoice_month, charge_type)
"""


def replay_spend_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly spend as of each ingestion date, reflecting late and reissued files."""
    return spend.replay_spend_history(load_lines(spark, folder))


REPLAY_SPEND_HISTORY_SQL = f"""{WITH_LINES_SQL}, arrivals AS (
    SELECT *, make_timestamp(epoch_us(ingested_at))::DATE AS arrived_on FROM lines
), days AS (
    SELECT DISTINCT week_start, arrived_on AS as_of_date FROM arrivals
)
SELECT week_start, as_of_date, count(DISTINCT arrived_on)::INTEGER AS revision,
       count(*) FILTER (arrived_on = as_of_date) AS new_lines, count(*) AS invoice_line_rows,
       count(DISTINCT tracking_number) AS shipment_count,
       sum(net_amount)::DECIMAL(28, 6) AS total_net_amount
FROM days JOIN arrivals USING (week_start) WHERE arrived_on <= as_of_date
GROUP BY week_start, as_of_date
"""


def approx_shipment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly, trailing-quarter and cumulative distinct shipment counts."""
    return spend.approx_shipment_counts(load_lines(spark, folder))


EXACT_SHIPMENT_COUNTS_SQL = f"""{WITH_LINES_SQL}, billed AS (
    SELECT week_start AS week, tracking_number, count(*) AS line_count
    FROM lines WHERE tracking_number IS NOT NULL GROUP BY ALL
)
SELECT monday, sum(line_count) FILTER (week = monday), count(*) FILTER (week = monday),
       count(DISTINCT tracking_number) FILTER (week >= monday - 12 * 7),
       count(DISTINCT tracking_number)
FROM (SELECT DISTINCT week AS monday FROM billed) JOIN billed ON week <= monday
GROUP BY monday ORDER BY monday
"""


def account_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly spend, week-over-week change and a four-week moving average per account."""
    return accounts.account_weekly_trend(load_lines(spark, folder))


ACCOUNT_WEEKLY_TREND_SQL = f"""{WITH_LINES_SQL}, calendar AS (
    SELECT account_number,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM lines WHERE account_number IS NOT NULL GROUP BY account_number
), weeks AS (
    SELECT account_number, week_start, count(bronze_row_id) AS line_count,
           coalesce(sum(net_amount), 0)::DECIMAL(28, 6) AS spend
    FROM calendar LEFT JOIN lines USING (account_number, week_start) GROUP BY ALL
)
SELECT *, (spend - lag(spend) OVER history)::DECIMAL(28, 6) AS spend_change,
       avg(spend) OVER (history ROWS 3 PRECEDING) AS four_week_avg
FROM weeks WINDOW history AS (PARTITION BY account_number ORDER BY week_start)
"""


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's lines, numbered in billing order, with a running balance."""
    return accounts.account_statement(load_lines(spark, folder))


ACCOUNT_STATEMENT_SQL = f"""{WITH_LINES_SQL}
SELECT bronze_row_id, account_number, invoice_currency_code,
       row_number() OVER billing AS statement_line, invoice_date, net_amount,
       coalesce(sum(net_amount) OVER billing, 0)::DECIMAL(28, 6) AS running_balance
FROM lines WHERE account_number IS NOT NULL
WINDOW billing AS (
    PARTITION BY account_number, invoice_currency_code
    ORDER BY invoice_date NULLS LAST, transaction_date NULLS LAST, bronze_row_id
)
"""
