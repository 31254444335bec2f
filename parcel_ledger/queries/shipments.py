"""Shipment cost analysis by shipment attributes and across linked shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.operators import links, shipments
from parcel_ledger.operators.reports import shipment_cost
from parcel_ledger.operators.shipments import COST_COLUMN
from parcel_ledger.queries.inputs import WITH_LINES_SQL, load_lines


def shipment_cost_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate shipment cost by service, zone and weight band."""
    return shipments.shipment_cost_drivers(load_lines(spark, folder))


SHIPMENT_COST_DRIVERS_SQL = f"""{WITH_LINES_SQL}
SELECT charge_description_code AS service_code, zone, billed_weight_unit_of_measure AS weight_unit,
       (ceil(billed_weight)::BIGINT + 4) // 5 * 5 AS weight_band,
       count(*) AS shipment_count, sum({COST_COLUMN})::DECIMAL(28, 6) AS total_cost,
       avg({COST_COLUMN}) AS avg_cost, sum({COST_COLUMN})::DOUBLE / sum(billed_weight) AS cost_per_weight
FROM shipments JOIN rated_lines USING (tracking_number)
WHERE {COST_COLUMN} IS NOT NULL GROUP BY ALL
"""


def residential_vs_commercial(spark: SparkSession, folder: str) -> DataFrame:
    """Compare residential and commercial delivery costs by month."""
    return shipments.residential_vs_commercial(load_lines(spark, folder))


RESIDENTIAL_VS_COMMERCIAL_SQL = f"""{WITH_LINES_SQL}, deliveries AS (
    SELECT min(invoice_month) AS invoice_month, sum(net_amount) AS cost,
           if(bool_or(charge_description_code IN ('RES', 'HRS')), 'RESIDENTIAL', 'COMMERCIAL')
               AS delivery_type,
           sum(net_amount) FILTER (charge_type = 'ACCESSORIAL') AS surcharges
    FROM lines WHERE line_type = 'shipment_line' GROUP BY tracking_number
)
SELECT invoice_month, delivery_type, count(*) AS shipment_count,
       sum(cost)::DECIMAL(28, 6) AS total_cost, avg(cost) AS avg_cost,
       median(cost::DOUBLE) AS median_cost,
       coalesce(sum(surcharges), 0)::DECIMAL(28, 6) AS accessorial_amount
FROM deliveries WHERE cost IS NOT NULL GROUP BY ALL
"""


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transit time and cost by service, zone and month."""
    return shipments.delivery_performance(load_lines(spark, folder))


DELIVERY_PERFORMANCE_SQL = f"""{WITH_LINES_SQL}, sent AS (
    SELECT charge_description_code AS service_code, zone, {COST_COLUMN}, delivery_date, shipment_date,
           date_trunc('month', shipment_date)::DATE AS ship_month,
           if(delivery_date >= shipment_date, delivery_date - shipment_date, NULL)::INTEGER AS days
    FROM shipments JOIN rated_lines USING (tracking_number) WHERE shipment_date IS NOT NULL
)
SELECT service_code, zone, ship_month, count(*) AS shipment_count,
       sum({COST_COLUMN})::DECIMAL(28, 6) AS total_cost,
       count(*) - count(delivery_date) AS unconfirmed_count,
       count(*) FILTER (delivery_date < shipment_date) AS misdated_count,
       count(days) AS delivered_count, avg(days) AS avg_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS p50_days,
       list(days ORDER BY days NULLS LAST)[(count(days) * 95 + 99) // 100] AS p95_days
FROM sent GROUP BY service_code, zone, ship_month
"""


def spend_change_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each account's month-over-month cost change into volume, mix and price effects."""
    return shipments.spend_change_bridge(load_lines(spark, folder))


SPEND_CHANGE_BRIDGE_SQL = f"""{WITH_LINES_SQL}, costed AS (
    SELECT shipments.account_number, invoice_currency_code, charge_description_code, zone,
           date_trunc('month', shipments.invoice_date)::DATE AS invoice_month, {COST_COLUMN} AS cost
    FROM shipments JOIN rated_lines USING (tracking_number)
    WHERE {COST_COLUMN} IS NOT NULL AND shipments.invoice_date IS NOT NULL
), compared AS (
    SELECT *, count(*) OVER account AS prior_count, sum(cost) OVER account AS prior_cost,
           coalesce(avg(cost) OVER segment, cost::DOUBLE) AS at_prior_price
    FROM (SELECT *, 12 * year(invoice_month) + month(invoice_month) AS month_index FROM costed)
    WINDOW account AS (
        PARTITION BY account_number, invoice_currency_code
        ORDER BY month_index RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    ), segment AS (
        PARTITION BY account_number, invoice_currency_code, charge_description_code, zone
        ORDER BY month_index RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    )
)
SELECT account_number, invoice_currency_code, invoice_month, prior_count,
       count(*) AS shipment_count, prior_cost::DECIMAL(28, 6) AS prior_cost,
       count(*) * prior_cost::DOUBLE / prior_count AS cost_at_new_volume,
       sum(at_prior_price) AS cost_at_new_mix, sum(cost)::DECIMAL(28, 6) AS total_cost
FROM compared WHERE prior_count > 0
GROUP BY account_number, invoice_currency_code, invoice_month, prior_count, compared.prior_cost
"""


def top_shipments_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's top ten shipments by cost, with their share of account spend."""
    return shipments.top_shipments_per_account(shipment_cost(load_lines(spark, folder)))


TOP_SHIPMENTS_PER_ACCOUNT_SQL = f"""{WITH_LINES_SQL}
SELECT account_number,
       (row_number() OVER (account ORDER BY {COST_COLUMN} DESC, tracking_number))::INTEGER AS cost_rank,
       tracking_number, {COST_COLUMN},
       {COST_COLUMN}::DOUBLE / nullif(sum({COST_COLUMN}) OVER account, 0) AS account_share
FROM shipments WHERE account_number IS NOT NULL AND {COST_COLUMN} IS NOT NULL
WINDOW account AS (PARTITION BY account_number)
QUALIFY cost_rank <= 10
"""


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of shipment cost per account."""
    return shipments.approx_cost_quantiles(shipment_cost(load_lines(spark, folder)))


SORTED_ACCOUNT_COSTS_SQL = f"""{WITH_LINES_SQL}
SELECT account_number, list_sort(list({COST_COLUMN})) FROM shipments WHERE {COST_COLUMN} IS NOT NULL GROUP BY ALL
"""


def return_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each shipment through its chain of returns and reshipments to the root shipment."""
    return links.find_return_chain_roots(load_lines(spark, folder))


RETURN_CHAIN_ROOTS_SQL = f"""{WITH_LINES_SQL}, parents AS (
    SELECT tracking_number, min(original_tracking_number) AS parent
    FROM lines WHERE original_tracking_number <> tracking_number GROUP BY ALL
), descendants AS (
    SELECT DISTINCT parent AS tracking_number, parent AS root, 0 AS depth
    FROM parents WHERE parent NOT IN (SELECT tracking_number FROM parents)
    UNION ALL
    SELECT parents.tracking_number, root, depth + 1
    FROM parents JOIN descendants ON parent = descendants.tracking_number
)
SELECT tracking_number, parent AS parent_tracking_number,
       if(parent IS NULL, tracking_number, root) AS root_tracking_number,
       if(parent IS NULL, 0, depth) AS depth, {COST_COLUMN}
FROM shipments
LEFT JOIN parents USING (tracking_number)
LEFT JOIN descendants USING (tracking_number)
"""


def shipment_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of consignment and return links, with their size and cost."""
    return links.group_linked_shipments(load_lines(spark, folder))


SHIPMENT_FAMILIES_SQL = f"""{WITH_LINES_SQL}, links AS (
    SELECT tracking_number AS one, unnest([lead_shipment_number, original_tracking_number]) AS other
    FROM lines
), edges AS (
    SELECT one, other FROM links WHERE one <> other
    UNION SELECT other, one FROM links WHERE one <> other
), reachable AS (
    SELECT tracking_number, tracking_number AS source FROM shipments
    UNION SELECT other, source FROM reachable JOIN edges ON tracking_number = one
), families AS (
    SELECT tracking_number, min(source) AS family_id FROM reachable GROUP BY ALL
)
SELECT tracking_number, family_id, count(*) OVER members AS family_size,
       (sum({COST_COLUMN}) OVER members)::DECIMAL(28, 6) AS family_cost
FROM shipments JOIN families USING (tracking_number)
WINDOW members AS (PARTITION BY family_id)
"""
