"""Shipment cost outlier detection, with supporting statistics and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.operators import audits, outliers
from parcel_ledger.operators.reports import shipment_cost
from parcel_ledger.operators.shipments import COST_COLUMN
from parcel_ledger.queries.inputs import WITH_LINES_SQL, load_lines
from parcel_ledger.queries.reports import WITH_REPORTS_SQL
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import materialize, staged


def shipment_cost_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and population standard deviation of all non-null shipment costs."""
    with staged(shipment_cost(load_lines(spark, folder)).select(COST_COLUMN)) as costs:
        return outliers.compute_shipment_cost_stats(costs)


SHIPMENT_COST_STATS_SQL = f"""{WITH_LINES_SQL}
SELECT avg({COST_COLUMN}) AS avg_cost, stddev_pop({COST_COLUMN}) AS std_cost FROM shipments
"""


def shipment_cost_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shipment's cost z-score from the overall mean and standard deviation."""
    costs = shipment_cost(load_lines(spark, folder)).select(
        "tracking_number", COST_COLUMN
    )
    return outliers.score_shipments(materialize(costs))


SHIPMENT_COST_ZSCORES_SQL = f"""{WITH_LINES_SQL}
SELECT tracking_number, {COST_COLUMN},
       avg({COST_COLUMN}) OVER () AS avg_cost, stddev_pop({COST_COLUMN}) OVER () AS std_cost,
       ({COST_COLUMN} - avg_cost) / nullif(std_cost, 0) AS z_score
FROM shipments
"""


def repeated_outlier_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Detect cost outliers iteratively and return each with the iteration that found it."""
    return outliers.repeated_outlier_screen(shipment_cost(load_lines(spark, folder)))


REPEATED_OUTLIER_SCREEN_SQL = f"""{WITH_LINES_SQL}, screened AS (
    SELECT tracking_number, {COST_COLUMN}, 0 AS found_in_round, 0::DOUBLE AS z_score, true AS found_any
    FROM shipments WHERE {COST_COLUMN} IS NOT NULL
    UNION ALL
    SELECT *, bool_or(round(z_score, 10) >= 3) OVER () FROM (
        SELECT tracking_number, {COST_COLUMN}, found_in_round + 1,
               ({COST_COLUMN} - avg({COST_COLUMN}) OVER ()) / nullif(stddev_pop({COST_COLUMN}) OVER (), 0) AS z_score
        FROM screened WHERE found_any AND round(screened.z_score, 10) < 3
    )
)
SELECT * EXCLUDE (found_any) FROM screened WHERE round(z_score, 10) >= 3
"""


def peer_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-cost outliers among shipments with the same service, zone and currency."""
    return outliers.find_peer_cost_outliers(load_lines(spark, folder))


PEER_COST_OUTLIERS_SQL = f"""{WITH_LINES_SQL}
SELECT tracking_number, charge_description_code AS service_code, zone, invoice_currency_code,
       {COST_COLUMN}, count(*) OVER peers AS peer_count, avg({COST_COLUMN}) OVER peers AS peer_avg_cost,
       ({COST_COLUMN} - peer_avg_cost) / nullif(stddev_pop({COST_COLUMN}) OVER peers, 0) AS z_score
FROM shipments JOIN rated_lines USING (tracking_number)
WHERE {COST_COLUMN} IS NOT NULL
WINDOW peers AS (PARTITION BY charge_description_code, zone, invoice_currency_code)
QUALIFY peer_count >= 30 AND round(z_score, 10) >= 3
"""


def outlier_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each cost outlier to its source lines, files and row numbers to support a dispute."""
    lines = load_lines(spark, folder)
    shipments = materialize(
        shipment_cost(lines).select("tracking_number", COST_COLUMN, "line_count")
    )
    registry = RawStore.open(spark, folder).files()
    return audits.outlier_lineage(
        lines, outliers.shipment_cost_outliers(shipments), registry
    )


OUTLIER_LINEAGE_SQL = f"""{WITH_REPORTS_SQL}
SELECT bronze_row_id, tracking_number, {COST_COLUMN}, charge_type, charge_description, net_amount,
       net_amount::DOUBLE / nullif({COST_COLUMN}, 0) AS cost_share,
       load_event_id, row_number, original_filename, file_hash_sha256
FROM lines
JOIN shipment_cost_outliers USING (tracking_number)
LEFT JOIN file_registry USING (file_id)
"""
