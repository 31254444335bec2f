"""Spend reports, each built directly from the raw store and published independently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.functions.charges import CHARGE_TYPES
from parcel_ledger.operators import outliers, report_order, reports
from parcel_ledger.queries.inputs import CHARGE_KEY_SQL, WITH_LINES_SQL, load_lines
from parcel_ledger.sources.scratch import staged
from parcel_ledger.sources.warehouse import GOLD, Warehouse

_TOTALS_BY_SIGN_SQL = """
    sum(least(net_amount, 0))::DECIMAL(28, 6) AS total_credits,
    sum(greatest(net_amount, 0))::DECIMAL(28, 6) AS total_charges"""
_TOTALS_BY_TYPE_SQL = ", ".join(
    f"coalesce(sum(net_amount) FILTER (charge_type = '{name}'), 0)::DECIMAL(28, 6)"
    f" AS {name.lower()}_amount"
    for name in CHARGE_TYPES
)

# WITH clause defining one CTE per report. first_row_id is the lowest ID of a row's source lines.
WITH_REPORTS_SQL = f"""{WITH_LINES_SQL}, weekly_spend AS (
    SELECT week_start, count(*) AS invoice_line_rows,
           count(DISTINCT tracking_number) AS shipment_count,
           sum(net_amount)::DECIMAL(28, 6) AS total_net_amount, {_TOTALS_BY_SIGN_SQL}, {_TOTALS_BY_TYPE_SQL},
           min(bronze_row_id) AS first_row_id
    FROM lines WHERE week_start IS NOT NULL GROUP BY ALL
), shipment_cost AS (
    FROM shipments
    JOIN (SELECT tracking_number, min(bronze_row_id) AS first_row_id FROM lines GROUP BY ALL)
    USING (tracking_number)
), accessorial_summary AS (
    SELECT charge_description_code, charge_description, count(*) AS occurrence_count,
           sum(net_amount)::DECIMAL(28, 6) AS total_amount, avg(net_amount) AS avg_amount,
           min(bronze_row_id) AS first_row_id
    FROM lines WHERE charge_type = 'ACCESSORIAL' AND line_type = 'shipment_line' GROUP BY ALL
), credit_lines AS (
    SELECT {", ".join(reports.CREDIT_DETAIL_COLUMNS)}, net_amount AS credit_amount,
           bronze_row_id AS first_row_id
    FROM lines WHERE net_amount < 0
), load_audit_summary AS (
    SELECT load_event_id, file_id,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
           count(*) AS invoice_line_rows, count(tracking_number) AS shipment_lines,
           count(*) - count(tracking_number) AS non_shipment_lines,
           count(*) FILTER (net_amount < 0) AS credit_lines,
           min(invoice_date) AS min_invoice_date, max(invoice_date) AS max_invoice_date,
           sum(net_amount)::DECIMAL(28, 6) AS total_net_amount, {_TOTALS_BY_SIGN_SQL},
           min(bronze_row_id) AS first_row_id
    FROM lines GROUP BY ALL
), duplicate_charges AS (
    SELECT {CHARGE_KEY_SQL}, count(*) AS dup_count,
           sum(net_amount)::DECIMAL(28, 6) AS dup_total_amount, min(bronze_row_id) AS first_row_id
    FROM lines WHERE line_type = 'shipment_line' GROUP BY ALL HAVING dup_count >= 2
), shipment_cost_outliers AS (
    SELECT *, (total_shipment_cost - avg(total_shipment_cost) OVER ())
              / nullif(stddev_pop(total_shipment_cost) OVER (), 0) AS z_score
    FROM shipment_cost QUALIFY round(z_score, 10) >= 3
)"""


def _report_sql(report_name: str) -> str:
    return f"{WITH_REPORTS_SQL} SELECT * EXCLUDE (first_row_id) FROM {report_name}"


def _publish(
    report_fn: Callable[[DataFrame], DataFrame], df: DataFrame, warehouse: str | None
) -> DataFrame:
    return Warehouse(df.sparkSession, warehouse).replace(
        GOLD, report_fn.__name__, report_fn(df)
    )


def weekly_spend(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish spend per invoice week, split into credits and charges and by charge type."""
    return _publish(reports.weekly_spend, load_lines(spark, folder), warehouse)


WEEKLY_SPEND_SQL = _report_sql("weekly_spend")


def shipment_cost(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the total cost per shipment across all invoices, corrections and credits."""
    return _publish(reports.shipment_cost, load_lines(spark, folder), warehouse)


SHIPMENT_COST_SQL = _report_sql("shipment_cost")


def accessorial_summary(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the occurrence count and the total and average amount per surcharge."""
    return _publish(reports.accessorial_summary, load_lines(spark, folder), warehouse)


ACCESSORIAL_SUMMARY_SQL = _report_sql("accessorial_summary")


def credit_lines(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish all carrier credits (lines with a negative net amount)."""
    return _publish(reports.credit_lines, load_lines(spark, folder), warehouse)


CREDIT_LINES_SQL = _report_sql("credit_lines")


def load_audit_summary(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish line counts, date range and totals for each load."""
    return _publish(reports.load_audit_summary, load_lines(spark, folder), warehouse)


LOAD_AUDIT_SUMMARY_SQL = _report_sql("load_audit_summary")


def duplicate_charges(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish charges that are duplicated within a file or across files."""
    return _publish(reports.duplicate_charges, load_lines(spark, folder), warehouse)


DUPLICATE_CHARGES_SQL = _report_sql("duplicate_charges")


def shipment_cost_outliers(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish shipments whose cost is at least three standard deviations above the mean."""
    with staged(reports.shipment_cost(load_lines(spark, folder))) as shipments:
        return _publish(outliers.shipment_cost_outliers, shipments, warehouse)


SHIPMENT_COST_OUTLIERS_SQL = _report_sql("shipment_cost_outliers")


def ordered_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the rows of each report by that report's sort order."""
    return report_order.rank_report_rows(load_lines(spark, folder))


ORDERED_REPORTS_SQL = WITH_REPORTS_SQL + " UNION ALL ".join(f"""
    SELECT '{name}' AS report,
           row_number() OVER (ORDER BY {" DESC NULLS FIRST, ".join([*sort_keys, "first_row_id"])})
               AS report_rank,
           first_row_id
    FROM {name}""" for name, sort_keys in report_order.REPORT_SORT_COLUMNS.items())
