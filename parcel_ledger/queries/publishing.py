"""Queries that publish multiple tables in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.layout import REQUIRED_FIELDS, TYPED_FIELDS
from parcel_ledger.plans import publish
from parcel_ledger.plans.models import all_models
from parcel_ledger.queries.inputs import CHARGE_KEY_SQL, WITH_LINES_SQL, typed_value_sql
from parcel_ledger.queries.reports import WITH_REPORTS_SQL
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.warehouse import Warehouse


def publish_layers(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish both line tables and all seven reports, and return their row counts and totals."""
    published = publish.publish_layers(
        RawStore.open(spark, folder), Warehouse(spark, warehouse)
    )
    return publish.summarize_tables(published)


_TABLE_SUMMARIES_SQL = " UNION ALL ".join(
    f"""SELECT '{model.layer}' AS layer, '{model.name}' AS table_name, count(*) AS row_count,
               sum({model.main_amount or "NULL"})::DECIMAL(28, 6) AS amount_total
        FROM {model.name}"""
    for model in all_models()
)
PUBLISH_LAYERS_SQL = f"""{WITH_REPORTS_SQL},
    wide_invoice_lines AS (FROM fields), curated_invoice_lines AS (FROM lines)
{_TABLE_SUMMARIES_SQL}
"""


def quarantine_bad_lines(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish valid lines, quarantine invalid ones, and return the validation errors."""
    return publish.quarantine_bad_lines(
        RawStore.open(spark, folder), Warehouse(spark, warehouse)
    )


_ERROR_CONDITIONS = [
    *[
        (n, "UNREADABLE", f"{n} IS NOT NULL AND {typed_value_sql(n)} IS NULL")
        for n in TYPED_FIELDS
    ],
    *[(name, "MISSING", f"{name} IS NULL") for name in REQUIRED_FIELDS],
]
QUARANTINE_BAD_LINES_SQL = WITH_LINES_SQL + " UNION ALL ".join(
    f"""SELECT bronze_row_id, '{name}' AS column_name, '{error_type}' AS problem, {name} AS raw_text,
               file_id, load_event_id, row_number
        FROM fields WHERE {condition}"""
    for name, error_type, condition in _ERROR_CONDITIONS
)


def restate_reissued_invoices(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the lines of each invoice's latest version, and return the changes per version."""
    return publish.restate_invoices(
        RawStore.open(spark, folder), Warehouse(spark, warehouse)
    )


RESTATE_REISSUED_INVOICES_SQL = f"""{WITH_LINES_SQL}, numbered AS (
    SELECT *, dense_rank() OVER (
                  PARTITION BY account_number, invoice_number ORDER BY started_at, load_event_id
              )::INTEGER AS edition_number,
           row_number() OVER (PARTITION BY load_event_id, {CHARGE_KEY_SQL}) AS copy
    FROM lines JOIN load_event USING (load_event_id)
    WHERE account_number IS NOT NULL AND invoice_number IS NOT NULL
), matched AS (
    SELECT *, lag(edition_number) OVER (PARTITION BY {CHARGE_KEY_SQL}, copy ORDER BY edition_number)
                  = edition_number - 1 AS is_matched
    FROM numbered
)
SELECT account_number, invoice_number, edition_number, load_event_id,
       lead(edition_number) OVER editions IS NULL AS is_current, count(*) AS line_count,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 6) AS total_net_amount,
       count(*) - count(*) FILTER (is_matched) AS added_lines,
       lag(count(*), 1, 0) OVER editions - count(*) FILTER (is_matched) AS removed_lines,
       (total_net_amount - lag(total_net_amount, 1, 0) OVER editions)::DECIMAL(28, 6)
           AS amount_change
FROM matched GROUP BY account_number, invoice_number, edition_number, load_event_id
WINDOW editions AS (PARTITION BY account_number, invoice_number ORDER BY edition_number)
"""
