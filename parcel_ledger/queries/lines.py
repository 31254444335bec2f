"""Queries that transform raw rows into cells, wide string lines and typed invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.layout import DATE_FIELDS, MEASURE_FIELDS
from parcel_ledger.operators import headers, lines
from parcel_ledger.plans.models import CURATED_TABLE, WIDE_TABLE, visible_rows
from parcel_ledger.queries.inputs import WITH_LINES_SQL, load_fields, load_lines
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import read_table
from parcel_ledger.sources.warehouse import SILVER, Warehouse


def staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows of successful loads, with each row's cell count."""
    return visible_rows(RawStore.open(spark, folder))


STAGED_ROWS_SQL = f"""{WITH_LINES_SQL}
SELECT * EXCLUDE (ingested_at), len(raw_values)::INTEGER AS raw_values_len, ingested_at FROM staged
"""


def invoice_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the raw rows of successful loads into one row per cell, for audits by position."""
    return lines.invoice_cells(
        lines.repartition_by_row_count(staged_rows(spark, folder))
    )


INVOICE_CELLS_SQL = f"{WITH_LINES_SQL} FROM cells"


def header_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored header file's column names, or a marker row if the header is too short."""
    return headers.derive_column_names(read_table(spark, folder, "header_file"))


def wide_invoice_lines(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the raw rows of successful loads with one named string column per export position."""
    wide_lines = lines.build_wide_lines(staged_rows(spark, folder))
    return Warehouse(spark, warehouse).replace(SILVER, WIDE_TABLE, wide_lines)


def curated_invoice_lines(
    spark: SparkSession, folder: str, warehouse: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the typed, classified lines. With ``strict``, unparseable values raise an error."""
    curated_lines = lines.curated_lines(load_fields(spark, folder), strict)
    return Warehouse(spark, warehouse).replace(SILVER, CURATED_TABLE, curated_lines)


CURATED_INVOICE_LINES_SQL = (
    f"{WITH_LINES_SQL} SELECT {', '.join(lines.CURATED_COLUMNS)} FROM lines"
)


def type_dates(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse each line's four date fields and count non-empty values that fail to parse."""
    return lines.parse_fields(load_fields(spark, folder), DATE_FIELDS, strict)


def type_measures(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse each line's quantity, weights and amounts, counting non-empty values that fail to parse."""
    return lines.parse_fields(load_fields(spark, folder), MEASURE_FIELDS, strict)


def _parse_fields_sql(field_names: Sequence[str]) -> str:
    columns_sql = ", ".join(f"lines.{name}" for name in field_names)
    error_count_sql = " + ".join(
        f"(fields.{name} IS NOT NULL AND lines.{name} IS NULL)::INTEGER"
        for name in field_names
    )
    return f"""{WITH_LINES_SQL}
    SELECT bronze_row_id, {columns_sql}, {error_count_sql} AS unreadable_count
    FROM lines JOIN fields USING (bronze_row_id)
    """


TYPE_DATES_SQL = _parse_fields_sql(DATE_FIELDS)
TYPE_MEASURES_SQL = _parse_fields_sql(MEASURE_FIELDS)


def classify_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's charge type, line type and credit flag."""
    return load_lines(spark, folder).select(
        "bronze_row_id", "charge_type", "line_type", "is_credit"
    )


CLASSIFY_CHARGES_SQL = f"""{WITH_LINES_SQL}
SELECT bronze_row_id, charge_type, line_type, is_credit FROM lines
"""


def classify_line_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's tracking number and the shipment or non-shipment type derived from it."""
    return load_lines(spark, folder).select(
        "bronze_row_id", "tracking_number", "line_type"
    )


CLASSIFY_LINE_TYPE_SQL = f"""{WITH_LINES_SQL}
SELECT bronze_row_id, tracking_number, line_type FROM lines
"""


def flag_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's net amount and derived credit flag, which is null for a null amount."""
    return load_lines(spark, folder).select("bronze_row_id", "net_amount", "is_credit")


FLAG_CREDITS_SQL = (
    f"{WITH_LINES_SQL} SELECT bronze_row_id, net_amount, is_credit FROM lines"
)
