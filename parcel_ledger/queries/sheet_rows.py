"""Standalone steps that transform the decoded sheets of in-flight loads into raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.layout import EXPORT_WIDTH
from parcel_ledger.operators import sheet_rows
from parcel_ledger.plans import raw_layer
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import read_table

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"

# WITH clause defining the `normalized` and `kept` CTEs.
WITH_KEPT_ROWS_SQL = f"""
WITH normalized AS (
    SELECT load_event_id, sheet_row,
           [nullif(regexp_replace(cell, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '') FOR cell IN cells]
               AS cells
    FROM decoded_row
), kept AS (
    SELECT *, (row_number() OVER (PARTITION BY load_event_id ORDER BY sheet_row))::INTEGER
               AS row_number
    FROM (SELECT DISTINCT * FROM normalized WHERE list_count(cells) >= 1)
)"""
_RESIZED_CELLS_SQL = f"list_resize(cells, {EXPORT_WIDTH}) AS raw_values"


def _read_decoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "decoded_row")


def normalize_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Trim whitespace from the cells of each decoded row and convert empty strings to null."""
    return sheet_rows.normalize_cells(_read_decoded_rows(spark, folder))


NORMALIZE_CELLS_SQL = f"{WITH_KEPT_ROWS_SQL} FROM normalized"


def drop_sparse_rows(
    spark: SparkSession, folder: str, min_filled: int = 1
) -> DataFrame:
    """Return the normalized rows that have at least ``min_filled`` non-null values."""
    return sheet_rows.drop_sparse_rows(normalize_cells(spark, folder), min_filled)


DROP_SPARSE_ROWS_SQL = (
    f"{WITH_KEPT_ROWS_SQL} FROM normalized WHERE list_count(cells) >= 1"
)


def fit_row_width(
    spark: SparkSession, folder: str, width: int | None = EXPORT_WIDTH
) -> DataFrame:
    """Pad or truncate each decoded row to the export width."""
    return sheet_rows.fit_row_width(_read_decoded_rows(spark, folder), width)


FIT_ROW_WIDTH_SQL = (
    f"SELECT load_event_id, sheet_row, {_RESIZED_CELLS_SQL} FROM decoded_row"
)


def number_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to the retained sheet rows within each load."""
    return sheet_rows.number_rows(
        sheet_rows.kept_rows(_read_decoded_rows(spark, folder)).drop("cells")
    )


NUMBER_ROWS_SQL = f"{WITH_KEPT_ROWS_SQL} SELECT * EXCLUDE (cells) FROM kept"


def clean_sheet_rows(
    spark: SparkSession,
    folder: str,
    min_filled: int = 1,
    width: int | None = EXPORT_WIDTH,
) -> DataFrame:
    """Normalize decoded rows, drop sparse and duplicate ones, then resize and number the rest."""
    return sheet_rows.clean_sheet_rows(
        _read_decoded_rows(spark, folder), min_filled, width
    )


CLEAN_SHEET_ROWS_SQL = (
    f"{WITH_KEPT_ROWS_SQL} SELECT * EXCLUDE (cells), {_RESIZED_CELLS_SQL} FROM kept"
)


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign table-wide IDs to retained rows in load order, starting above all stored IDs."""
    return raw_layer.preview_row_ids(
        RawStore.open(spark, folder), _read_decoded_rows(spark, folder)
    )
