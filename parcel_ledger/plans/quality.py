"""Data quality checks for the raw and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from parcel_ledger.functions.charges import LINE_TYPES
from parcel_ledger.operators.checks import (
    ROW_WEIGHT_COLUMN,
    AcceptedValues,
    AtLeast,
    Check,
    NotNull,
    Relationship,
    Tables,
    Unique,
    UniqueCombination,
    count_failures,
)
from parcel_ledger.operators.lines import parse_and_classify_lines
from parcel_ledger.operators.reports import REPORT_INPUT_COLUMNS
from parcel_ledger.plans.models import (
    CURATED_TABLE,
    STAGED_ROWS,
    WIDE_TABLE,
    all_models,
    read_visible_fields,
)
from parcel_ledger.schemas import LOAD_STATUSES, RAW_TABLES, TABLE_SCHEMAS
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import materialize, staged


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [NotNull(table, column) for column in columns]


def _primary_key_checks(table: str, key: str, *not_null_columns: str) -> list[Check]:
    return [Unique(table, key), *_not_null_checks(table, key, *not_null_columns)]


# Data quality checks that gate publishing.
DECLARED_CHECKS: tuple[Check, ...] = (
    *_primary_key_checks("file_registry", "file_id"),
    *_primary_key_checks("load_event", "load_event_id", "file_id"),
    Relationship("load_event", "file_id", parent="file_registry"),
    *_primary_key_checks(
        STAGED_ROWS, "bronze_row_id", "file_id", "load_event_id", "row_number"
    ),
    Relationship(STAGED_ROWS, "file_id", parent="file_registry"),
    Relationship(STAGED_ROWS, "load_event_id", parent="load_event"),
    *_not_null_checks("invoice_cells", "bronze_row_id", "col_index"),
    Relationship("invoice_cells", "bronze_row_id", parent=STAGED_ROWS),
    *_primary_key_checks(
        WIDE_TABLE, "bronze_row_id", "file_id", "load_event_id", "row_number"
    ),
    *_primary_key_checks(
        CURATED_TABLE, "bronze_row_id", "invoice_number", "account_number", "net_amount"
    ),
    NotNull(CURATED_TABLE, "line_type"),
    AcceptedValues(CURATED_TABLE, "line_type", LINE_TYPES),
    *_not_null_checks(
        "load_audit_summary", "load_event_id", "file_id", "invoice_line_rows"
    ),
    UniqueCombination("load_audit_summary", "load_event_id,file_id"),
    *_primary_key_checks(
        "weekly_spend", "week_start", "invoice_line_rows", "shipment_count"
    ),
    *_not_null_checks(
        "weekly_spend", "total_net_amount", "total_credits", "total_charges"
    ),
    *_primary_key_checks(
        "shipment_cost", "tracking_number", "total_shipment_cost", "line_count"
    ),
    NotNull("duplicate_charges", "tracking_number"),
    NotNull("shipment_cost_outliers", "tracking_number"),
)

# Database-style constraints on the raw tables, checked explicitly because Parquet enforces none.
RAW_CONSTRAINTS: tuple[Check, ...] = (
    *(
        NotNull(table, field.name)
        for table in RAW_TABLES
        for field in TABLE_SCHEMAS[table]
        if not field.nullable
    ),
    Unique("file_registry", "file_id"),
    Unique("file_registry", "file_hash_sha256"),
    AtLeast("file_registry", "file_size_bytes", 0),
    Unique("load_event", "load_event_id"),
    Relationship("load_event", "file_id", parent="file_registry"),
    AcceptedValues("load_event", "status", LOAD_STATUSES),
    AtLeast("load_event", "rows_read", 0),
    AtLeast("load_event", "rows_inserted", 0),
    Unique("invoice_row", "bronze_row_id"),
    UniqueCombination("invoice_row", "load_event_id,row_number"),
    Relationship("invoice_row", "file_id", parent="file_registry"),
    Relationship("invoice_row", "load_event_id", parent="load_event"),
    AtLeast("invoice_row", "row_number", 1),
)


def get_checks_for_tables(*table_names: str) -> list[Check]:
    """Return the declared checks for the given tables."""
    return [check for check in DECLARED_CHECKS if check.table in table_names]


def run_declared_checks(tables: Tables) -> DataFrame:
    """Run all declared checks and return their failure counts.

    All cells in a raw row give the same check results, so only the last cell is checked, weighted
    by the row's cell count.
    """
    cell_count = col("raw_values_len")
    non_empty_rows = tables[STAGED_ROWS].filter(cell_count > 0)
    last_cells = non_empty_rows.select(
        "bronze_row_id",
        cell_count.alias("col_index"),
        cell_count.alias(ROW_WEIGHT_COLUMN),
    )
    return count_failures(DECLARED_CHECKS, {**tables, "invoice_cells": last_cells})


def quality_report(store: RawStore) -> DataFrame:
    """Run all declared checks on a dry-run build of the store and return their failure counts.

    Nothing is published, and the raw rows are read once. The staged, wide and curated tables share
    their rows and lineage, so one narrow projection replaces all three and feeds the reports.
    """
    cell_count = size("raw_values").alias("raw_values_len")
    parsed = parse_and_classify_lines(read_visible_fields(store)).select(
        *REPORT_INPUT_COLUMNS, "line_type", cell_count
    )
    with staged(parsed) as lines:
        tables = store.tables() | dict.fromkeys(
            [STAGED_ROWS, WIDE_TABLE, CURATED_TABLE], lines
        )
        for model in all_models():
            if model.name not in tables:
                tables[model.name] = model.build(tables[model.source])
        return materialize(run_declared_checks(tables))


def raw_constraint_report(store: RawStore) -> DataFrame:
    """Count violations of each raw-table constraint across all rows, regardless of load status."""
    return count_failures(RAW_CONSTRAINTS, store.tables())
