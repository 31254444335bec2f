"""Model definitions for the published tables and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcel_ledger.operators import lines, outliers, reports
from parcel_ledger.operators.visibility import (
    filter_loaded_rows,
    filter_loaded_rows_without_shuffle,
)
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.warehouse import GOLD, SILVER

STAGED_ROWS = "staged_rows"
WIDE_TABLE = "wide_invoice_lines"
CURATED_TABLE = "curated_invoice_lines"


@dataclass(frozen=True)
class Model:
    """A table in a warehouse ``layer``, produced by applying ``build`` to the ``source`` table."""

    name: str
    layer: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    main_amount: str | None


def _make_report_model(
    build: Callable[[DataFrame], DataFrame],
    amount_column: str,
    source: str = CURATED_TABLE,
) -> Model:
    return Model(build.__name__, GOLD, source, build, amount_column)


def all_models(
    column_names: Sequence[str] | None = None, strict: bool = False
) -> list[Model]:
    """Return the models for the two line tables and seven reports, in dependency order.

    ``column_names`` names the wide table's positional columns. With ``strict``, building the
    curated lines raises on an unparseable date or number.
    """

    def build_wide(staged_rows: DataFrame) -> DataFrame:
        return lines.build_wide_lines(staged_rows, column_names)

    def build_curated(wide_lines: DataFrame) -> DataFrame:
        return lines.curated_lines(lines.extract_fields_from_wide(wide_lines), strict)

    return [
        Model(WIDE_TABLE, SILVER, STAGED_ROWS, build_wide, None),
        Model(CURATED_TABLE, SILVER, WIDE_TABLE, build_curated, "net_amount"),
        _make_report_model(reports.weekly_spend, "total_net_amount"),
        _make_report_model(reports.shipment_cost, "total_shipment_cost"),
        _make_report_model(reports.accessorial_summary, "total_amount"),
        _make_report_model(reports.credit_lines, "credit_amount"),
        _make_report_model(reports.load_audit_summary, "total_net_amount"),
        _make_report_model(reports.duplicate_charges, "dup_total_amount"),
        _make_report_model(
            outliers.shipment_cost_outliers,
            "total_shipment_cost",
            source="shipment_cost",
        ),
    ]


def _read_rows_and_loads(store: RawStore) -> tuple[DataFrame, DataFrame]:
    # Read the attempts first, so the rows of every successful attempt are guaranteed to be present.
    loads = store.loads()
    return store.rows(), loads


def visible_rows(store: RawStore) -> DataFrame:
    """Return raw rows from successful loads, with the length of each raw values array."""
    return lines.with_raw_values_length(
        filter_loaded_rows_without_shuffle(*_read_rows_and_loads(store))
    )


def read_visible_fields(store: RawStore) -> DataFrame:
    """Return rows from successful loads with their named fields, bypassing the wide table.

    Fields are extracted before the join to reduce shuffle size.
    """
    rows, loads = _read_rows_and_loads(store)
    return filter_loaded_rows(lines.extract_named_fields(rows), loads)


def read_raw_tables(store: RawStore) -> dict[str, DataFrame]:
    """Return a snapshot of the store's three tables, plus the two views of its visible rows."""
    staged_rows = visible_rows(store)
    return store.tables() | {
        STAGED_ROWS: staged_rows,
        "invoice_cells": lines.invoice_cells(staged_rows),
    }
