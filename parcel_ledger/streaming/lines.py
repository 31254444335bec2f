"""Incrementally maintain curated lines and reports from a stream of raw rows.

Each job takes the streaming ``rows``, a snapshot of ``loads`` at the start of the run, and the
``path`` of the table that it maintains and returns. Rows whose load has not succeeded yet are
buffered for a later run, so a job can run during an ingest. There is no watermark, so late data is
never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcel_ledger.functions.charges import CHARGE_KEY
from parcel_ledger.operators import reports
from parcel_ledger.operators.lines import (
    curated_lines,
    extract_named_fields,
    parse_and_classify_lines,
)
from parcel_ledger.plans.refresh import WeeklySpendTable
from parcel_ledger.schemas import DUPLICATE_CHARGES_SCHEMA, SHIPMENT_COST_SCHEMA
from parcel_ledger.sources.upsert_table import LAST_BATCH, UpsertTable
from parcel_ledger.streaming.committed import ROW_IDENTITY, CommittedRowBuffer
from parcel_ledger.streaming.runner import (
    get_checkpoint_path,
    run_available_now,
    upsert_changes,
)


def _stream_committed_lines(
    rows: DataFrame, loads: DataFrame, path: str, columns: Sequence[str]
) -> DataFrame:
    """Stream the lines of successful loads, storing only the row keys and ``columns``."""
    lines = parse_and_classify_lines(extract_named_fields(rows)).select(
        *ROW_IDENTITY, *columns
    )
    buffer = CommittedRowBuffer(lines, f"{path}/lines")
    buffer.advance(loads)
    return buffer.stream_released()


def stream_curated_lines(rows: DataFrame, loads: DataFrame, path: str) -> DataFrame:
    """Parse and classify new rows, and append each to the curated table exactly once."""
    buffer = CommittedRowBuffer(curated_lines(extract_named_fields(rows)), path)
    buffer.advance(loads)
    return buffer.released()


def stream_weekly_spend(rows: DataFrame, loads: DataFrame, path: str) -> DataFrame:
    """Incrementally update weekly spend.

    A streaming aggregation cannot count distinct shipments exactly, so each batch is merged into
    a ``WeeklySpendTable`` instead.
    """
    table = WeeklySpendTable(rows.sparkSession, path)
    lines = _stream_committed_lines(rows, loads, path, reports.WEEKLY_INPUT_COLUMNS)
    writer = lines.writeStream.foreachBatch(table.apply)
    run_available_now(rows.sparkSession, writer, get_checkpoint_path(path))
    return table.read().drop(LAST_BATCH)


def stream_shipment_cost(rows: DataFrame, loads: DataFrame, path: str) -> DataFrame:
    """Upsert the cost per shipment. Each batch reads and writes only the affected shipments."""
    table = UpsertTable(
        rows.sparkSession, path, SHIPMENT_COST_SCHEMA, ["tracking_number"]
    )
    lines = _stream_committed_lines(rows, loads, path, reports.SHIPMENT_INPUT_COLUMNS)
    return upsert_changes(reports.shipment_cost(lines), table)


def stream_duplicate_charges(rows: DataFrame, loads: DataFrame, path: str) -> DataFrame:
    """Insert an alert in the batch that first duplicates a charge, and update it in later ones."""
    table = UpsertTable(rows.sparkSession, path, DUPLICATE_CHARGES_SCHEMA, CHARGE_KEY)
    lines = _stream_committed_lines(rows, loads, path, CHARGE_KEY)
    return upsert_changes(reports.duplicate_charges(lines), table)
