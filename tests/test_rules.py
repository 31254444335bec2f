"""Tests for charge codes and quality checks, listed explicitly so removing one fails a test."""

from __future__ import annotations

import pytest

from parcel_ledger.plans.quality import DECLARED_CHECKS
from parcel_ledger.queries import quality
from tests.builders import (
    make_load_event,
    make_lines_df,
    make_raw_rows,
    make_file_record,
    make_valid_line,
    write_tables,
)

# Each line lists a charge type and the category/detail/charge code combinations that map to it.
CHARGES = """
    BASE         SHP/MAN/1 SHP/MAN/2 SHP/MAN/3 SHP/MAN/12 SHP/WWS/1
    FUEL         SHP/MAN/FSC ADJ//FSC //FSC
    ACCESSORIAL  //RES //HRS //RDR //RDC //LDR //LDC //DSR //SUI //CSG //CAR ADJ//PFC RTN//PFR
    ADJUSTMENT   ADJ/MAN/1 ADJ//
    RETURN       RTN/MAN/1 RTN//
    OTHER        SHP/MAN/4 SHP/MAN/01 SHP/FRT/1 SHP//1 MIS/MAN/1 shp/MAN/1 //res //fsc //
"""

# Each line lists a table and its non-null columns. An asterisk marks those that must also be unique.
REQUIRED_COLUMNS = """
    file_registry           file_id*
    load_event              load_event_id* file_id
    staged_rows             bronze_row_id* file_id load_event_id row_number
    invoice_cells           bronze_row_id col_index
    wide_invoice_lines      bronze_row_id* file_id load_event_id row_number
    curated_invoice_lines   bronze_row_id* invoice_number account_number net_amount line_type
    load_audit_summary      load_event_id file_id invoice_line_rows
    weekly_spend            week_start* invoice_line_rows shipment_count
    weekly_spend            total_net_amount total_credits total_charges
    shipment_cost           tracking_number* total_shipment_cost line_count
    duplicate_charges       tracking_number
    shipment_cost_outliers  tracking_number
"""


def parse_pairs(text: str) -> list[tuple[str, str]]:
    rows = map(str.split, text.strip().splitlines())
    return [(key, value) for key, *values in rows for value in values]


def test_charge_codes_map_to_expected_charge_types(spark):
    columns = (
        "charge_category_code",
        "charge_category_detail_code",
        "charge_description_code",
    )
    lines_df = make_lines_df(
        spark,
        [dict(zip(columns, codes.split("/"))) for _, codes in parse_pairs(CHARGES)],
    )
    assert [
        line.charge_type for line in lines_df.orderBy("bronze_row_id").collect()
    ] == [charge_type for charge_type, _ in parse_pairs(CHARGES)]


def test_declared_checks_match_expected_set():
    assert {(check.table, check.name, check.column) for check in DECLARED_CHECKS} == {
        *(
            (table, "not_null", column.rstrip("*"))
            for table, column in parse_pairs(REQUIRED_COLUMNS)
        ),
        *(
            (table, "unique", column[:-1])
            for table, column in parse_pairs(REQUIRED_COLUMNS)
            if "*" in column
        ),
        ("load_event", "relationships", "file_id"),
        ("staged_rows", "relationships", "file_id"),
        ("staged_rows", "relationships", "load_event_id"),
        ("invoice_cells", "relationships", "bronze_row_id"),
        ("curated_invoice_lines", "accepted_values", "line_type"),
        ("load_audit_summary", "unique_combination", "load_event_id,file_id"),
    }


@pytest.fixture(scope="module")
def findings(spark, tmp_path_factory):
    """Return a function that runs a check on tables with rule violations and valid boundary cases."""
    invalid_load = make_load_event(
        "L2", "done", file_id="F9", rows_read=-2, rows_inserted=-3
    )
    valid_loads = [
        make_load_event("L1"),
        make_load_event("L2", "FAILED"),
        make_load_event("L3", "STARTED", file_id="F1"),
    ]
    (orphan_row,) = make_raw_rows([{}], "L8", first_id=7)
    out_of_range_row = orphan_row | {"bronze_row_id": 8, "row_number": 0}
    required_columns = "invoice_number", "account_number", "net_amount"
    lines_with_nulls = [
        make_valid_line(**{column: None}) for column in required_columns
    ]
    incoming_row = {"file_id": "F7", "load_event_id": "L7", "row_number": 1}
    folder = write_tables(
        tmp_path_factory.mktemp("broken"),
        file_registry=[
            make_file_record("F1", file_size_bytes=0),
            make_file_record("F2"),
            make_file_record("F2", file_size_bytes=-1),
        ],
        load_event=[*valid_loads, invalid_load],
        load_update=[
            {"update_id": 5, **load} for load in (invalid_load, make_load_event("L1"))
        ],
        invoice_row=[
            *make_raw_rows(lines_with_nulls),
            orphan_row,
            orphan_row,
            out_of_range_row,
        ],
        incoming_row=[incoming_row, incoming_row, {"arrival_id": 3, "row_number": 0}],
    )
    return lambda check: sorted(map(tuple, check(spark, folder).collect()))


def test_not_null(findings):
    assert findings(quality.check_not_null) == [
        (1, "invoice_number", "F1", 1),
        (2, "account_number", "F1", 2),
        (3, "net_amount", "F1", 3),
    ]


def test_unique(findings):
    assert findings(quality.check_unique) == [
        ("file_registry", "file_hash_sha256", "hash of F2", 2),
        ("file_registry", "file_id", "F2", 2),
        ("file_registry", "original_filename", "F2.xlsx", 2),
        ("invoice_row", "bronze_row_id", "7", 2),
        ("load_event", "load_event_id", "L2", 2),
        ("load_update", "update_id", "5", 2),
    ]


def test_unique_combination(findings):
    assert findings(quality.check_unique_combination) == [
        ("incoming_row", "L7", 1, 2),
        ("invoice_row", "L8", 1, 2),
    ]


def test_relationships(findings):
    assert findings(quality.check_relationships) == [
        ("incoming_row", "file_id", "F7", 2),
        ("incoming_row", "load_event_id", "L7", 2),
        ("invoice_row", "file_id", "F8", 3),
        ("invoice_row", "load_event_id", "L8", 3),
        ("load_event", "file_id", "F9", 1),
        ("load_update", "file_id", "F9", 1),
    ]


def test_accepted_values(findings):
    assert findings(quality.check_accepted_values) == [
        ("load_event", "status", "done", 1),
        ("load_update", "status", "done", 1),
    ]


def test_ranges(findings):
    assert findings(quality.check_ranges) == [
        ("file_registry", "file_size_bytes", "F2", -1),
        ("incoming_row", "row_number", "3", 0),
        ("invoice_row", "row_number", "8", 0),
        ("load_event", "rows_inserted", "L2", -3),
        ("load_event", "rows_read", "L2", -2),
        ("load_update", "rows_inserted", "5", -3),
        ("load_update", "rows_read", "5", -2),
    ]
