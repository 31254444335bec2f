"""Test data quality checks and that failed builds preserve previously published tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from parcel_ledger.plans.full_run import run_full_pipeline
from parcel_ledger.plans.publish import (
    build_with_checks,
    publish_layers,
    quarantine_bad_lines,
)
from parcel_ledger.plans.quality import (
    DECLARED_CHECKS,
    quality_report,
    raw_constraint_report,
)
from parcel_ledger.queries.lines import curated_invoice_lines, wide_invoice_lines
from parcel_ledger.queries.reports import shipment_cost
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.warehouse import Warehouse
from tests.builders import (
    make_load_event,
    write_drop_files,
    make_raw_rows,
    make_file_record,
    make_valid_line,
    workbook,
    write_store,
    write_tables,
)


def failures(report_df) -> dict[str, int]:
    return {
        " ".join(row[:3]): row.failures for row in report_df.collect() if row.failures
    }


def test_quality_checks_count_injected_violations(spark, tmp_path):
    rows = make_raw_rows([make_valid_line(), make_valid_line(account_number=None)])
    null_amount = make_valid_line(
        tracking_number="K2", invoice_date="2025-01-01", net_amount=None
    )
    rows += make_raw_rows([null_amount] * 2, "L2", first_id=2)
    rows += [
        row | {"row_number": 0} for row in make_raw_rows([{}] * 2, "L9", first_id=8)
    ]
    folder = write_tables(
        tmp_path,
        file_registry=[make_file_record("F1", file_size_bytes=-1)],
        load_event=[
            make_load_event("L1"),
            make_load_event("L2"),
            make_load_event("L3", "done", file_id=None),
        ],
        invoice_row=rows,
    )
    assert len(set(DECLARED_CHECKS)) == len(DECLARED_CHECKS) == 45
    assert failures(quality_report(RawStore(spark, folder))) == {
        "load_event not_null file_id": 1,
        "load_event relationships file_id": 1,
        "staged_rows unique bronze_row_id": 1,
        "staged_rows relationships file_id": 2,
        "wide_invoice_lines unique bronze_row_id": 1,
        "curated_invoice_lines unique bronze_row_id": 1,
        "curated_invoice_lines not_null account_number": 1,
        "curated_invoice_lines not_null net_amount": 2,
        "weekly_spend not_null total_net_amount": 1,
        "shipment_cost not_null total_shipment_cost": 1,
    }
    assert failures(raw_constraint_report(RawStore(spark, folder))) == {
        "file_registry range file_size_bytes": 1,
        "load_event not_null file_id": 1,
        "load_event relationships file_id": 1,
        "load_event accepted_values status": 1,
        "invoice_row unique bronze_row_id": 1,
        "invoice_row unique_combination load_event_id,row_number": 1,
        "invoice_row relationships file_id": 4,
        "invoice_row relationships load_event_id": 2,
        "invoice_row range row_number": 2,
    }


def test_duplicate_load_event_fails_unique_check_without_changing_totals(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        file_registry=[make_file_record()],
        load_event=[make_load_event()] * 2,
        invoice_row=make_raw_rows([make_valid_line(net_amount=10)]),
    )
    assert shipment_cost(spark, folder).first().total_shipment_cost == 10
    failure_counts = failures(quality_report(RawStore(spark, folder)))
    assert failure_counts == {"load_event unique load_event_id": 1}


def test_null_row_id_counts_one_failure_per_cell(spark, tmp_path):
    rows = [
        row | {"bronze_row_id": None} for row in make_raw_rows([make_valid_line()] * 2)
    ]
    folder = write_tables(tmp_path, load_event=[make_load_event()], invoice_row=rows)
    failure_counts = failures(quality_report(RawStore(spark, folder)))
    assert failure_counts["invoice_cells not_null bronze_row_id"] == 488


def test_all_jobs_publish_same_wide_columns_without_header(spark, store, tmp_path):
    warehouses = [Warehouse(spark) for _ in range(4)]
    run_full_pipeline(
        write_drop_files(tmp_path / "in", {"a.xlsx": workbook(["a"])}),
        store,
        warehouses[0],
    )
    publish_layers(store, warehouses[1])
    build_with_checks(store, warehouses[2])
    wide_invoice_lines(spark, store.root, warehouses[3].root)
    (columns,) = {
        tuple(warehouse.read("silver", "wide_invoice_lines").columns)
        for warehouse in warehouses
    }
    assert len(columns) == 249
    assert columns[5::121] == ("version", "shipment_delivery_date", "place_holder_52")


def test_publish_overwrites_tables_and_registers_views(spark, tmp_path, warehouse):
    first_store = RawStore(
        spark, write_store(tmp_path / "first", [make_valid_line(net_amount=-1)] * 2)
    )
    second_store = RawStore(
        spark, write_store(tmp_path / "second", [make_valid_line()])
    )
    assert publish_layers(first_store, warehouse)["credit_lines"].count() == 2
    publish_layers(second_store, warehouse, [f"renamed_{n}" for n in range(244)])

    assert warehouse.read("gold", "credit_lines").count() == 0
    assert warehouse.read("gold", "shipment_cost").first().total_shipment_cost == 1
    assert warehouse.read("silver", "wide_invoice_lines").first().renamed_2 == "A1"
    expected_counts = {
        "staged_files": 1,
        "staged_loads": 1,
        "staged_rows": 1,
        "invoice_cells": 244,
    }
    assert {
        view: spark.table(view).count() for view in expected_counts
    } == expected_counts


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("gold", "numbers", spark.range(3))
    warehouse.replace("gold", "neighbour", spark.range(7))
    failing_col = when(col("id") < 90, col("id")).otherwise(raise_error("disk full"))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        warehouse.replace(
            "gold", "numbers", spark.range(100).select(failing_col.alias("id"))
        )
    assert warehouse.read("gold", "numbers").count() == 3

    assert warehouse.replace("gold", "numbers", spark.range(0)).count() == 0
    assert warehouse.read("gold", "numbers").columns == ["id"]
    assert warehouse.read("gold", "neighbour").count() == 7


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path, warehouse):
    lines = [
        make_valid_line(),
        make_valid_line(net_amount=" 1,5 ", invoice_number="  "),
        make_valid_line(),
    ]
    store = RawStore(spark, write_store(tmp_path / "store", lines))
    assert sorted(
        row[:4] for row in quarantine_bad_lines(store, warehouse).collect()
    ) == [
        (2, "invoice_number", "MISSING", None),
        (2, "net_amount", "UNREADABLE", "1,5"),
    ]
    accepted = warehouse.read("silver", "curated_invoice_lines").collect()
    (rejected,) = warehouse.read("audit", "quarantined_lines").collect()
    assert sorted(line.bronze_row_id for line in accepted) == [1, 3]
    assert rejected.raw_values == make_raw_rows(lines)[1]["raw_values"]


def test_failed_build_preserves_previously_published_tables(spark, tmp_path, warehouse):
    def run_build(folder):
        result = build_with_checks(RawStore(spark, folder), warehouse)
        statuses = [model.status for model in result.models]
        return (
            result.succeeded,
            statuses,
            [model.published_rows for model in result.models],
        )

    unregistered_folder = write_tables(tmp_path / "a", load_event=[make_load_event()])
    assert run_build(unregistered_folder) == (False, ["SKIPPED"] * 9, [None] * 9)

    expected_counts = [2, 1, 1, 0, 0, 1, 1, 0]
    valid_folder = write_store(tmp_path / "b", [make_valid_line()] * 2)
    assert run_build(valid_folder) == (True, ["PASS"] * 9, [2, *expected_counts])

    malformed_folder = write_store(
        tmp_path / "c", [make_valid_line(delivery_date="soon")] * 3
    )
    assert run_build(malformed_folder) == (
        False,
        ["PASS", "ERROR", *["SKIPPED"] * 7],
        [3, *expected_counts],
    )

    incomplete_folder = write_store(
        tmp_path / "d", [make_valid_line(invoice_number=None)] * 4
    )
    assert run_build(incomplete_folder) == (
        False,
        ["PASS", "FAIL", *["SKIPPED"] * 7],
        [4, *expected_counts],
    )


def test_published_lines_are_sorted_by_invoice_date_within_files(
    spark, sample_folder, warehouse
):
    curated_invoice_lines(spark, sample_folder, warehouse=warehouse.root)
    files = list(Path(warehouse.path("silver", "curated_invoice_lines")).glob("part-*"))
    dates = [
        pq.ParquetFile(file).read()["invoice_date"].drop_null().to_pylist()
        for file in files
    ]
    assert max(len(set(file_dates)) for file_dates in dates) > 10
    assert all(file_dates == sorted(file_dates) for file_dates in dates)
