"""Tests for cleaning, numbering and assigning IDs to decoded rows."""

from __future__ import annotations

import pytest

from parcel_ledger.operators.sheet_rows import clean_sheet_rows
from parcel_ledger.plans.raw_layer import preview_row_ids
from parcel_ledger.schemas import DECODED_ROW_SCHEMA
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import read_table
from tests.builders import make_df, collect_records
from tests.odd_tables import write_edge_case_tables

SHEET = [
    ("L1", 1, [" a ", "\tb\u00a0", "", "0"]),
    ("L1", 2, ["\u3000", None]),
    ("L1", 40_000, [None, None, None, "past the width"]),
    ("L1", 900_000, ["\u200b"]),
    ("L1", 900_000, ["\u200b"]),
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"width": 2}, [(1, ["a", "b"]), (2, [None, None]), (3, ["\u200b", None])]),
        ({"width": None, "min_filled": 2}, [(1, ["a", "b", None, "0"])]),
    ],
)
def test_rows_are_filtered_before_truncation(spark, options, expected):
    cleaned_rows = collect_records(
        clean_sheet_rows(make_df(spark, SHEET, DECODED_ROW_SCHEMA), **options),
        "sheet_row",
    )
    assert [(row["row_number"], row["raw_values"]) for row in cleaned_rows] == expected


@pytest.mark.usefixtures("as_if_large")
def test_row_ids_are_new_ordered_and_independent_of_partitioning(spark, tmp_path):
    folder = write_edge_case_tables(tmp_path)
    store = RawStore(spark, folder)
    decoded_df = read_table(spark, folder, "decoded_row")
    start_times = dict(store.loads().select("load_event_id", "started_at").collect())
    expected_rows = [
        row
        for row in clean_sheet_rows(decoded_df).collect()
        if row.load_event_id in start_times
    ]
    expected_rows.sort(
        key=lambda row: (
            start_times[row.load_event_id],
            row.load_event_id,
            row.row_number,
        )
    )

    actual_rows = collect_records(preview_row_ids(store, decoded_df), "bronze_row_id")
    ids = [row["bronze_row_id"] for row in actual_rows]
    assert [
        (r["load_event_id"], r["sheet_row"], r["row_number"]) for r in actual_rows
    ] == [row[:3] for row in expected_rows]
    assert len(set(ids)) == len(ids)
    assert ids[0] > max(row.bronze_row_id for row in store.rows().collect())
    assert (
        collect_records(
            preview_row_ids(store, decoded_df.repartition(7)), "bronze_row_id"
        )
        == actual_rows
    )
