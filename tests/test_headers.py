"""Test deriving unique column names from header files."""

from __future__ import annotations

import csv
import io
from itertools import count, groupby

import pytest

from parcel_ledger.errors import InvalidHeaderError, MissingInputError
from parcel_ledger.layout import COLUMN_NAMES, EXPORT_WIDTH, FIELD_POSITIONS
from parcel_ledger.operators.headers import collect_column_names, derive_column_names
from parcel_ledger.plans.publish import apply_header_layout
from parcel_ledger.queries import lines as queries
from parcel_ledger.schemas import HEADER_FILE_SCHEMA, LINEAGE_COLUMNS
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import read_table
from tests.builders import make_df, collect_records, write_store


def header(spark, text):
    return make_df(spark, [("header.csv", text)], HEADER_FILE_SCHEMA)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("PO# 1,3rd Party,###,Zone, zone ", "po_1 col_3rd_party col zone zone_2"),
        ("a,a,a_2,a", "a a_2 a_2_2 a_3"),
        ("a_2,a,a", "a_2 a a_3"),
        ("Row Number,File-ID", "row_number_2 file_id_2"),
        ('\ufeff"x, y","two\r\nlines","say ""hi"""', "x_y two_lines say_hi"),
        ('"a"b,5" box', "ab col_5_box"),
        (",Größe,重量,\r\nnext,record", "col gr_e col_2 col_3"),
    ],
)
def test_headings_are_normalized_to_unique_column_names(spark, text, names):
    width = len(names.split())
    assert collect_column_names(header(spark, text), width) == names.split()
    (sentinel_row,) = derive_column_names(header(spark, text), width + 1).collect()
    assert tuple(sentinel_row) == ("header.csv", -1, None, width)


def test_header_parsing_matches_csv_module(spark, sample_folder):
    actual_rows = collect_records(
        queries.header_column_names(spark, sample_folder), "header_name", "position"
    )
    for file_name, content in read_table(spark, sample_folder, "header_file").collect():
        headings = next(
            csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
        used_names = list(LINEAGE_COLUMNS)
        for heading in headings[:EXPORT_WIDTH]:
            char_groups = groupby(
                heading.lower(), lambda char: char.isascii() and char.isalnum()
            )
            words = ["".join(chars) for is_word, chars in char_groups if is_word]
            name = "_".join(
                words if words and words[0][0].isalpha() else ["col", *words]
            )
            candidates = (f"{name}_{n}" if n > 1 else name for n in count(1))
            used_names.append(
                next(
                    candidate for candidate in candidates if candidate not in used_names
                )
            )
        expected = (
            used_names[len(LINEAGE_COLUMNS) :]
            if len(headings) >= EXPORT_WIDTH
            else [None]
        )
        rows = [row for row in actual_rows if row["header_name"] == file_name]
        assert [row["column_name"] for row in rows] == expected
        assert {row["heading_count"] for row in rows} == {len(headings)}


def test_built_in_layout_matches_standard_header(spark, sample_folder):
    headers_df = read_table(spark, sample_folder, "header_file")
    names = collect_column_names(headers_df.filter("header_name = 'standard.csv'"))
    assert names == COLUMN_NAMES and len(names) == 244
    assert all(
        names[position].endswith(name) for name, position in FIELD_POSITIONS.items()
    )


def test_wide_lines_contain_all_trimmed_fields(spark, sample_folder):
    raw_rows = collect_records(
        queries.staged_rows(spark, sample_folder), "bronze_row_id"
    )
    wide_rows = collect_records(
        queries.wide_invoice_lines(spark, sample_folder), "bronze_row_id"
    )
    assert list(wide_rows[0]) == [*LINEAGE_COLUMNS, *COLUMN_NAMES]
    for raw_row, wide_row in zip(raw_rows, wide_rows, strict=True):
        padded = (raw_row["raw_values"] + [None] * EXPORT_WIDTH)[:EXPORT_WIDTH]
        fields = [(text or "").strip(" ") or None for text in padded]
        assert (
            list(wide_row.values())
            == [raw_row[name] for name in LINEAGE_COLUMNS] + fields
        )


def test_header_file_sets_published_column_names(spark, tmp_path, warehouse):
    lines = [{"account_number": text} for text in (" b ", "B", "  ", "\tc")]
    store = RawStore(spark, write_store(tmp_path / "store", lines))
    path = tmp_path / "header.csv"
    with pytest.raises(MissingInputError):
        apply_header_layout(store, warehouse, str(path))
    for short_header in ("", "," * (EXPORT_WIDTH - 2)):
        path.write_text(short_header)
        with pytest.raises(InvalidHeaderError):
            apply_header_layout(store, warehouse, str(path))

    path.write_text("First,Second,Payer" + ",x" * 300, encoding="utf-8-sig")
    summary = sorted(
        map(tuple, apply_header_layout(store, warehouse, str(path)).collect())
    )
    assert len(summary) == EXPORT_WIDTH
    assert summary[0] == (0, "first", 0, None, None)
    assert summary[2] == (2, "payer", 3, "\tc", "b")
    assert len(warehouse.read("silver", "wide_invoice_lines").columns) == 249
