"""Tests for listing the workbooks in a drop folder and decoding their stored values as text."""

from __future__ import annotations

import hashlib
import tracemalloc

import pytest

from parcel_ledger.errors import MissingInputError
from parcel_ledger.operators.files import extract_file_metadata
from parcel_ledger.sources import filesystem, workbooks
from parcel_ledger.sources.drop_folder import read_drop_folder
from parcel_ledger.sources.workbooks import read_workbooks
from parcel_ledger.sources.xlsx import FirstSheet
from tests.builders import (
    write_drop_files,
    make_df,
    collect_records,
    workbook,
    workbook_from_xml,
)

SHARED_STRINGS = (
    '<si><t xml:space="preserve"> plain </t></si>'
    "<si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh></si>"
)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " plain "),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>', "inline"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><f>1/0</f><v>#DIV/0!</v></c>', "#DIV/0!"),
        ('<c t="str" s="1"><f>A2</f><v>007</v></c>', "007"),
        ("<c><f>1+2</f><v>3</v></c>", "3"),
        ('<c s="3"><v>3</v></c>', "3"),
        ("<c><v>-12345678901234567890</v></c>", "-12345678901234567890"),
        ('<c s="4"><v>3.00</v></c>', "3.0"),
        ("<c><v>2.2999999999999998</v></c>", "2.3"),
        ("<c><v>0.00001</v></c>", "1e-05"),
        ("<c><v>1E15</v></c>", "1000000000000000.0"),
        ("<c><v>1E16</v></c>", "1e+16"),
        ('<c s="1"><v>45892</v></c>', "2025-08-23 00:00:00"),
        ('<c s="2"><v>45892.354166666664</v></c>', "2025-08-23 08:30:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c s="1"><v>1e30</v></c>', "#VALUE!"),
        ('<c t="d"><v>2025-08-23T08:30:00Z</v></c>', "2025-08-23 08:30:00"),
    ],
)
def test_cell_decodes_to_expected_text(cell, text):
    content = workbook_from_xml(f"<row>{cell}</row>", SHARED_STRINGS)
    assert list(FirstSheet(content).rows()) == [(1, [text])]


def test_supports_1904_date_system():
    content = workbook_from_xml('<row><c s="1"><v>44430</v></c></row>', date1904=True)
    assert list(FirstSheet(content).rows()) == [(1, ["2025-08-23 00:00:00"])]


def test_missing_cells_become_nulls_and_empty_rows_are_skipped():
    content = workbook_from_xml(
        '<row r="2"><c r="A2" s="4"/></row>'
        '<row r="5"><c r="B5"><v>1</v></c><c r="AB5"><v>2</v></c><c r="AZ5"><f>X</f></c></row>'
    )
    assert list(FirstSheet(content).rows()) == [(5, [None, "1", *[None] * 25, "2"])]


def test_corrupt_file_yields_one_error_row_without_affecting_other_files(spark):
    rows_xml = "<row><c><v>1</v></c></row>" * 5_000
    # Synthetic files, deliberately corrupted for this test.
    corrupt_files = {
        "nothing": b"",
        "web page": b"<html>Please sign in</html>",
        "cut off": workbook(["a"])[:-40],
        "breaks late": workbook_from_xml(rows_xml + "<row><c>"),
        "no such string": workbook_from_xml(
            '<row><c t="s"><v>-1</v></c></row>', SHARED_STRINGS
        ),
        "row twice": workbook_from_xml('<row r="1"/><row r="1"/>'),
    }
    files = {**corrupt_files, "long": workbook_from_xml(rows_xml), "blank": workbook()}
    decoded_df = read_workbooks(
        make_df(spark, files.items(), "path string, content binary")
    )
    rows = collect_records(decoded_df, "path", "sheet_row")
    assert [(r["path"], r["sheet_row"], r["cells"]) for r in rows if r["error"]] == [
        (name, 0, None) for name in sorted(corrupt_files)
    ]
    assert [(r["path"], r["sheet_row"]) for r in rows if not r["error"]] == [
        ("long", row_number) for row_number in range(1, 5_001)
    ]


def test_drop_folder_lists_all_workbooks_and_ignores_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "PATHS_PER_PAGE", 4)
    names = [
        "a.xlsx",
        "50% + #1?.xlsx",
        "ü[1]{x}*.xlsx",
        "_a.xlsx",
        ".a.xlsx",
        "at 10:30 %41.xlsx",
    ]
    expected_files = {name: name.encode() for name in names} | {"empty.xlsx": b""}
    ignored_paths = [
        "~$a.xlsx",
        "a.XLSX",
        "a.csv",
        "old/a.xlsx",
        "year=2025/a.xlsx",
        "dir.xlsx/a.xlsx",
    ]
    folder = write_drop_files(
        tmp_path / "in [1]", expected_files | dict.fromkeys(ignored_paths, b"x")
    )
    metadata_rows = extract_file_metadata(read_drop_folder(spark, folder)).collect()
    assert sorted(row[:3] for row in metadata_rows) == sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in expected_files.items()
    )


@pytest.mark.parametrize("name", ["export.bin", "~$a.xlsx", "_a.xlsx", "a:b.xlsx"])
def test_single_file_is_read_regardless_of_name(spark, tmp_path, name):
    write_drop_files(tmp_path, {name: b"x", "other.xlsx": b"y"})
    (file,) = read_drop_folder(spark, str(tmp_path / name)).collect()
    assert (file.path, bytes(file.content)) == (name, b"x")


def test_raises_when_folder_is_missing_or_has_no_workbooks(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    write_drop_files(tmp_path / "litter", {"~$a.xlsx": b"x", "old/a.xlsx": b"x"})
    for folder in ("missing", "empty", "litter"):
        with pytest.raises(MissingInputError):
            read_drop_folder(spark, str(tmp_path / folder))


def make_large_workbook(num_rows: int, trailing_xml: str = "") -> bytes:
    """Build a workbook in which each row references a distinct shared string."""
    rows_xml = "".join(f'<row><c t="s"><v>{n}</v></c></row>' for n in range(num_rows))
    return workbook_from_xml(
        rows_xml + trailing_xml,
        "".join(f"<si><t>é{n}</t></si>" for n in range(num_rows)),
    )


def test_large_sheet_is_parsed_with_low_peak_memory():
    content = make_large_workbook(40_000)
    tracemalloc.start()
    try:
        match_count = sum(
            cells == [f"é{row_number - 1}"]
            for row_number, cells in FirstSheet(content).rows()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_count == 40_000 and peak_bytes < 4_000_000


def test_decoding_is_atomic_per_file_when_rows_spill_to_disk(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "_HELD_IN_MEMORY_BYTES", 1)
    # Synthetic workbook with a deliberately invalid shared string index.
    corrupt_workbook = make_large_workbook(1500, '<row><c t="s"><v>-1</v></c></row>')
    files_df = make_df(
        spark,
        [("a", make_large_workbook(1500)), ("b", corrupt_workbook)],
        "path string, content binary",
    )
    *rows, error_row = collect_records(read_workbooks(files_df), "path", "sheet_row")
    assert [row["cells"] for row in rows] == [[f"é{n}"] for n in range(1500)]
    assert (error_row["path"], error_row["error"]) == ("b", "KeyError: -1")


def test_decode_workbooks_limits_files_per_batch(spark, monkeypatch):
    build_status_batch = workbooks._status_batch
    monkeypatch.setattr(
        workbooks,
        "_decode_partition",
        lambda batches: (build_status_batch(str(len(b)), None) for b in batches),
    )
    ids_df = spark.newSession().range(40, numPartitions=1)
    files_df = ids_df.selectExpr(
        "string(id) path", "binary(repeat(string(id % 10), 300000)) content"
    )
    batch_sizes = [
        int(row.path) for row in workbooks.decode_workbooks(files_df, "path").collect()
    ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 4
