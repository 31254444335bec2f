"""Test data builders for raw rows, stored tables and workbooks. All values are synthetic."""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcel_ledger.layout import EXPORT_WIDTH, FIELD_POSITIONS
from parcel_ledger.operators.lines import extract_named_fields, parse_and_classify_lines
from parcel_ledger.schemas import INVOICE_ROW_SCHEMA, TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 8, 26, 12, tzinfo=UTC)


def raw_values(**fields: object) -> list[str | None]:
    """Build an export row with the given fields populated and the rest null."""
    values: list[str | None] = [None] * EXPORT_WIDTH
    for name, value in fields.items():
        values[FIELD_POSITIONS[name]] = None if value is None else str(value)
    return values


def make_valid_line(**overrides: object) -> dict:
    """Build the fields of a line that passes validation, then apply the overrides."""
    return {
        "invoice_number": "I1",
        "account_number": "A1",
        "invoice_date": "2025-08-23",
        "tracking_number": "K1",
        "net_amount": "1.00",
        **overrides,
    }


def make_raw_rows(
    lines: Iterable[Mapping], load_id: str = "L1", first_id: int = 1
) -> list[dict]:
    """Build the ``invoice_row`` records of one load. Load ``Lx`` belongs to file ``Fx``."""
    return [
        {
            "bronze_row_id": first_id + index,
            "file_id": load_id.replace("L", "F"),
            "load_event_id": load_id,
            "row_number": index + 1,
            "raw_values": raw_values(**line),
            "ingested_at": BASE_TIMESTAMP,
        }
        for index, line in enumerate(lines)
    ]


def make_load_event(
    load_id: str = "L1", status: str = "SUCCESS", **overrides: object
) -> dict:
    """Build a ``load_event`` record."""
    return {
        "load_event_id": load_id,
        "file_id": load_id.replace("L", "F"),
        "started_at": BASE_TIMESTAMP,
        "status": status,
        "rows_read": 0,
        "rows_inserted": 0,
        **overrides,
    }


def make_file_record(file_id: str = "F1", **overrides: object) -> dict:
    """Build a ``file_registry`` record."""
    return {
        "file_id": file_id,
        "original_filename": f"{file_id}.xlsx",
        "file_hash_sha256": f"hash of {file_id}",
        "file_size_bytes": 1,
        "first_seen_at": BASE_TIMESTAMP,
        **overrides,
    }


def _to_arrow_table(
    records: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, records: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(records, schema))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every declared table into the folder, empty unless records are given for it."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_store(folder: Path, lines: Iterable[Mapping]) -> str:
    """Write a store containing one successful load of the given lines."""
    return write_tables(
        folder,
        file_registry=[make_file_record()],
        load_event=[make_load_event()],
        invoice_row=make_raw_rows(lines),
    )


def make_fields_df(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of the lines' named string fields, with rows numbered from 1."""
    return extract_named_fields(
        make_df(spark, make_raw_rows(lines), INVOICE_ROW_SCHEMA)
    )


def make_lines_df(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of parsed and classified lines."""
    return parse_and_classify_lines(make_fields_df(spark, lines))


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dicts with UTC timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles 0 to 4: general, built-in date, custom date, zero-padded number, coloured currency.
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="000"/>'
    '<numFmt numFmtId="166" formatCode="[Red]0.00&quot; USD&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    '<xf numFmtId="166"/></cellXfs>'
)


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, start=1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'


def workbook_from_xml(
    rows_xml: str, shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build a workbook with the given rows on its first tab, which is stored as ``sheet2.xml``."""
    second_tab_xml = '<row><c t="inlineStr"><is><t>second tab</t></is></c></row>'
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
            '<sheets><sheet r:id="rId2"/><sheet r:id="rId1"/></sheets></workbook>'
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for sheet_number, body in enumerate([second_tab_xml, rows_xml], start=1):
        sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_number}.xml"] = sheet
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(ZipInfo(name), text, ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(*rows: Sequence[str | None]) -> bytes:
    """Build a workbook of text cells. The same rows always produce identical bytes."""

    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return workbook_from_xml(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def write_drop_files(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files to a drop folder."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
