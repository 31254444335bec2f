"""Parse the first sheet of an .xlsx file into text cells. Runs per file inside a Spark task."""

from __future__ import annotations

import io
import posixpath
import re
from array import array
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from string import ascii_uppercase, digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# Sheet size limits and the built-in date and time number formats (ECMA-376).
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
DATE_FORMAT_IDS = frozenset([*range(14, 23), 45, 46, 47])

# Matches the literal parts of a number format: quoted text, escapes, colours and locales.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)


def _get_related_parts(archive: ZipFile, part: str, rel_type: str) -> dict[str, str]:
    """Map relationship IDs to archive paths for a part's relationships of the given type."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        )[1:]
        for rel in relationships
        if rel.get("Type", "").endswith(f"/{rel_type}")
    }


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of date-formatted styles, as strings matching a cell's ``s`` attribute."""
    is_date_format = dict.fromkeys(map(str, DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).partition(";")[0]
        is_date_format[custom_format.get("numFmtId")] = bool(
            set(format_code.lower()) & set("ymdhs")
        )
    cell_formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_formats
        if is_date_format.get(style.get("numFmtId"))
    }


class _ColumnIndex(dict):
    """A lazily populated mapping from column letters to zero-based indices."""

    def __missing__(self, letters: str) -> int:
        number = 0
        for letter in letters.upper():
            number = number * 26 + ascii_uppercase.index(letter) + 1
        if not 1 <= number <= MAX_COLUMNS:
            raise ValueError(f"a sheet has no column {letters!r}")
        self[letters] = number - 1
        return number - 1


class _SharedStrings:
    """Zero-indexed shared strings, packed into one buffer because a workbook may have millions."""

    def __init__(self, texts: Iterable[str] = ()) -> None:
        self._bytes = bytearray()
        self._bounds = array("q", [0])
        for text in texts:
            self._bytes += text.encode()
            self._bounds.append(len(self._bytes))
        self._count = len(self._bounds) - 1

    def __getitem__(self, number: int) -> str:
        if not 0 <= number < self._count:
            raise KeyError(number)
        return self._bytes[self._bounds[number] : self._bounds[number + 1]].decode()


class FirstSheet:
    """Reader for the first worksheet by tab order. Malformed input raises here or in ``rows``."""

    def __init__(self, content: bytes) -> None:
        self._archive = archive = ZipFile(io.BytesIO(content))
        if corrupt_member := archive.testzip():
            raise ValueError(f"archive member {corrupt_member} is damaged")
        (workbook_part,) = _get_related_parts(archive, "", "officeDocument").values()
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        self._namespace = workbook.tag.removesuffix("workbook")
        self._value_tag = self._namespace + "v"

        sheet_parts_by_id = _get_related_parts(archive, workbook_part, "worksheet")
        ordered_sheet_parts = [
            sheet_parts_by_id[value]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id") and value in sheet_parts_by_id
        ]
        if not ordered_sheet_parts:
            raise ValueError("the workbook has no worksheet")
        self._sheet_part = ordered_sheet_parts[0]

        date1904_flags = [
            settings.get("date1904") for settings in workbook.iterfind("{*}workbookPr")
        ]
        self._counts_from_1904 = "1" in date1904_flags or "true" in date1904_flags
        self._date_styles = set()
        for part in _get_related_parts(archive, workbook_part, "styles").values():
            self._date_styles = _date_styles(ElementTree.fromstring(archive.read(part)))
        self._shared_strings = _SharedStrings()
        for part in _get_related_parts(
            archive, workbook_part, "sharedStrings"
        ).values():
            self._shared_strings = _SharedStrings(
                map(self._text, self._elements(part, "si"))
            )

    def _elements(self, part: str, local_name: str) -> Iterator[Element]:
        """Stream a part's XML elements with the given name, releasing each after use."""
        tag = self._namespace + local_name
        # Parse under a synthetic root so the tree is accessible while it is being built.
        builder = ElementTree.TreeBuilder()
        parent = root = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream, parser=parser):
                if element.tag == tag:
                    yield element
                    if element not in parent:
                        parent = next(node for node in root.iter() if element in node)
                    parent.remove(element)

    def _text(self, string_item: Element) -> str:
        """Concatenate plain text and rich-text runs, excluding phonetic hints."""
        runs = (string_item, *string_item.findall(self._namespace + "r"))
        return "".join([run.findtext(self._namespace + "t", "") for run in runs])

    def _date(self, serial: float) -> str:
        if self._counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        try:
            return str(epoch + timedelta(seconds=round(serial * 86_400)))
        except OverflowError:
            return "#VALUE!"

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            string_item = cell.find(self._namespace + "is")
            return None if string_item is None else self._text(string_item)
        raw_value = cell.findtext(self._value_tag)
        if not raw_value:
            return None
        if cell_type == "s":
            return self._shared_strings[int(raw_value)]
        if cell_type == "n":
            if cell.get("s", "0") in self._date_styles:
                return self._date(float(raw_value))
            return str(
                int(raw_value)
                if raw_value.strip().lstrip("+-").isdigit()
                else float(raw_value)
            )
        if cell_type == "b":
            return str(bool(int(raw_value)))
        if cell_type == "d":
            return str(
                datetime.fromisoformat(raw_value).replace(microsecond=0, tzinfo=None)
            )
        return raw_value

    def rows(self) -> Iterator[tuple[int, list[str | None]]]:
        """Yield ``(row_number, cells)`` for each non-empty row, from column A to its last value."""
        row_number, column_indices = 0, _ColumnIndex()
        for row in self._elements(self._sheet_part, "row"):
            prev_row_number = row_number
            row_number = int(row.get("r", row_number + 1))
            if not prev_row_number < row_number <= MAX_ROWS:
                raise ValueError(
                    f"row {row_number} cannot follow row {prev_row_number}"
                )
            values, column = {}, -1
            for cell in row.findall(self._namespace + "c"):
                cell_ref = cell.get("r")
                column = (
                    column_indices[cell_ref.rstrip(digits)] if cell_ref else column + 1
                )
                if (value := self._value(cell)) is not None:
                    values[column] = value
            if values:
                yield row_number, list(map(values.get, range(max(values) + 1)))
