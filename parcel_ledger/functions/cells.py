"""Column expressions for spreadsheet rows stored as arrays of strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    btrim,
    concat,
    exists,
    from_json,
    lit,
    size,
    transform,
    when,
)

# Unicode whitespace, including non-breaking spaces and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_CELL = rf"(?:null|{_JSON_STRING}){_JSON_WHITESPACE}"
_JSON_ROW = rf"\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_CELL}(?:,{_JSON_WHITESPACE}{_JSON_CELL})*+)?+\]{_JSON_WHITESPACE}\z"


def _is_non_blank(cell: Column) -> Column:
    return cell.isNotNull() & cell.rlike(f"[^{WHITE_SPACE}]")


def strip_cells(cells: Column) -> Column:
    """Strip leading and trailing whitespace from each cell and convert empty cells to null."""
    return transform(
        cells, lambda cell: when(_is_non_blank(cell), btrim(cell, lit(WHITE_SPACE)))
    )


def has_non_blank_cells(cells: Column, min_count: int) -> Column:
    """Return whether at least ``min_count`` cells are non-blank."""
    if min_count == 1:
        # Short-circuit on the first non-blank cell instead of testing all 244.
        return exists(cells, _is_non_blank)
    return size(F.filter(cells, _is_non_blank)) >= min_count


def pad_or_truncate(cells: Column, width: int) -> Column:
    """Pad the array with nulls or truncate it to exactly ``width`` cells."""
    padding = array_repeat(lit(None).cast("string"), width)
    return F.slice(concat(cells, padding), 1, width)


def is_json_row(text: Column) -> Column:
    """Return whether the text is a strict JSON array of strings and nulls.

    ``from_json`` is too permissive to validate this: it coerces numbers and nested values to
    strings, and accepts single quotes and trailing text.
    """
    return text.rlike(_JSON_ROW)


def cells_from_json(text: Column) -> Column:
    """Parse a JSON array into cells, preserving its length and null positions."""
    return from_json(text, "array<string>")
