"""Parsers for the export's date and numeric fields.

Spark's casts are too permissive for invoices: they interpret ``2025`` and the spreadsheet serial
``45892`` as years, and they strip tabs. Each parser therefore validates the format first and
returns null on a mismatch. None depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_replace, substring, trim, when

AMOUNT_TYPE = "decimal(18,6)"

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
_MONTH_FIRST_DATE = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
_COMPACT_DATE = r"(?!0000)(\d{4})(\d\d)(\d\d)"
_OTHER_DATE = rf"\A(?:{_MONTH_FIRST_DATE}|{_COMPACT_DATE})\z"
# The capture groups of the unmatched format are empty.
_OTHER_DATE_AS_ISO = "$3$4-$1$5-$2$6"

_INTEGER = r"\A[+-]?\d++\z"
_MANTISSA = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_DECIMAL = _MANTISSA + r"\z"
_SCIENTIFIC_DECIMAL = _MANTISSA + r"[eE][+-]?\d++\z"


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` (any time part is ignored), ``M/d/yyyy`` or ``yyyyMMdd``."""
    return (
        when(text.rlike(_ISO_DATE), substring(text, 1, 10))
        .when(
            text.rlike(_OTHER_DATE),
            regexp_replace(text, _OTHER_DATE, _OTHER_DATE_AS_ISO),
        )
        .try_cast("date")
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(text.rlike(_INTEGER), text).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a plain or scientific number below 10^12, rounded half away from zero to 6 places."""
    # Check the magnitude as a double first: the decimal cast would spend minutes expanding
    # an exponent such as 1e-99999999.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-7, "0").when(magnitude < 1e13, text)
    return (
        when(text.rlike(_PLAIN_DECIMAL), text)
        .when(text.rlike(_SCIENTIFIC_DECIMAL), scientific)
        .try_cast(AMOUNT_TYPE)
    )


def parse_zone(text: Column) -> Column:
    """Parse a rating zone of one to three digits as an integer, so that ``002`` equals ``2``."""
    return when(text.rlike(r"\A\d{1,3}\z"), text).try_cast("int")
