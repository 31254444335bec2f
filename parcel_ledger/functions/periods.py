"""Date bucketing expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    trunc,
    unix_seconds,
)

_FIRST_MONDAY = "0001-01-01"


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date_col, "month")


def week_index(date_col: Column | str) -> Column:
    """Return a sequential week index for week arithmetic and window range frames."""
    return (datediff(date_col, lit(_FIRST_MONDAY).cast("date")) / 7).cast("int")


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))
