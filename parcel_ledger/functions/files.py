"""Column expressions that derive metadata from file names and contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

WORKBOOK_SUFFIX = ".xlsx"
LOCK_FILE_PREFIX = "~$"


def is_workbook_name(path: Column) -> Column:
    """Return whether a path relative to the drop folder is a workbook to ingest."""
    return (
        path.endswith(WORKBOOK_SUFFIX)
        & ~path.startswith(LOCK_FILE_PREFIX)
        & ~path.contains("/")
    )


def content_hash(content: Column | str = "content") -> Column:
    """Return the lowercase hex SHA-256 of a file's bytes, identifying it regardless of name."""
    return sha2(content, 256)


def billing_period(file_name: Column) -> Column:
    """The 6 or 8 digits that end a name like ``invoice_20250823.xlsx``, as text; else null."""
    suffix = substring_index(regexp_replace(file_name, r"\.[^.]*\z", ""), "_", -1)
    return when(suffix.rlike(r"\A(?:\d{6}|\d{8})\z"), suffix)


def derived_uuid(namespace: str, *columns: Column | str) -> Column:
    """Build a name-based UUID (version 8, RFC 9562) from the given columns.

    Unlike a random UUID, it is deterministic across Spark task retries.
    """
    digest = sha2(concat_ws("\x00", lit(namespace), *columns), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
