"""Derive the headerless export's column names from ``(header_name, content)`` rows of CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from parcel_ledger.errors import InvalidHeaderError
from parcel_ledger.functions.headings import (
    split_first_record,
    identifier,
    deduplicate_names,
)
from parcel_ledger.layout import EXPORT_WIDTH
from parcel_ledger.schemas import LINEAGE_COLUMNS


def derive_column_names(
    headers: DataFrame, num_columns: int = EXPORT_WIDTH
) -> DataFrame:
    """Derive a unique ``column_name`` for each ``position`` in each header, ignoring extra fields.

    A header with too few fields produces one row with position -1 and a null name. Lineage column
    names are reserved and never assigned.
    """
    parsed = headers.select(
        "header_name", split_first_record(col("content")).alias("fields")
    )
    names = deduplicate_names(
        transform(F.slice("fields", 1, num_columns), identifier), LINEAGE_COLUMNS
    )
    with_names = parsed.select(
        "header_name",
        size("fields").alias("heading_count"),
        when(size("fields") >= num_columns, names).alias("names"),
    )
    return with_names.select(
        "*", posexplode_outer("names").alias("position", "column_name")
    ).select(
        "header_name",
        coalesce("position", lit(-1)).alias("position"),
        "column_name",
        "heading_count",
    )


def collect_column_names(
    header: DataFrame, num_columns: int = EXPORT_WIDTH
) -> list[str]:
    """Collect a single header's column names in order.

    Raises ``InvalidHeaderError`` if the header has too few fields.
    """
    columns = derive_column_names(header, num_columns).take(num_columns)
    if len(columns) < num_columns or columns[0].column_name is None:
        field_count = columns[0].heading_count if columns else 0
        raise InvalidHeaderError(
            f"The export has {num_columns} columns, but the header names {field_count}."
        )
    return [
        column.column_name
        for column in sorted(columns, key=lambda column: column.position)
    ]
