"""Transform decoded sheet rows, ``(load_event_id, sheet_row, cells)``, into numbered raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, row_number, shiftright, when

from parcel_ledger.functions.cells import (
    pad_or_truncate,
    has_non_blank_cells,
    strip_cells,
)
from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.layout import EXPORT_WIDTH
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.ranking import with_running_totals
from parcel_ledger.sources.scratch import materialize

SHEET_ROW_KEY = ["load_event_id", "sheet_row"]

# Rows are numbered in blocks of 2^14 sheet rows, giving at most 2^18 blocks per load.
BLOCK_BITS = 14


def normalize_cells(rows: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from every cell and convert empty cells to null."""
    return rows.withColumn("cells", strip_cells(col("cells")))


def drop_sparse_rows(rows: DataFrame, min_filled: int = 1) -> DataFrame:
    """Drop rows with fewer than ``min_filled`` non-blank cells."""
    return rows.filter(has_non_blank_cells(col("cells"), min_filled))


def fit_row_width(rows: DataFrame, width: int | None = EXPORT_WIDTH) -> DataFrame:
    """Rename ``cells`` to ``raw_values``, padding or truncating to ``width`` unless it is None."""
    resized_df = (
        rows
        if width is None
        else rows.withColumn("cells", pad_or_truncate(col("cells"), width))
    )
    return resized_df.withColumnRenamed("cells", "raw_values")


def number_rows(rows: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based ``row_number`` within each load, in sheet order.

    Each block of sheet rows is numbered independently and then offset by the row count of the
    preceding blocks, so a large load is not processed by a single task.
    """
    block_keys = ["load_event_id", "_block"]
    with_block_df = rows.withColumn("_block", shiftright("sheet_row", BLOCK_BITS))
    preceding_window = (
        Window.partitionBy("load_event_id")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        with_block_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            zero_if_null(F.sum("count").over(preceding_window)).alias("_offset"),
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_keys).orderBy("sheet_row")
    )
    # A left join stops Spark from broadcasting the cells, whose compressed size is misleading.
    return with_block_df.join(offsets_df, block_keys, "left").select(
        *rows.columns,
        (col("_offset") + block_row_number).cast("int").alias("row_number"),
    )


def kept_rows(decoded_df: DataFrame, min_filled: int = 1) -> DataFrame:
    """Drop sparse rows, normalize cells and deduplicate by load and sheet row."""
    return normalize_cells(drop_sparse_rows(decoded_df, min_filled)).dropDuplicates(
        SHEET_ROW_KEY
    )


def clean_sheet_rows(
    decoded_df: DataFrame, min_filled: int = 1, width: int | None = EXPORT_WIDTH
) -> DataFrame:
    """Drop blank rows, then normalize, deduplicate, number and resize the rest to ``width``.

    Filtering precedes truncation, so a row with values only beyond ``width`` is kept as all nulls.
    """
    numbered_df = number_rows(materialize(kept_rows(decoded_df, min_filled)))
    return fit_row_width(numbered_df, width).select(
        *SHEET_ROW_KEY, "row_number", "raw_values"
    )


def count_kept_rows(decoded_df: DataFrame, min_filled: int = 1) -> DataFrame:
    """Count ``kept_rows`` for every load with a decoded row; a blank sheet counts as 0."""
    valid_sheet_row = when(
        has_non_blank_cells(col("cells"), min_filled), col("sheet_row")
    )
    return decoded_df.groupBy("load_event_id").agg(
        count_distinct(valid_sheet_row).alias("kept_rows")
    )


def assign_row_ids(
    numbered_df: DataFrame, attempts: DataFrame, last_row_id: int
) -> DataFrame:
    """Add ``file_id`` and ``bronze_row_id`` to the numbered rows of the given attempts.

    ``attempts`` provides each load's ``kept_rows`` count. Ids are consecutive from
    ``last_row_id + 1``, ordered by start time, load and row number. Only the loads are sorted,
    never their rows, and the ids are deterministic, so task retries produce the same values.
    """
    load_sizes_df = attempts.select(
        "load_event_id", "file_id", "started_at", "kept_rows"
    )
    cumulative_df = with_running_totals(
        load_sizes_df,
        [],
        ["started_at", "load_event_id"],
        {"rows_through": col("kept_rows")},
    )
    joined_df = join_group_summary(
        numbered_df,
        cumulative_df,
        ["load_event_id"],
        group_size="kept_rows",
        spread_by="row_number",
    )
    row_id = col("rows_through") - col("kept_rows") + col("row_number") + last_row_id
    return joined_df.select(
        *numbered_df.columns, "file_id", row_id.alias("bronze_row_id")
    )
