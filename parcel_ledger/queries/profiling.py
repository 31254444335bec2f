"""Column profiling queries that verify the export layout matches the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.operators import profiling
from parcel_ledger.operators.lines import invoice_cells
from parcel_ledger.queries.inputs import WITH_LINES_SQL, typed_value_sql
from parcel_ledger.queries.lines import staged_rows


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column: non-null count, date and decimal counts, and most frequent value."""
    return profiling.profile_columns(invoice_cells(staged_rows(spark, folder)))


COLUMN_PROFILE_SQL = f"""{WITH_LINES_SQL}, counted AS (
    SELECT col_index, cell_value, cell_value AS invoice_date, cell_value AS net_amount,
           count(*) AS copies, count(cell_value) AS filled
    FROM cells GROUP BY col_index, cell_value
)
SELECT col_index, sum(copies)::BIGINT AS cell_count, sum(filled)::BIGINT AS filled_count,
       sum(if({typed_value_sql("invoice_date")} IS NULL, 0, copies))::BIGINT AS date_count,
       sum(if({typed_value_sql("net_amount")} IS NULL, 0, copies))::BIGINT AS decimal_count,
       max(length(cell_value))::INTEGER AS max_length,
       first(cell_value ORDER BY filled DESC, cell_value) AS top_value, max(filled) AS top_count
FROM counted GROUP BY col_index
"""


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts per column and month, as a cheap check for schema drift."""
    return profiling.approx_column_cardinality(
        invoice_cells(staged_rows(spark, folder))
    )


EXACT_COLUMN_CARDINALITY_SQL = f"""{WITH_LINES_SQL}
SELECT date_trunc('month', ingested_at)::DATE, col_index, count(*), count(DISTINCT cell_value)
FROM cells WHERE cell_value IS NOT NULL GROUP BY ALL ORDER BY ALL
"""
