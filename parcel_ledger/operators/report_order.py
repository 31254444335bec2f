"""Report sort orders. Stored tables do not preserve row order, so sorting is applied on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, lit

from parcel_ledger.operators import reports
from parcel_ledger.operators.combine import union_all
from parcel_ledger.operators.outliers import shipment_cost_outliers
from parcel_ledger.operators.ranking import with_row_number
from parcel_ledger.sources.scratch import staged

# The sort keys of each report. All are descending (newest or largest first), with nulls first.
REPORT_SORT_COLUMNS = {
    "credit_lines": ("invoice_date", "transaction_date"),
    "weekly_spend": ("week_start",),
    "accessorial_summary": ("total_amount",),
    "load_audit_summary": ("last_ingested_at",),
    "duplicate_charges": ("dup_total_amount", "dup_count"),
    "shipment_cost_outliers": ("z_score", "total_shipment_cost"),
}


def _sort_keys(report_name: str) -> list[Column]:
    return [desc_nulls_first(key) for key in REPORT_SORT_COLUMNS[report_name]]


def sort_report(report_name: str, df: DataFrame) -> DataFrame:
    """Sort the named report by its sort keys, or return it unchanged if none are defined."""
    return (
        df.orderBy(*_sort_keys(report_name))
        if report_name in REPORT_SORT_COLUMNS
        else df
    )


def rank_report_rows(lines: DataFrame) -> DataFrame:
    """Compute ``report_rank`` for every row of each report that has a sort order.

    A report row is identified by ``first_row_id``, the smallest raw row id among its lines, which
    also breaks ties. All reports are ranked in one distributed sort: each populates its own sort
    key columns and leaves the others null.
    """
    row_id = col("bronze_row_id")
    first_row_id = F.min(row_id).alias("first_row_id")
    with staged(lines.select(*reports.REPORT_INPUT_COLUMNS)) as lines:
        report_dfs = {
            "credit_lines": reports.credit_lines(lines, row_id.alias("first_row_id")),
            "weekly_spend": reports.weekly_spend(lines, first_row_id),
            "accessorial_summary": reports.accessorial_summary(lines, first_row_id),
            "load_audit_summary": reports.load_audit_summary(lines, first_row_id),
            "duplicate_charges": reports.duplicate_charges(lines, first_row_id),
            "shipment_cost_outliers": shipment_cost_outliers(
                reports.shipment_cost(lines, first_row_id)
            ),
        }
        combined_df = union_all(
            report_dfs[name].select(lit(name).alias("report"), "first_row_id", *keys)
            for name, keys in REPORT_SORT_COLUMNS.items()
        )
        sort_keys = [key for name in REPORT_SORT_COLUMNS for key in _sort_keys(name)]
        ranked_df = with_row_number(
            combined_df, "report_rank", ["report"], [*sort_keys, "first_row_id"]
        )
    return ranked_df.select("report", "report_rank", "first_row_id")
