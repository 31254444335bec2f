"""Incremental report refresh: merge batches of new lines instead of rebuilding the report.

Each line must belong to exactly one batch, and batches must be applied in ascending order;
``merge_new_loads`` ensures both. Applying a batch is idempotent, so jobs can be retried safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from parcel_ledger.errors import LedgerError
from parcel_ledger.functions.charges import is_tracked
from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.operators import reports
from parcel_ledger.operators.combine import join_group_summary, union_all
from parcel_ledger.operators.lines import extract_named_fields, parse_and_classify_lines
from parcel_ledger.operators.visibility import filter_loaded_rows
from parcel_ledger.schemas import (
    MERGED_LOAD_SCHEMA,
    SHIPMENT_COST_SCHEMA,
    WEEK_SHIPMENT_SCHEMA,
    WEEKLY_SPEND_SCHEMA,
)
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import materialize, scratch_scope, staged
from parcel_ledger.sources.upsert_table import LAST_BATCH, UpsertTable


def _merge_aggregates(
    existing: DataFrame,
    increments: Sequence[DataFrame],
    key: str,
    min_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge increments into existing aggregates, using min for ``min_columns`` and sum otherwise."""
    existing = existing.drop(LAST_BATCH)
    agg_exprs = [
        (F.min if name in min_columns else F.sum)(name).cast(dtype).alias(name)
        for name, dtype in existing.drop(key).dtypes
    ]
    return union_all([existing, *increments]).groupBy(key).agg(*agg_exprs)


class ShipmentCostTable:
    """Incremental shipment cost report. Each batch upserts only the affected shipments."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._table = UpsertTable(
            spark, f"{path}/shipments", SHIPMENT_COST_SCHEMA, ["tracking_number"]
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._table.has_batch(batch_id)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Insert the batch's new shipments and update previously billed ones."""
        if self.has_batch(batch_id):
            return
        with staged(reports.shipment_cost(lines)) as batch_costs:
            existing_costs = self._table.lookup(batch_costs)
            merged = _merge_aggregates(
                existing_costs,
                [batch_costs],
                "tracking_number",
                reports.SHIPMENT_ATTRIBUTE_COLUMNS,
            )
            self._table.upsert(merged, batch_id)

    def read(self) -> DataFrame:
        """Read the report, including the ``last_batch`` that updated each shipment."""
        return self._table.read()

    def compact(self) -> list[str]:
        """Compact the applied batches and return the obsolete folders."""
        return self._table.compact()


class WeeklySpendTable:
    """Incremental weekly spend report. Each batch upserts only the affected weeks.

    Distinct counts are not additive, so a state table tracks the shipments already counted for
    each week. Lines from earlier batches are never reread.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._weeks = UpsertTable(
            spark, f"{path}/weeks", WEEKLY_SPEND_SCHEMA, ["week_start"]
        )
        self._counted = UpsertTable(
            spark, f"{path}/shipments", WEEK_SHIPMENT_SCHEMA, WEEK_SHIPMENT_SCHEMA.names
        )

    def _count_new_shipments(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's new (week, shipment) pairs and return their count per week."""
        week_shipments = lines.filter(is_tracked()).select(*WEEK_SHIPMENT_SCHEMA.names)
        # Filter by week range so predicate pushdown can skip the Parquet files of other weeks.
        week = col("week_start")
        min_week, max_week = week_shipments.agg(
            F.min(week).cast("string"), F.max(week).cast("string")
        ).first()
        existing_pairs = self._counted.versions().filter(
            week.between(min_week, max_week)
        )
        new_pairs = week_shipments.distinct().join(
            existing_pairs, WEEK_SHIPMENT_SCHEMA.names, "left_anti"
        )
        self._counted.upsert(new_pairs.sortWithinPartitions("week_start"), batch_id)

        # Count the stored rows so a retry is correct if an earlier attempt failed after the write.
        batch_pairs = self._counted.versions().filter(col(LAST_BATCH) == batch_id)
        return batch_pairs.groupBy("week_start").agg(count("*").alias("shipment_count"))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._weeks.has_batch(batch_id)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Merge the batch's lines into their invoice weeks, including any late-arriving lines."""
        if self.has_batch(batch_id):
            return
        with staged(
            reports.with_invoice_week(lines.select(*reports.WEEKLY_INPUT_COLUMNS))
        ) as lines:
            new_shipment_counts = self._count_new_shipments(lines, batch_id)
            new_spend = lines.groupBy("week_start").agg(
                count("*").alias("invoice_line_rows"),
                lit(0).alias("shipment_count"),
                *reports.spend_aggregates(),
            )
            existing_spend = self._weeks.read().join(
                new_spend, "week_start", "left_semi"
            )
            self._weeks.upsert(
                _merge_aggregates(
                    existing_spend, [new_spend, new_shipment_counts], "week_start"
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Read the report, including the ``last_batch`` that updated each week."""
        return self._weeks.read()

    def compact(self) -> list[str]:
        """Compact the applied batches and return the obsolete folders."""
        return self._weeks.compact() + self._counted.compact()


def _find_unmerged_loads(
    rows: DataFrame, loads: DataFrame, merged_loads: DataFrame
) -> DataFrame:
    """Return the successful loads that have unmerged rows, as ``MERGED_LOAD_SCHEMA`` records."""
    load_stats = rows.groupBy("load_event_id").agg(
        F.max("bronze_row_id").alias("through_row_id"), count("*").alias("merged_rows")
    )
    previous_stats = merged_loads.select(
        "load_event_id", "through_row_id", "merged_rows"
    ).toDF("load_event_id", "after_row_id", "old_rows")
    joined_stats = filter_loaded_rows(load_stats, loads).join(
        previous_stats, "load_event_id", "left"
    )
    new_row_count = col("merged_rows") - zero_if_null("old_rows")
    return joined_stats.withColumn("new_rows", new_row_count).filter(new_row_count > 0)


def _get_batch_lines(rows: DataFrame, batch_loads: DataFrame) -> DataFrame:
    """Return the typed lines within the id ranges of a batch's ``MERGED_LOAD_SCHEMA`` records."""
    row_id = col("bronze_row_id")
    after_row_id = col("after_row_id")
    is_new = (after_row_id.isNull() | (row_id > after_row_id)) & (
        row_id <= col("through_row_id")
    )

    def filter_to_batch(df: DataFrame) -> DataFrame:
        return join_group_summary(
            df,
            batch_loads,
            ["load_event_id"],
            group_size="merged_rows",
            spread_by="bronze_row_id",
        ).filter(is_new)

    # Scan two narrow columns to find the batch's id range, so Parquet predicate pushdown can skip
    # reading the arrays of older rows.
    row_count, *id_range = (
        filter_to_batch(rows).agg(count("*"), F.min(row_id), F.max(row_id)).first()
    )
    if row_count != batch_loads.agg(F.sum("new_rows")).first()[0]:
        raise LedgerError(
            "A load gained rows below ids already merged. Refresh into a new folder."
        )
    return parse_and_classify_lines(
        filter_to_batch(extract_named_fields(rows.filter(row_id.between(*id_range))))
    )


def merge_new_loads(
    store: RawStore, table: ShipmentCostTable | WeeklySpendTable
) -> DataFrame:
    """Apply rows that became visible since the last call as one batch and return the report.

    Tracks a row id high-water mark per load, so it can run concurrently with ingestion and still
    pick up loads that succeed later and rows appended after a load succeeds. Each batch is recorded
    before it is applied; if a call fails between those steps, the next call completes the batch.
    """
    merged_loads = UpsertTable(
        store.spark, f"{table.path}/loads", MERGED_LOAD_SCHEMA, ["load_event_id"]
    )
    loads, rows = store.loads(), store.rows()

    def apply_batch(batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.apply(
                _get_batch_lines(
                    rows, merged_loads.versions().filter(col(LAST_BATCH) == batch_id)
                ),
                batch_id,
            )

    with scratch_scope():
        last_batch_id = merged_loads.last_batch()
        if last_batch_id >= 0:
            apply_batch(last_batch_id)
        unmerged_loads = materialize(
            _find_unmerged_loads(rows, loads, merged_loads.read())
        )
        if not unmerged_loads.isEmpty():
            merged_loads.upsert(unmerged_loads, last_batch_id + 1)
            apply_batch(last_batch_id + 1)
    return table.read()
