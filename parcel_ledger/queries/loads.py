"""Queries over the load history and the incoming and stored raw rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.operators import loads
from parcel_ledger.plans import ingest, raw_layer
from parcel_ledger.queries.inputs import DEFAULT_RUN_AT
from parcel_ledger.queries.sheet_rows import WITH_KEPT_ROWS_SQL
from parcel_ledger.sources.json_export import export_raw_rows, import_raw_rows
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import create_scratch_folder
from parcel_ledger.sources.tables import read_table

_DEFAULT_RUN_AT_SQL = f"TIMESTAMPTZ '{DEFAULT_RUN_AT.isoformat()}'"


def start_loads(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Start and return a load attempt for each registered file without a successful load."""
    return raw_layer.start_loads(RawStore.open(spark, folder).branch(), run_at)


def complete_loads(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Mark in-progress loads with decoded sheets as SUCCESS and return the load history."""
    store = RawStore.open(spark, folder).branch()
    return raw_layer.complete_loads(
        store, read_table(spark, folder, "decoded_row"), run_at
    )


COMPLETE_LOADS_SQL = f"""{WITH_KEPT_ROWS_SQL}, closed AS (
    SELECT load_event.* REPLACE (
        {_DEFAULT_RUN_AT_SQL} AS finished_at, 'SUCCESS' AS status, NULL AS error_message,
        coalesce(kept_rows, 0) AS rows_read, coalesce(kept_rows, 0) AS rows_inserted
    )
    FROM load_event
    LEFT JOIN (SELECT load_event_id, count(*) AS kept_rows FROM kept GROUP BY ALL)
    USING (load_event_id)
    WHERE load_event.status = 'STARTED' AND load_event_id IN (SELECT load_event_id FROM decoded_row)
)
FROM closed UNION ALL FROM load_event ANTI JOIN closed USING (load_event_id)
"""


def fail_loads(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Mark in-progress loads that reported a failure as FAILED and return the load history."""
    store = RawStore.open(spark, folder).branch()
    return raw_layer.fail_loads(store, read_table(spark, folder, "load_update"), run_at)


FAIL_LOADS_SQL = f"""
WITH failures AS (
    FROM load_update WHERE status = 'FAILED'
    QUALIFY row_number() OVER (PARTITION BY load_event_id ORDER BY update_id DESC) = 1
), closed AS (
    SELECT attempt.* REPLACE (
        {_DEFAULT_RUN_AT_SQL} AS finished_at, 'FAILED' AS status,
        greatest(attempt.rows_read, failures.rows_read) AS rows_read,
        greatest(attempt.rows_inserted, failures.rows_inserted) AS rows_inserted,
        coalesce(failures.error_message, 'No reason was reported.')[:5000] AS error_message
    )
    FROM load_event AS attempt JOIN failures USING (load_event_id) WHERE attempt.status = 'STARTED'
)
FROM closed UNION ALL FROM load_event ANTI JOIN closed USING (load_event_id)
"""


def staged_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pending status updates into the load history and return each attempt's current state."""
    store = RawStore.open(spark, folder).branch()
    return raw_layer.merge_load_updates(store, read_table(spark, folder, "load_update"))


STAGED_LOADS_SQL = """
WITH records AS (
    FROM load_update
    WHERE load_event_id IS NOT NULL AND started_at IS NOT NULL
      AND file_id IN (SELECT file_id FROM file_registry)
      AND status IN ('STARTED', 'SUCCESS', 'FAILED') AND rows_read >= 0 AND rows_inserted >= 0
    UNION ALL SELECT NULL, * FROM load_event
)
SELECT * EXCLUDE (update_id)
       REPLACE (if(status = 'FAILED', error_message[:5000], NULL) AS error_message)
FROM records
QUALIFY row_number() OVER (
    PARTITION BY load_event_id ORDER BY status IN ('SUCCESS', 'FAILED') DESC, update_id DESC
) = 1
"""


def file_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the load attempts, retries and latest status of each registered file."""
    store = RawStore.open(spark, folder)
    return loads.summarize_file_loads(store.files(), store.loads())


FILE_LOAD_HISTORY_SQL = """
SELECT file_registry.*, count(status) AS attempts,
       count(*) FILTER (status = 'FAILED') AS failed_attempts,
       count(*) FILTER (status = 'STARTED') AS open_attempts,
       count(*) FILTER (status = 'SUCCESS') AS success_loads,
       last(status ORDER BY started_at, load_event_id) AS last_status,
       min(finished_at) FILTER (status = 'SUCCESS') AS loaded_at
FROM file_registry LEFT JOIN load_event USING (file_id) GROUP BY ALL
"""


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered file's latest status and the row count it contributes to reports."""
    return ingest.ingest_status(RawStore.open(spark, folder))


INGEST_STATUS_SQL = f"""
SELECT file_hash_sha256, original_filename, last_status, success_loads, attempts,
       (SELECT count(*) FROM invoice_row JOIN load_event USING (load_event_id)
        WHERE status = 'SUCCESS' AND invoice_row.file_id = history.file_id) AS visible_rows
FROM ({FILE_LOAD_HISTORY_SQL}) AS history
"""


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each load's recorded row count with the rows actually stored."""
    store = RawStore.open(spark, folder)
    return loads.reconcile_load_counts(store.loads(), store.rows())


LOAD_RECONCILIATION_SQL = """
SELECT load_event_id, status, rows_inserted, count(bronze_row_id) AS stored_rows,
       greatest(max(row_number), 0) - count(DISTINCT row_number) FILTER (row_number >= 1)
           AS missing_row_numbers,
       CASE WHEN status IS NULL THEN 'UNKNOWN_LOAD'
            WHEN status <> 'SUCCESS' THEN if(stored_rows > 0, 'LEFTOVER_ROWS', 'OK')
            WHEN stored_rows <> rows_inserted OR missing_row_numbers > 0 THEN 'MISMATCH'
            ELSE 'OK' END AS verdict
FROM load_event FULL JOIN invoice_row USING (load_event_id)
GROUP BY load_event_id, status, rows_inserted
"""


def append_raw_rows(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Append incoming rows subject to the raw table's constraints and return each row's outcome."""
    store = RawStore.open(spark, folder).branch()
    return raw_layer.append_raw_rows(
        store, read_table(spark, folder, "incoming_row"), run_at
    )


APPEND_RAW_ROWS_SQL = """
WITH screened AS (
    SELECT *, CASE
        WHEN file_id IS NULL OR load_event_id IS NULL OR row_number IS NULL OR raw_json IS NULL
            THEN 'MISSING_VALUE'
        WHEN row_number < 1 THEN 'BAD_ROW_NUMBER'
        WHEN file_id NOT IN (SELECT file_id FROM file_registry)
            OR load_event_id NOT IN (SELECT load_event_id FROM load_event) THEN 'UNKNOWN_PARENT'
        WHEN NOT json_valid(raw_json) THEN 'BAD_JSON'
        WHEN json_type(raw_json) <> 'ARRAY'
            OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(raw_json, '$[*]')) THEN 'BAD_JSON'
        WHEN (load_event_id, row_number) IN (SELECT (load_event_id, row_number) FROM invoice_row)
            THEN 'ALREADY_STORED'
    END AS fault
    FROM incoming_row
), decided AS (
    SELECT *, min(arrival_id) OVER (PARTITION BY load_event_id, row_number, fault) AS first_arrival,
           coalesce(fault, if(arrival_id = first_arrival, 'INSERTED', 'REPEATED')) AS outcome
    FROM screened
)
SELECT arrival_id, load_event_id, row_number, outcome,
       from_json(if(outcome = 'INSERTED', raw_json, NULL), '["VARCHAR"]') AS raw_values
FROM decided
"""


def raw_json_roundtrip(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Export all raw rows as JSON text to a new folder at ``export_path`` and read them back."""
    export_path = export_path or f"{create_scratch_folder(spark, 'export')}/invoice_row"
    export_raw_rows(RawStore.open(spark, folder).rows(), export_path)
    return import_raw_rows(spark, export_path)
