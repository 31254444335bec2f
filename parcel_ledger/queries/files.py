"""Queries over inbox workbooks and the file registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.operators import files
from parcel_ledger.plans import raw_layer
from parcel_ledger.queries.inputs import (
    DEFAULT_RUN_AT,
    WITH_LISTED_SQL,
    read_inbox_workbooks,
)
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import materialize


def fingerprint_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size and content hash of each workbook in the inbox."""
    return files.fingerprint_files(read_inbox_workbooks(spark, folder))


FINGERPRINT_FILES_SQL = (
    f"{WITH_LISTED_SQL} SELECT * EXCLUDE (detected_billing_period) FROM listed"
)


def detect_billing_period(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the billing period suffix, if any, from each filename without reading the content."""
    file_metadata = files.extract_file_metadata(read_inbox_workbooks(spark, folder))
    return file_metadata.select("path", "detected_billing_period")


DETECT_BILLING_PERIOD_SQL = (
    f"{WITH_LISTED_SQL} SELECT path, detected_billing_period FROM listed"
)


def staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file registry, with one row per distinct content hash ever received."""
    return RawStore.open(spark, folder).files()


STAGED_FILES_SQL = "FROM file_registry"


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the ingest action for each inbox workbook without decoding or storing it."""
    store = RawStore.open(spark, folder)
    fingerprints = materialize(fingerprint_files(spark, folder))
    return files.classify_pending_files(fingerprints, store.files(), store.loads())


PENDING_FILES_SQL = f"""{WITH_LISTED_SQL}, attempts AS (
    SELECT file_id, count(*) AS made, bool_or(status = 'SUCCESS') AS loaded
    FROM load_event GROUP BY ALL
)
SELECT path, file_id, coalesce(made, 0) AS prior_attempts,
       CASE WHEN loaded THEN 'SKIP'
            WHEN path > min(path) OVER (PARTITION BY file_hash_sha256) THEN 'COPY'
            WHEN made > 0 THEN 'RETRY' ELSE 'LOAD' END AS action
FROM listed LEFT JOIN file_registry USING (file_hash_sha256) LEFT JOIN attempts USING (file_id)
"""


def register_files(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Register inbox files with new content hashes and return the registry, flagging new rows."""
    store = RawStore.open(spark, folder).branch()
    return raw_layer.register_files(store, read_inbox_workbooks(spark, folder), run_at)
