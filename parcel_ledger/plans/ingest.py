"""Ingest workbooks into the raw store, deduplicated by content hash.

The write order makes a run safe to interrupt at any point: registry rows, STARTED attempts, raw
rows, then final statuses. Rows are visible only once their attempt is marked SUCCESS, so a crashed
run exposes no partial data, and the next run opens new attempts for the same files. Files are
archived and their results logged only after these writes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from parcel_ledger.functions.cells import has_non_blank_cells
from parcel_ledger.functions.files import content_hash
from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.layout import EXPORT_WIDTH
from parcel_ledger.operators import loads, sheet_rows
from parcel_ledger.operators.files import (
    HASH_COLUMN,
    fingerprint_files,
    match_hashes_to_registry,
    build_new_registry_rows,
    join_content_metadata,
)
from parcel_ledger.operators.visibility import filter_loaded_rows
from parcel_ledger.schemas import SUCCESS
from parcel_ledger.sources.drop_folder import read_drop_folder
from parcel_ledger.sources.file_tasks import archive_files, with_content
from parcel_ledger.sources.filesystem import FileSystem
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import materialize, scratch_scope, staged
from parcel_ledger.sources.workbooks import STATUS_ROW, decode_workbooks

# Placeholder attempt values reported for a file whose content is already loaded.
_SKIPPED_FILE = {
    "load_event_id": "SKIPPED_ALREADY_SUCCESS",
    "status": "SKIPPED",
    "rows_read": 0,
    "rows_inserted": 0,
}


@dataclass(frozen=True)
class IngestOptions:
    """Options for row filtering, row width, file archiving and run timestamps."""

    min_filled: int = 1
    """Rows with fewer non-blank cells than this are dropped."""
    width: int | None = EXPORT_WIDTH
    """Rows are padded or truncated to this many cells; None preserves their length."""
    archive: str | None = None
    """Folder to move loaded files to. Skipped and failed files are never moved."""
    run_at: datetime | None = None
    """Fixed timestamp for the whole run, overriding the system clock."""

    def now(self) -> datetime:
        """Return ``run_at`` if set, otherwise the current time, in UTC."""
        return (self.run_at or datetime.now(UTC)).astimezone(UTC)


def _plan_ingest(store: RawStore, files: DataFrame, started_at: datetime) -> DataFrame:
    """Return one row per file with its registry match, load history and proposed attempt."""
    fingerprints = materialize(fingerprint_files(files))
    matched = match_hashes_to_registry(fingerprints, store.files())
    planned = join_content_metadata(
        fingerprints, loads.with_attempt_summary(matched, store.loads())
    )
    return materialize(loads.open_attempts(planned, started_at, "path"))


def _compute_load_outcomes(attempts: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return each attempt with its ``kept_rows`` count and ``error`` (null on success)."""
    load_stats = decoded.groupBy("load_event_id").agg(
        count_if(col("sheet_row") != STATUS_ROW).alias("kept_rows"),
        F.max("error").alias("error"),
    )
    file_changed_error = when(
        col("kept_rows").isNull(), "The file changed or vanished during the load."
    )
    return attempts.join(load_stats, "load_event_id", "left").select(
        "load_event_id",
        "file_id",
        "started_at",
        zero_if_null("kept_rows").alias("kept_rows"),
        file_changed_error.otherwise(col("error")).alias("error"),
    )


def _decode_and_append_rows(
    store: RawStore, attempts: DataFrame, options: IngestOptions
) -> DataFrame:
    """Decode each attempt's file, append its rows, and return the load outcomes."""
    # Only these files are re-read. Verify the hash again in case they changed since the first read.
    pending = with_content(
        attempts.select("location", "file_size_bytes", HASH_COLUMN, "load_event_id")
    )
    decoded = decode_workbooks(
        pending.filter(content_hash() == col(HASH_COLUMN)), "load_event_id"
    )
    is_status_row = col("sheet_row") == STATUS_ROW
    filtered = decoded.filter(
        is_status_row | has_non_blank_cells(col("cells"), options.min_filled)
    )

    # Decoding is expensive. Stage the result so it is not recomputed, even after executor loss.
    with staged(sheet_rows.normalize_cells(filtered)) as normalized:
        outcomes = materialize(_compute_load_outcomes(attempts, normalized))
        if row_count := outcomes.agg(F.sum("kept_rows")).first()[0]:
            numbered = sheet_rows.number_rows(
                normalized.filter(~is_status_row).drop("error")
            )
            rows = sheet_rows.assign_row_ids(
                numbered, outcomes, store.reserve_row_ids(row_count)
            )
            resized = sheet_rows.fit_row_width(rows, options.width)
            store.append_rows(resized.withColumn("ingested_at", lit(options.now())))
    return outcomes


def _load_new_files(
    store: RawStore, files: DataFrame, options: IngestOptions, started_at: datetime
) -> DataFrame:
    """Load content that is not yet loaded, and return each file's attempt status or SKIPPED."""
    plan = _plan_ingest(store, files, started_at)
    should_decode = ~col("is_loaded") & (col("path") == col("first_path"))
    is_attempted = should_decode | col("error").isNotNull()

    attempts = plan.filter(should_decode)
    if attempts.isEmpty():
        results = plan.withColumn("error", lit(None))
    else:
        store.append_files(build_new_registry_rows(attempts, started_at))
        store.record_loads(attempts)
        outcomes = _decode_and_append_rows(store, attempts, options)
        with_outcomes = plan.join(
            outcomes.select("file_id", "kept_rows", "error"), "file_id", "left"
        )
        results = loads.close_attempts(
            loads.with_row_counters(with_outcomes), options.now()
        )
        store.record_loads(results.filter(is_attempted))
    return results.withColumns(
        {
            name: when(is_attempted, col(name)).otherwise(value)
            for name, value in _SKIPPED_FILE.items()
        }
    )


def _archive_ingested_files(
    results: DataFrame, archive: str | None, started_at: datetime
) -> DataFrame:
    if not archive:
        return results.withColumn("archived_to", lit(None).cast("string"))
    fs = FileSystem(results.sparkSession)
    fs.make_folder(archive)
    loaded_files = results.filter(loads.has_status(SUCCESS)).select("location")
    archived_files = archive_files(loaded_files, fs.require(archive), started_at)
    return results.join(archived_files, "location", "left")


def ingest_files(
    store: RawStore,
    files: DataFrame,
    options: IngestOptions = IngestOptions(),
    run_id: str | None = None,
) -> DataFrame:
    """Ingest files in the format of ``read_drop_folder`` and return the run's logged results.

    Each result has the file's ``outcome``, IDs, row counts, ``error_message`` and archive path.
    Previously loaded content is SKIPPED. Among duplicate files, only the first by path is decoded;
    the others are SKIPPED if it loads and also recorded as FAILED if it fails. An unreadable file
    does not block the others and is retried whenever it is resubmitted.
    """
    started_at = options.now()
    run_id = run_id or str(uuid.uuid4())
    with scratch_scope():
        results = _archive_ingested_files(
            _load_new_files(store, files, options, started_at),
            options.archive,
            started_at,
        )
        log_entries = results.withColumns(
            {"outcome": col("status"), "run_id": lit(run_id)}
        )
        store.append_ingest_results(log_entries)
    return store.ingest_results(run_id)


def ingest_invoices(
    store: RawStore, path: str, options: IngestOptions = IngestOptions()
) -> DataFrame:
    """Run ``ingest_files`` on a drop folder's workbooks, or on a single file with any name."""
    return ingest_files(store, read_drop_folder(store.spark, path), options)


def ingest_status(store: RawStore) -> DataFrame:
    """Return each registered file's attempt counts, latest status and visible row count."""
    attempts = store.loads()
    row_counts = store.rows().groupBy("file_id", "load_event_id").count()
    visible_counts = (
        filter_loaded_rows(row_counts, attempts)
        .groupBy("file_id")
        .agg(F.sum("count").alias("rows"))
    )
    history = loads.summarize_file_loads(store.files(), attempts)
    return history.join(visible_counts, "file_id", "left").select(
        HASH_COLUMN,
        "original_filename",
        "last_status",
        "success_loads",
        "attempts",
        zero_if_null("rows").alias("visible_rows"),
    )
